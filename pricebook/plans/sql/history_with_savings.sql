-- Every history row with the saving of the SK promotion in force on its price date.
SELECT price_date, cspcid, pid, description, size_id, deposit, wholesale, category, "group", supplier, sweetness,
       alcohol, multiple, price_diff AS lto
FROM (
  SELECT h.*, p.price_diff,
         row_number() OVER (PARTITION BY h.rid ORDER BY p.date_from DESC, p.date_to ASC, p.price_diff DESC NULLS LAST) AS rn
  FROM (SELECT *, row_number() OVER () AS rid FROM price_history) h
  LEFT JOIN promotions p ON p.province = 'SK' AND p.cspcid = h.cspcid
       AND p.date_from <= h.price_date AND h.price_date <= p.date_to
) WHERE rn = 1
