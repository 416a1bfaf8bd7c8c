-- Each catalog row with the saving of the promotion in force on its price date, and a match flag.
SELECT price_date, cspcid, pid, description, size_id, deposit, wholesale, category, "group", supplier, sweetness,
       alcohol, multiple, province, CASE WHEN matched THEN price_diff ELSE lto END AS lto, matched
FROM (
  SELECT c.*, p.price_diff, p.id IS NOT NULL AS matched,
         row_number() OVER (PARTITION BY c.rid ORDER BY p.date_from DESC, p.date_to ASC, p.price_diff DESC NULLS LAST) AS rn
  FROM (SELECT *, row_number() OVER () AS rid FROM product_catalog) c
  LEFT JOIN promotions p ON p.province = c.province AND p.cspcid = c.cspcid
       AND p.date_from <= c.price_date AND c.price_date <= p.date_to
) WHERE rn = 1
