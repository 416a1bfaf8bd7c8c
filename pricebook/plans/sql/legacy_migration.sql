-- The catalog with the current province code and the savings of current and migrated legacy promotions.
WITH windows AS (
  SELECT province, cspcid, date_from, date_to, price_diff FROM promotions
  UNION ALL
  SELECT 'SK', cspcid, date_from, date_to, lto FROM legacy_promotions l
  WHERE NOT EXISTS (SELECT 1 FROM promotions p WHERE p.province = 'SK' AND p.cspcid IS NOT DISTINCT FROM l.cspcid
                    AND p.date_from IS NOT DISTINCT FROM l.date_from AND p.date_to IS NOT DISTINCT FROM l.date_to)
),
catalog AS (
  SELECT * REPLACE (CASE WHEN province = 'SASK' THEN 'SK' ELSE province END AS province), row_number() OVER () AS place FROM product_catalog
)
SELECT price_date, cspcid, pid, description, size_id, deposit, wholesale, category, "group", supplier, sweetness, alcohol, multiple,
       province, CASE WHEN matched THEN price_diff ELSE lto END AS lto
FROM (
  SELECT c.*, w.price_diff, w.date_from IS NOT NULL AS matched,
         row_number() OVER (PARTITION BY c.place ORDER BY w.date_from DESC, w.date_to, w.price_diff DESC NULLS LAST) AS choice
  FROM catalog c LEFT JOIN windows w ON w.province = c.province AND w.cspcid = c.cspcid AND c.price_date BETWEEN w.date_from AND w.date_to
) WHERE choice = 1
