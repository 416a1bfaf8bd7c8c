-- Catalog rows with an empty item or UPC per description, before and after a full load.
SELECT description, sum(s) AS n_stored, sum(a) AS n_after FROM (
  SELECT description, 1 AS s, 1 AS a FROM product_catalog WHERE cspcid IS NULL OR pid IS NULL
  UNION ALL
  SELECT description, 0, 1 FROM price_in WHERE cspcid IS NULL OR pid IS NULL)
GROUP BY description
