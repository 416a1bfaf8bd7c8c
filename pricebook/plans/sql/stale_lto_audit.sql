-- Catalog rows carrying a saving although no promotion is in force on their date.
SELECT cspcid, pid, province, price_date, lto FROM product_catalog c
WHERE lto IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM promotions p WHERE p.province = c.province AND p.cspcid = c.cspcid
    AND p.date_from <= c.price_date AND c.price_date <= p.date_to)
