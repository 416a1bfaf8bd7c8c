-- Catalog rows that match promotions on item and date but on no province.
SELECT cspcid, pid, province, price_date,
       (SELECT count(*) FROM promotions p WHERE p.cspcid = c.cspcid AND p.date_from <= c.price_date
          AND c.price_date <= p.date_to) AS n_missed
FROM product_catalog c
WHERE EXISTS (SELECT 1 FROM promotions p WHERE p.cspcid = c.cspcid AND p.date_from <= c.price_date AND c.price_date <= p.date_to)
  AND NOT EXISTS (SELECT 1 FROM promotions p WHERE p.cspcid = c.cspcid AND p.province = c.province
                    AND p.date_from <= c.price_date AND c.price_date <= p.date_to)
