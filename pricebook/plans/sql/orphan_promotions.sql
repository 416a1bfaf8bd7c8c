-- Stored promotions whose item code is in no catalog row.
SELECT id, province, cspcid, date_from, date_to FROM promotions p
WHERE cspcid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.cspcid = p.cspcid)
