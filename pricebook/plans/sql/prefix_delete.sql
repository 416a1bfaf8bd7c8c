-- Promotions left after deleting item codes LIKE '10_0%'.
SELECT * FROM promotions WHERE cspcid IS NULL OR NOT (cspcid LIKE '10_0%')
