-- Stored values for the exact key of each incoming, well-typed promotion.
SELECT p.id, p.province, p.cspcid, p.date_from, p.date_to, p.new_price, p.price_diff
FROM (SELECT DISTINCT province, cspcid, date_from, date_to FROM mtyp_ok
      WHERE ok AND province IS NOT NULL AND cspcid IS NOT NULL AND date_from IS NOT NULL AND date_to IS NOT NULL) k
JOIN promotions p ON p.province = k.province AND p.cspcid = k.cspcid AND p.date_from = k.date_from
     AND p.date_to = k.date_to
