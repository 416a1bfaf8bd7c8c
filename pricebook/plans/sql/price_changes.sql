-- Wholesale changes between consecutive list dates of each product.
SELECT cspcid, pid, price_date, old_price, new_price,
       CASE WHEN old_price <> 0 THEN CAST(new_price - old_price AS DOUBLE) / CAST(old_price AS DOUBLE) * 100 END AS change_pct
FROM (SELECT cspcid, pid, price_date, new_price,
             lag(new_price) OVER (PARTITION BY cspcid, pid ORDER BY price_date) AS old_price
      FROM (SELECT cspcid, pid, price_date, max(wholesale) AS new_price FROM price_history
            WHERE cspcid IS NOT NULL AND pid IS NOT NULL AND wholesale IS NOT NULL GROUP BY ALL))
WHERE old_price IS NOT NULL AND old_price <> new_price
