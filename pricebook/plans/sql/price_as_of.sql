-- Per product, the latest list date on or before 2018-07-01 with its largest wholesale.
SELECT cspcid, pid, price_date, max(wholesale) AS wholesale, count(*) AS n_rows
FROM (SELECT *, max(price_date) OVER (PARTITION BY cspcid, pid) AS last_date
      FROM price_history WHERE cspcid IS NOT NULL AND pid IS NOT NULL AND price_date <= DATE '2018-07-01')
WHERE price_date = last_date GROUP BY cspcid, pid, price_date
