-- The twenty items with the most stored windows.
SELECT CAST(row_number() OVER (ORDER BY n_windows DESC, cspcid) AS INTEGER) AS rank, cspcid, n_windows, n_open
FROM (SELECT cspcid, count(*) AS n_windows, count(*) FILTER (WHERE date_to IS NULL) AS n_open
      FROM promotions WHERE cspcid IS NOT NULL GROUP BY cspcid)
ORDER BY n_windows DESC, cspcid LIMIT 20
