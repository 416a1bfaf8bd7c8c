-- UPCs listed under more than one item number in the catalog or the price sheets.
SELECT pid, count(*) AS n_items, list_sort(list(cspcid)) AS items FROM (
  SELECT DISTINCT cspcid, pid FROM (SELECT cspcid, pid FROM product_catalog UNION ALL SELECT cspcid, pid FROM pproj)
  WHERE cspcid IS NOT NULL AND pid IS NOT NULL)
GROUP BY pid HAVING count(*) >= 2
