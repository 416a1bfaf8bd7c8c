-- Full promotion keys stored under two or more ids.
SELECT province, cspcid, date_from, date_to, list_sort(list(id)) AS ids, count(*) AS n,
       count(DISTINCT (new_price, price_diff)) = 1 AS same_values
FROM promotions
WHERE province IS NOT NULL AND cspcid IS NOT NULL AND date_from IS NOT NULL AND date_to IS NOT NULL
GROUP BY province, cspcid, date_from, date_to HAVING count(*) >= 2
