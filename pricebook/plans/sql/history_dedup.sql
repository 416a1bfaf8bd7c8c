-- Distinct history rows with their number of copies.
SELECT price_date, cspcid, pid, description, size_id, deposit, wholesale, category, "group", supplier, sweetness,
       alcohol, multiple, count(*) AS n
FROM price_history GROUP BY ALL
