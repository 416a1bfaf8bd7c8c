-- Accepted price files dated before a file applied earlier.
SELECT workbook_id, path, price_date, newer_date FROM (
  SELECT workbook_id, path, price_date,
         max(price_date) OVER (ORDER BY batch_id, arg_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_date
  FROM verdicts WHERE accepted AND kind = 'price')
WHERE price_date < newer_date
