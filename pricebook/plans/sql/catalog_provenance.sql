-- The incoming row behind each catalog value: the last one with a value, or a new product's first row.
, cells AS (
  SELECT cspcid, pid, workbook_id, row_num, file_seq, unnest([
    {'name': 'price_date', 'value': price_date::VARCHAR}, {'name': 'description', 'value': description},
    {'name': 'size_id', 'value': size_id::VARCHAR}, {'name': 'deposit', 'value': deposit::VARCHAR},
    {'name': 'wholesale', 'value': wholesale::VARCHAR}, {'name': 'category', 'value': category},
    {'name': 'group', 'value': "group"}, {'name': 'supplier', 'value': supplier}, {'name': 'sweetness', 'value': sweetness},
    {'name': 'alcohol', 'value': alcohol::VARCHAR}, {'name': 'multiple', 'value': multiple::VARCHAR},
    {'name': 'province', 'value': province}]) AS cell
  FROM price_in WHERE cspcid IS NOT NULL AND pid IS NOT NULL
),
ranked AS (
  SELECT *, coalesce(cell.value, '') <> '' AS filled,
         row_number() OVER (PARTITION BY cspcid, pid, cell.name, coalesce(cell.value, '') <> '' ORDER BY file_seq DESC, row_num DESC) AS from_last,
         row_number() OVER (PARTITION BY cspcid, pid, cell.name ORDER BY file_seq, row_num) AS from_first,
         bool_or(coalesce(cell.value, '') <> '') OVER (PARTITION BY cspcid, pid, cell.name) AS any_filled
  FROM cells
)
SELECT cspcid, pid, cell.name AS "column", cell.value AS value, workbook_id, row_num
FROM ranked r
WHERE (filled AND from_last = 1)
   OR (NOT any_filled AND from_first = 1 AND cell.value IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.cspcid = r.cspcid AND c.pid = r.pid))
