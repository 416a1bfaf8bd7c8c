-- Item/UPC keys repeated within one price workbook.
SELECT workbook_id, cspcid, pid, count(*) AS n, min(row_num) AS first_row, max(row_num) AS last_row
FROM pproj WHERE cspcid IS NOT NULL AND pid IS NOT NULL
GROUP BY workbook_id, cspcid, pid HAVING count(*) >= 2
