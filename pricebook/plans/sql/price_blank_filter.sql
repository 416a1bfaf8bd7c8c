-- Price data rows of files whose headers bind, without the rows whose item, UPC and description are all empty.
SELECT s.workbook_id, s.row_num
FROM sheet_rows s JOIN man m USING (workbook_id)
WHERE m.kind = 'price' AND m.headers_ok AND s.row_num >= 2
  AND NOT (s.cells[m.bound[1]] IS NULL AND s.cells[m.bound[2]] IS NULL AND s.cells[m.bound[3]] IS NULL)
