-- The province code attached to every kept price row of a dated file.
SELECT workbook_id, row_num, 'SK' AS province FROM pproj
