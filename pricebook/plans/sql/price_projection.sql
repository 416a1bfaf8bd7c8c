-- Kept price rows of dated files as cell texts, with group and category.
SELECT workbook_id, row_num, price_date, cspcid, pid, description, size_id, deposit, wholesale, supplier,
       sweetness, alcohol, multiple, "group", category
FROM pproj
