-- Typed price rows with the flag of rows holding a cell that does not fit.
SELECT workbook_id, row_num, ok, price_date, cspcid, pid, description, size_id, deposit, wholesale, category,
       "group", supplier, sweetness, alcohol, multiple
FROM ptyp_ok
