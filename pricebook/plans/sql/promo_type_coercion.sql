-- Typed promotion rows with the flag of rows holding a cell that does not fit.
SELECT workbook_id, row_num, ok, province, cspcid, date_from, date_to, new_price, price_diff FROM mtyp_ok
