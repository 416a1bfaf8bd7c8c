-- Kept promotion rows as cell texts in the current layout.
SELECT workbook_id, row_num, 'SK' AS province, cspcid_raw AS cspcid, date_from_raw AS date_from, date_to_raw AS date_to,
       price_raw AS new_price, saving_raw AS price_diff
FROM mtyp
