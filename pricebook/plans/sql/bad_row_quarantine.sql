-- Every price or promotion cell that does not fit its type, with its raw text.
SELECT workbook_id, row_num, 'size_id' AS "column", size_id_raw AS cell FROM ptyp_ok WHERE size_id_raw IS NOT NULL AND size_id IS NULL
UNION ALL SELECT workbook_id, row_num, 'deposit', deposit_raw FROM ptyp_ok WHERE deposit_raw IS NOT NULL AND deposit IS NULL
UNION ALL SELECT workbook_id, row_num, 'wholesale', wholesale_raw FROM ptyp_ok WHERE wholesale_raw IS NOT NULL AND wholesale IS NULL
UNION ALL SELECT workbook_id, row_num, 'alcohol', alcohol_raw FROM ptyp_ok WHERE alcohol_raw IS NOT NULL AND alcohol IS NULL
UNION ALL SELECT workbook_id, row_num, 'multiple', multiple_raw FROM ptyp_ok WHERE multiple_raw IS NOT NULL AND multiple IS NULL
UNION ALL SELECT workbook_id, row_num, 'cspcid', cspcid_raw FROM mtyp_ok WHERE cspcid_raw IS NOT NULL AND cspcid IS NULL
UNION ALL SELECT workbook_id, row_num, 'date_from', date_from_raw FROM mtyp_ok WHERE date_from_raw IS NOT NULL AND date_from IS NULL
UNION ALL SELECT workbook_id, row_num, 'date_to', date_to_raw FROM mtyp_ok WHERE date_to_raw IS NOT NULL AND date_to IS NULL
UNION ALL SELECT workbook_id, row_num, 'new_price', price_raw FROM mtyp_ok WHERE price_raw IS NOT NULL AND new_price IS NULL
UNION ALL SELECT workbook_id, row_num, 'price_diff', saving_raw FROM mtyp_ok WHERE saving_raw IS NOT NULL AND price_diff IS NULL
