-- Kept promotion rows as cell texts in the legacy layout (saving as lto, base price as wholesale).
SELECT workbook_id, row_num, cspcid_raw AS cspcid, date_from_raw AS date_from, date_to_raw AS date_to,
       saving_raw AS lto, price_raw AS wholesale
FROM mtyp
