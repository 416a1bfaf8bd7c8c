-- Promotion data rows with at least one of the five mapped cells present.
SELECT workbook_id, row_num FROM mrow
WHERE NOT (cspcid_raw IS NULL AND date_from_raw IS NULL AND date_to_raw IS NULL AND price_raw IS NULL AND saving_raw IS NULL)
