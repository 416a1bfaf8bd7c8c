-- Legacy promotion rows in the current layout, province left empty.
SELECT id, CAST(NULL AS VARCHAR) AS province, cspcid, date_from, date_to, wholesale AS new_price, lto AS price_diff
FROM legacy_promotions
