-- Legacy promotions widened with an empty province column.
SELECT id, cspcid, date_from, date_to, lto, wholesale, CAST(NULL AS VARCHAR) AS province FROM legacy_promotions
