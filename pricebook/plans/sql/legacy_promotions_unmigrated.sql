-- Legacy windows with no current promotion of the same item and dates.
SELECT id, cspcid, date_from, date_to, lto, wholesale FROM legacy_promotions l
WHERE cspcid IS NOT NULL AND date_from IS NOT NULL AND date_to IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM promotions p WHERE p.cspcid = l.cspcid AND p.date_from = l.date_from AND p.date_to = l.date_to)
