-- Promotions after merging every accepted promotion file, file by file, into an empty table.
, pk AS (
  SELECT * FROM promo_in
  WHERE province IS NOT NULL AND cspcid IS NOT NULL AND date_from IS NOT NULL AND date_to IS NOT NULL
),
pf AS (
  SELECT province, cspcid, date_from, date_to, file_seq,
         arg_max_null(new_price, row_num) AS np, arg_max_null(price_diff, row_num) AS pd
  FROM pk GROUP BY ALL
),
ff AS (SELECT province, cspcid, date_from, date_to, min(file_seq) AS first_file FROM pf GROUP BY ALL),
patch AS (
  SELECT pf.province, pf.cspcid, pf.date_from, pf.date_to,
         arg_max(pf.np, pf.file_seq) FILTER (WHERE pf.file_seq > ff.first_file AND pf.np IS NOT NULL) AS np,
         arg_max(pf.pd, pf.file_seq) FILTER (WHERE pf.file_seq > ff.first_file AND pf.pd IS NOT NULL) AS pd
  FROM pf JOIN ff USING (province, cspcid, date_from, date_to) GROUP BY ALL
),
promos AS (
  SELECT k.province, k.cspcid, k.date_from, k.date_to,
         coalesce(patch.np, k.new_price) AS new_price, coalesce(patch.pd, k.price_diff) AS price_diff
  FROM pk k JOIN ff USING (province, cspcid, date_from, date_to)
       LEFT JOIN patch USING (province, cspcid, date_from, date_to)
  WHERE k.file_seq = ff.first_file
  UNION ALL
  SELECT province, cspcid, date_from, date_to, new_price, price_diff FROM promo_in
  WHERE province IS NULL OR cspcid IS NULL OR date_from IS NULL OR date_to IS NULL
)
