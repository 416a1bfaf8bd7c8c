-- Shared steps for the loads, as DuckDB SQL over the stored tables:
-- header binding, file dates, blank filters, projection, typing and the run
-- verdicts. Defines man, ptyp, mtyp, verdicts, price_in and promo_in.
WITH req(kind, req) AS (
  VALUES ('price', ['Item', 'UPC', 'Item Description', 'Size (mL)', 'Refund Dep', 'Wholesale Base Price',
                    'Product Hierarchy', 'Manufacturer Name', 'Sweetness', 'Alcohol Content (%)', 'Units/Case']),
         ('promo', ['SLGA Item No.', 'WPP Start Date', 'WPP End Date', 'Wholesale Base Price', 'WPP Savings'])
),
hdr AS (SELECT workbook_id, cells AS headers FROM sheet_rows WHERE row_num = 1),
m0 AS (
  SELECT w.workbook_id, w.batch_id, w.arg_pos, w.kind, w.path, w.present, hdr.headers, req.req,
         coalesce(w.present AND hdr.headers IS NOT NULL, false) AS has_header,
         CASE WHEN w.kind = 'price'
              THEN CAST(try_strptime(nullif(regexp_extract(regexp_extract(w.path, '[^/]*$'), '[0-9]{8}'), ''), '%Y%m%d') AS DATE)
         END AS price_date
  FROM workbooks w LEFT JOIN hdr USING (workbook_id) LEFT JOIN req USING (kind)
),
m1 AS (
  SELECT *, CASE WHEN has_header
                 THEN list_transform(req, lambda x: len(headers) + 1 - list_position(list_reverse(headers), x)) END AS bound
  FROM m0
),
man AS (
  SELECT *, has_header AND list_bool_and(list_transform(bound, lambda b: b IS NOT NULL)) AS headers_ok FROM m1
),
prow AS (
  SELECT s.workbook_id, s.row_num, m.price_date,
         s.cells[m.bound[1]] AS cspcid, s.cells[m.bound[2]] AS pid, s.cells[m.bound[3]] AS description,
         s.cells[m.bound[4]] AS size_id, s.cells[m.bound[5]] AS deposit, s.cells[m.bound[6]] AS wholesale,
         s.cells[m.bound[7]] AS hierarchy, s.cells[m.bound[8]] AS supplier, s.cells[m.bound[9]] AS sweetness,
         s.cells[m.bound[10]] AS alcohol, s.cells[m.bound[11]] AS multiple
  FROM sheet_rows s JOIN man m USING (workbook_id)
  WHERE m.kind = 'price' AND m.headers_ok AND s.row_num >= 2
    AND NOT (s.cells[m.bound[1]] IS NULL AND s.cells[m.bound[2]] IS NULL AND s.cells[m.bound[3]] IS NULL)
),
phs AS (
  SELECT *, coalesce(regexp_replace(hierarchy,
              '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
              '', 'g'), '') AS hs
  FROM prow WHERE price_date IS NOT NULL
),
pproj AS (
  SELECT *,
         CASE WHEN instr(hs, ' - ') > 0 THEN regexp_replace(substr(hs, 1, instr(hs, ' - ') - 1),
              '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
              '', 'g') ELSE hs END AS "group",
         CASE WHEN instr(hs, ' - ') > 0 THEN regexp_replace(substr(hs, instr(hs, ' - ') + 3),
              '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
              '', 'g') ELSE '' END AS category
  FROM phs
),
ptyp AS (
  SELECT workbook_id, row_num, price_date, cspcid, pid, description,
         CASE WHEN regexp_full_match(size_id, '[+-]?[0-9]+(\.0+)?') THEN try_cast(regexp_replace(size_id, '\.0+$', '') AS INTEGER) END AS size_id,
         CASE WHEN regexp_full_match(deposit, '[+-]?[0-9]+(\.[0-9]+)?') THEN try_cast(deposit AS DECIMAL(12,5)) END AS deposit,
         CASE WHEN regexp_full_match(wholesale, '[+-]?[0-9]+(\.[0-9]+)?') THEN try_cast(wholesale AS DECIMAL(12,5)) END AS wholesale,
         category, "group", supplier, sweetness,
         CASE WHEN regexp_full_match(alcohol, '[+-]?[0-9]+(\.[0-9]+)?') THEN try_cast(alcohol AS DECIMAL(12,5)) END AS alcohol,
         CASE WHEN regexp_full_match(multiple, '[+-]?[0-9]+(\.0+)?') THEN try_cast(regexp_replace(multiple, '\.0+$', '') AS INTEGER) END AS multiple,
         size_id AS size_id_raw, deposit AS deposit_raw, wholesale AS wholesale_raw, alcohol AS alcohol_raw, multiple AS multiple_raw
  FROM pproj
),
ptyp_ok AS (
  SELECT *, (size_id_raw IS NULL OR size_id IS NOT NULL) AND (deposit_raw IS NULL OR deposit IS NOT NULL)
            AND (wholesale_raw IS NULL OR wholesale IS NOT NULL) AND (alcohol_raw IS NULL OR alcohol IS NOT NULL)
            AND (multiple_raw IS NULL OR multiple IS NOT NULL) AS ok
  FROM ptyp
),
mrow AS (
  SELECT s.workbook_id, s.row_num,
         s.cells[m.bound[1]] AS cspcid_raw, s.cells[m.bound[2]] AS date_from_raw, s.cells[m.bound[3]] AS date_to_raw,
         s.cells[m.bound[4]] AS price_raw, s.cells[m.bound[5]] AS saving_raw
  FROM sheet_rows s JOIN man m USING (workbook_id)
  WHERE m.kind = 'promo' AND m.headers_ok AND s.row_num >= 2
),
mtyp AS (
  SELECT workbook_id, row_num, 'SK' AS province,
         CASE WHEN length(cspcid_raw) <= 32 THEN cspcid_raw END AS cspcid,
         CASE WHEN regexp_full_match(date_from_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?')
              THEN CAST(try_strptime(substr(date_from_raw, 1, 10), '%Y-%m-%d') AS DATE) END AS date_from,
         CASE WHEN regexp_full_match(date_to_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?')
              THEN CAST(try_strptime(substr(date_to_raw, 1, 10), '%Y-%m-%d') AS DATE) END AS date_to,
         CASE WHEN regexp_full_match(price_raw, '[+-]?[0-9]+(\.[0-9]+)?') THEN try_cast(price_raw AS DECIMAL(12,5)) END AS new_price,
         CASE WHEN regexp_full_match(saving_raw, '[+-]?[0-9]+(\.[0-9]+)?') THEN try_cast(saving_raw AS DECIMAL(12,5)) END AS price_diff,
         cspcid_raw, date_from_raw, date_to_raw, price_raw, saving_raw
  FROM mrow
  WHERE NOT (cspcid_raw IS NULL AND date_from_raw IS NULL AND date_to_raw IS NULL AND price_raw IS NULL AND saving_raw IS NULL)
),
mtyp_ok AS (
  SELECT *, (cspcid_raw IS NULL OR cspcid IS NOT NULL) AND (date_from_raw IS NULL OR date_from IS NOT NULL)
            AND (date_to_raw IS NULL OR date_to IS NOT NULL) AND (price_raw IS NULL OR new_price IS NOT NULL)
            AND (saving_raw IS NULL OR price_diff IS NOT NULL) AS ok
  FROM mtyp
),
bad AS (
  SELECT workbook_id FROM ptyp_ok WHERE NOT ok UNION SELECT workbook_id FROM mtyp_ok WHERE NOT ok
),
v0 AS (
  SELECT m.*,
         CASE WHEN NOT m.present THEN 'missing_file'
              WHEN NOT m.has_header THEN 'unreadable'
              WHEN NOT m.headers_ok THEN 'missing_headers'
              WHEN m.kind = 'price' AND m.price_date IS NULL THEN 'bad_file_date'
              WHEN b.workbook_id IS NOT NULL THEN 'bad_cell' END AS fault
  FROM man m LEFT JOIN bad b USING (workbook_id)
),
v1 AS (
  SELECT *, min(CASE WHEN fault IS NOT NULL THEN arg_pos END) OVER (PARTITION BY batch_id) AS first_fault FROM v0
),
verdicts AS (
  SELECT *, (first_fault IS NULL OR arg_pos < first_fault) AS accepted,
         CASE WHEN first_fault IS NULL OR arg_pos < first_fault THEN NULL
              WHEN arg_pos = first_fault THEN fault ELSE 'after_failure' END AS reason,
         dense_rank() OVER (ORDER BY batch_id, arg_pos) AS file_seq
  FROM v1
),
price_in AS (
  SELECT p.*, v.batch_id, v.arg_pos, v.file_seq, 'SK' AS province
  FROM ptyp_ok p JOIN verdicts v USING (workbook_id) WHERE v.accepted
),
promo_in AS (
  SELECT p.*, v.batch_id, v.arg_pos, v.file_seq
  FROM mtyp_ok p JOIN verdicts v USING (workbook_id) WHERE v.accepted
)
