-- Per product and column, the changes a catalog load makes to the stored catalog, as text.
, old_new AS (
  SELECT s.cspcid, s.pid,
         CAST(s.price_date AS VARCHAR) AS o_price_date, CAST(coalesce(f.price_date_l, s.price_date) AS VARCHAR) AS n_price_date,
         CAST(s.description AS VARCHAR) AS o_description, CAST(coalesce(f.description_l, s.description) AS VARCHAR) AS n_description,
         CAST(s.size_id AS VARCHAR) AS o_size_id, CAST(coalesce(f.size_id_l, s.size_id) AS VARCHAR) AS n_size_id,
         CAST(s.deposit AS VARCHAR) AS o_deposit, CAST(coalesce(f.deposit_l, s.deposit) AS VARCHAR) AS n_deposit,
         CAST(s.wholesale AS VARCHAR) AS o_wholesale, CAST(coalesce(f.wholesale_l, s.wholesale) AS VARCHAR) AS n_wholesale,
         CAST(s.category AS VARCHAR) AS o_category, CAST(coalesce(f.category_l, s.category) AS VARCHAR) AS n_category,
         CAST(s."group" AS VARCHAR) AS o_group, CAST(coalesce(f.group_l, s."group") AS VARCHAR) AS n_group,
         CAST(s.supplier AS VARCHAR) AS o_supplier, CAST(coalesce(f.supplier_l, s.supplier) AS VARCHAR) AS n_supplier,
         CAST(s.sweetness AS VARCHAR) AS o_sweetness, CAST(coalesce(f.sweetness_l, s.sweetness) AS VARCHAR) AS n_sweetness,
         CAST(s.alcohol AS VARCHAR) AS o_alcohol, CAST(coalesce(f.alcohol_l, s.alcohol) AS VARCHAR) AS n_alcohol,
         CAST(s.multiple AS VARCHAR) AS o_multiple, CAST(coalesce(f.multiple_l, s.multiple) AS VARCHAR) AS n_multiple,
         CAST(s.province AS VARCHAR) AS o_province, CAST(coalesce(f.province_l, s.province) AS VARCHAR) AS n_province
  FROM product_catalog s JOIN fold f ON s.cspcid = f.cspcid AND s.pid = f.pid
  UNION ALL
  SELECT f.cspcid, f.pid,
         CAST(NULL AS VARCHAR) AS o_price_date, CAST(coalesce(f.price_date_l, f.price_date_f) AS VARCHAR) AS n_price_date,
         CAST(NULL AS VARCHAR) AS o_description, CAST(coalesce(f.description_l, f.description_f) AS VARCHAR) AS n_description,
         CAST(NULL AS VARCHAR) AS o_size_id, CAST(coalesce(f.size_id_l, f.size_id_f) AS VARCHAR) AS n_size_id,
         CAST(NULL AS VARCHAR) AS o_deposit, CAST(coalesce(f.deposit_l, f.deposit_f) AS VARCHAR) AS n_deposit,
         CAST(NULL AS VARCHAR) AS o_wholesale, CAST(coalesce(f.wholesale_l, f.wholesale_f) AS VARCHAR) AS n_wholesale,
         CAST(NULL AS VARCHAR) AS o_category, CAST(coalesce(f.category_l, f.category_f) AS VARCHAR) AS n_category,
         CAST(NULL AS VARCHAR) AS o_group, CAST(coalesce(f.group_l, f.group_f) AS VARCHAR) AS n_group,
         CAST(NULL AS VARCHAR) AS o_supplier, CAST(coalesce(f.supplier_l, f.supplier_f) AS VARCHAR) AS n_supplier,
         CAST(NULL AS VARCHAR) AS o_sweetness, CAST(coalesce(f.sweetness_l, f.sweetness_f) AS VARCHAR) AS n_sweetness,
         CAST(NULL AS VARCHAR) AS o_alcohol, CAST(coalesce(f.alcohol_l, f.alcohol_f) AS VARCHAR) AS n_alcohol,
         CAST(NULL AS VARCHAR) AS o_multiple, CAST(coalesce(f.multiple_l, f.multiple_f) AS VARCHAR) AS n_multiple,
         CAST(NULL AS VARCHAR) AS o_province, CAST(coalesce(f.province_l, f.province_f) AS VARCHAR) AS n_province
  FROM fold f
  WHERE NOT EXISTS (SELECT 1 FROM product_catalog s WHERE s.cspcid = f.cspcid AND s.pid = f.pid)
)
SELECT cspcid, pid, 'price_date' AS "column", o_price_date AS old_value, n_price_date AS new_value FROM old_new WHERE o_price_date IS DISTINCT FROM n_price_date
UNION ALL
SELECT cspcid, pid, 'description' AS "column", o_description AS old_value, n_description AS new_value FROM old_new WHERE o_description IS DISTINCT FROM n_description
UNION ALL
SELECT cspcid, pid, 'size_id' AS "column", o_size_id AS old_value, n_size_id AS new_value FROM old_new WHERE o_size_id IS DISTINCT FROM n_size_id
UNION ALL
SELECT cspcid, pid, 'deposit' AS "column", o_deposit AS old_value, n_deposit AS new_value FROM old_new WHERE o_deposit IS DISTINCT FROM n_deposit
UNION ALL
SELECT cspcid, pid, 'wholesale' AS "column", o_wholesale AS old_value, n_wholesale AS new_value FROM old_new WHERE o_wholesale IS DISTINCT FROM n_wholesale
UNION ALL
SELECT cspcid, pid, 'category' AS "column", o_category AS old_value, n_category AS new_value FROM old_new WHERE o_category IS DISTINCT FROM n_category
UNION ALL
SELECT cspcid, pid, 'group' AS "column", o_group AS old_value, n_group AS new_value FROM old_new WHERE o_group IS DISTINCT FROM n_group
UNION ALL
SELECT cspcid, pid, 'supplier' AS "column", o_supplier AS old_value, n_supplier AS new_value FROM old_new WHERE o_supplier IS DISTINCT FROM n_supplier
UNION ALL
SELECT cspcid, pid, 'sweetness' AS "column", o_sweetness AS old_value, n_sweetness AS new_value FROM old_new WHERE o_sweetness IS DISTINCT FROM n_sweetness
UNION ALL
SELECT cspcid, pid, 'alcohol' AS "column", o_alcohol AS old_value, n_alcohol AS new_value FROM old_new WHERE o_alcohol IS DISTINCT FROM n_alcohol
UNION ALL
SELECT cspcid, pid, 'multiple' AS "column", o_multiple AS old_value, n_multiple AS new_value FROM old_new WHERE o_multiple IS DISTINCT FROM n_multiple
UNION ALL
SELECT cspcid, pid, 'province' AS "column", o_province AS old_value, n_province AS new_value FROM old_new WHERE o_province IS DISTINCT FROM n_province
