-- Catalog after upserting every accepted price row into product_catalog.
, stored AS (SELECT * FROM product_catalog WHERE cspcid IS NOT NULL AND pid IS NOT NULL),
merged AS (
  SELECT
    CASE WHEN f.cspcid IS NULL THEN s.price_date ELSE coalesce(f.price_date_l, CASE WHEN s.cspcid IS NOT NULL THEN s.price_date ELSE f.price_date_f END) END AS price_date,
    coalesce(s.cspcid, f.cspcid) AS cspcid, coalesce(s.pid, f.pid) AS pid,
    CASE WHEN f.cspcid IS NULL THEN s.description ELSE coalesce(f.description_l, CASE WHEN s.cspcid IS NOT NULL THEN s.description ELSE f.description_f END) END AS description,
    CASE WHEN f.cspcid IS NULL THEN s.size_id ELSE coalesce(f.size_id_l, CASE WHEN s.cspcid IS NOT NULL THEN s.size_id ELSE f.size_id_f END) END AS size_id,
    CASE WHEN f.cspcid IS NULL THEN s.deposit ELSE coalesce(f.deposit_l, CASE WHEN s.cspcid IS NOT NULL THEN s.deposit ELSE f.deposit_f END) END AS deposit,
    CASE WHEN f.cspcid IS NULL THEN s.wholesale ELSE coalesce(f.wholesale_l, CASE WHEN s.cspcid IS NOT NULL THEN s.wholesale ELSE f.wholesale_f END) END AS wholesale,
    CASE WHEN f.cspcid IS NULL THEN s.category ELSE coalesce(f.category_l, CASE WHEN s.cspcid IS NOT NULL THEN s.category ELSE f.category_f END) END AS category,
    CASE WHEN f.cspcid IS NULL THEN s."group" ELSE coalesce(f.group_l, CASE WHEN s.cspcid IS NOT NULL THEN s."group" ELSE f.group_f END) END AS "group",
    CASE WHEN f.cspcid IS NULL THEN s.supplier ELSE coalesce(f.supplier_l, CASE WHEN s.cspcid IS NOT NULL THEN s.supplier ELSE f.supplier_f END) END AS supplier,
    CASE WHEN f.cspcid IS NULL THEN s.sweetness ELSE coalesce(f.sweetness_l, CASE WHEN s.cspcid IS NOT NULL THEN s.sweetness ELSE f.sweetness_f END) END AS sweetness,
    CASE WHEN f.cspcid IS NULL THEN s.alcohol ELSE coalesce(f.alcohol_l, CASE WHEN s.cspcid IS NOT NULL THEN s.alcohol ELSE f.alcohol_f END) END AS alcohol,
    CASE WHEN f.cspcid IS NULL THEN s.multiple ELSE coalesce(f.multiple_l, CASE WHEN s.cspcid IS NOT NULL THEN s.multiple ELSE f.multiple_f END) END AS multiple,
    CASE WHEN f.cspcid IS NULL THEN s.province ELSE coalesce(f.province_l, CASE WHEN s.cspcid IS NOT NULL THEN s.province ELSE f.province_f END) END AS province,
    s.lto AS lto
  FROM stored s FULL OUTER JOIN fold f ON s.cspcid = f.cspcid AND s.pid = f.pid
)
SELECT * FROM merged
UNION ALL
SELECT price_date, cspcid, pid, description, size_id, deposit, wholesale, category, "group", supplier, sweetness,
       alcohol, multiple, province, lto
FROM product_catalog WHERE cspcid IS NULL OR pid IS NULL
UNION ALL
SELECT price_date, cspcid, pid, description, size_id, deposit, wholesale, category, "group", supplier, sweetness,
       alcohol, multiple, province, CAST(NULL AS DECIMAL(12,5)) AS lto
FROM price_in WHERE cspcid IS NULL OR pid IS NULL
