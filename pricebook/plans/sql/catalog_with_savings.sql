-- Flagship: catalog and promotions loaded into empty tables, then the saving in force on each price date.
, cat AS (
  SELECT cspcid, pid,
         coalesce(price_date_l, price_date_f) AS price_date, coalesce(wholesale_l, wholesale_f) AS wholesale,
         coalesce(province_l, province_f) AS province
  FROM fold
),
ranked AS (
  SELECT c.cspcid, c.pid, c.price_date, c.wholesale, p.price_diff, p.date_from IS NOT NULL AS hit,
         row_number() OVER (PARTITION BY c.cspcid, c.pid
                            ORDER BY p.date_from DESC, p.date_to ASC, p.price_diff DESC NULLS LAST) AS rn
  FROM cat c LEFT JOIN promos p
    ON p.province = c.province AND p.cspcid = c.cspcid AND c.price_date BETWEEN p.date_from AND p.date_to
)
SELECT cspcid, pid, price_date, wholesale, CASE WHEN hit THEN price_diff END AS lto FROM ranked WHERE rn = 1
