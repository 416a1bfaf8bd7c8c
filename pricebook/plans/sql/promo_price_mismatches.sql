-- Promotions whose base price equals no list price of the item on the day they start.
, listed AS (
  SELECT cspcid, pid, price_date, wholesale FROM price_history UNION ALL SELECT cspcid, pid, price_date, wholesale FROM price_in
),
in_force AS (
  SELECT m.id, m.cspcid, m.date_from, m.new_price, l.pid, l.wholesale,
         rank() OVER (PARTITION BY m.id, l.pid ORDER BY l.price_date DESC, l.wholesale DESC) AS place
  FROM promotions m JOIN listed l ON l.cspcid = m.cspcid AND l.price_date <= m.date_from
  WHERE m.province = 'SK' AND m.new_price IS NOT NULL AND l.pid IS NOT NULL AND l.wholesale IS NOT NULL
)
SELECT id, cspcid, date_from, new_price, count(DISTINCT pid) AS n_upcs, min(wholesale) AS lowest_price, max(wholesale) AS highest_price
FROM in_force WHERE place = 1 GROUP BY ALL HAVING NOT bool_or(wholesale = new_price)
