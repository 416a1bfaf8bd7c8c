-- Periods in which the attributes that the price lists give a product stayed the same.
, rows AS (
  SELECT cspcid, pid, price_date, description, size_id, deposit, wholesale, category, "group", supplier, sweetness, alcohol, multiple FROM price_history
  UNION ALL
  SELECT cspcid, pid, price_date, description, size_id, deposit, wholesale, category, "group", supplier, sweetness, alcohol, multiple FROM price_in
),
days AS (
  SELECT cspcid, pid, price_date, max(nullif(description, '')) AS description, max(size_id) AS size_id, max(deposit) AS deposit,
         max(wholesale) AS wholesale, max(nullif(category, '')) AS category, max(nullif("group", '')) AS "group",
         max(nullif(supplier, '')) AS supplier, max(nullif(sweetness, '')) AS sweetness, max(alcohol) AS alcohol, max(multiple) AS multiple
  FROM rows WHERE cspcid IS NOT NULL AND pid IS NOT NULL GROUP BY cspcid, pid, price_date
),
states AS (
  SELECT cspcid, pid, price_date, {
    'description': last_value(description IGNORE NULLS) OVER w, 'size_id': last_value(size_id IGNORE NULLS) OVER w,
    'deposit': last_value(deposit IGNORE NULLS) OVER w, 'wholesale': last_value(wholesale IGNORE NULLS) OVER w,
    'category': last_value(category IGNORE NULLS) OVER w, 'group': last_value("group" IGNORE NULLS) OVER w,
    'supplier': last_value(supplier IGNORE NULLS) OVER w, 'sweetness': last_value(sweetness IGNORE NULLS) OVER w,
    'alcohol': last_value(alcohol IGNORE NULLS) OVER w, 'multiple': last_value(multiple IGNORE NULLS) OVER w} AS state
  FROM days WINDOW w AS (PARTITION BY cspcid, pid ORDER BY price_date)
),
changes AS (
  SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY cspcid, pid ORDER BY price_date) AS changed FROM states
),
numbered AS (
  SELECT *, sum(changed::INT) OVER (PARTITION BY cspcid, pid ORDER BY price_date) AS number FROM changes
),
versions AS (
  SELECT cspcid, pid, number, min(price_date) AS valid_from, max(price_date) AS last_listed, first(state) AS state
  FROM numbered GROUP BY cspcid, pid, number
)
SELECT cspcid, pid, valid_from, lead(valid_from) OVER (PARTITION BY cspcid, pid ORDER BY number) - 1 AS valid_to, last_listed,
       state.description, state.size_id, state.deposit, state.wholesale, state.category, state."group", state.supplier,
       state.sweetness, state.alcohol, state.multiple
FROM versions
