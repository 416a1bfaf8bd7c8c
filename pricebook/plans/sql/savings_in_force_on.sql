-- Winning promotion per province and item on 2024-06-15.
SELECT id, province, cspcid, date_from, date_to, new_price, price_diff FROM (
  SELECT *, row_number() OVER (PARTITION BY province, cspcid
                               ORDER BY date_from DESC, date_to ASC, price_diff DESC NULLS LAST,
                                        new_price DESC NULLS LAST, id ASC) AS rn
  FROM promotions
  WHERE province IS NOT NULL AND cspcid IS NOT NULL AND date_from <= DATE '2024-06-15' AND DATE '2024-06-15' <= date_to)
WHERE rn = 1
