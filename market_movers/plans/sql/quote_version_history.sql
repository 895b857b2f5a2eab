-- Runs of consecutive deliveries of a session that accept a quote with the same prices.
WITH @deliveries@, @lines@,
counted AS (
  SELECT trade_date, landed_at, max(delivery_id) AS delivery_id FROM deliveries GROUP BY ALL),
placed AS (
  SELECT *, row_number() OVER w AS nth, lead(landed_at) OVER w AS replaced_at
  FROM counted WINDOW w AS (PARTITION BY trade_date ORDER BY landed_at)),
q AS (
  SELECT a.symbol, a.series, a.trade_date, a.open_price, a.close_price, p.nth, p.landed_at, p.replaced_at
  FROM accepted a JOIN placed p USING (delivery_id)),
starts AS (
  SELECT *, CASE WHEN lag(nth) OVER w = nth - 1 AND lag(open_price) OVER w = open_price
                  AND lag(close_price) OVER w = close_price THEN 0 ELSE 1 END AS starts
  FROM q WINDOW w AS (PARTITION BY symbol, series, trade_date ORDER BY nth)),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY symbol, series, trade_date ORDER BY nth) AS run FROM starts)
SELECT symbol, series, trade_date, open_price, close_price, min(landed_at) AS known_from,
       CASE WHEN count(replaced_at) = count(*) THEN max(replaced_at) END AS known_to
FROM runs GROUP BY symbol, series, trade_date, open_price, close_price, run
