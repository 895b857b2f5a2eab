-- Runs of at least 5 consecutive clean EQ rows of a symbol with the same close.
WITH @clean@,
c AS (
  SELECT symbol, trade_date, close_price,
         CASE WHEN close_price = lag(close_price) OVER w THEN 0 ELSE 1 END AS chg
  FROM clean WHERE series = 'EQ' WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
r AS (SELECT *, sum(chg) OVER (PARTITION BY symbol ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS run_id FROM c)
SELECT symbol, min(trade_date) AS run_start, max(trade_date) AS run_end, count(*) AS sessions,
       any_value(close_price) AS close_price
FROM r GROUP BY symbol, run_id HAVING count(*) >= 5
