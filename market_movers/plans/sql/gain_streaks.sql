-- Longest run of consecutive gaining clean EQ rows per symbol, and its last date.
WITH @clean@,
r AS (
  SELECT symbol, trade_date, close_price > open_price AS gaining,
         sum(CASE WHEN close_price > open_price THEN 0 ELSE 1 END)
           OVER (PARTITION BY symbol ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS run_id
  FROM clean WHERE series = 'EQ'),
runs AS (SELECT symbol, run_id, count(*) AS len, max(trade_date) AS run_end FROM r WHERE gaining GROUP BY ALL),
best AS (SELECT symbol, len, run_end FROM runs QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY len DESC, run_end DESC) = 1)
SELECT s.symbol, coalesce(b.len, 0) AS longest_streak, b.run_end AS streak_end
FROM (SELECT DISTINCT symbol FROM r) s LEFT JOIN best b USING (symbol)
