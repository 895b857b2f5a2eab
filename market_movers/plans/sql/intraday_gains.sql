-- Gain of every clean quote, all series, and its rank among the session's EQ quotes.
WITH @clean@,
g AS (
  SELECT symbol, trade_date, series,
         CAST((close_price - open_price) * 100 AS DOUBLE) / NULLIF(CAST(open_price * 100 AS DOUBLE), 0) AS gain
  FROM clean)
SELECT symbol, trade_date, series, gain,
       CASE WHEN series = 'EQ' THEN CAST(row_number() OVER (
         PARTITION BY trade_date, series ORDER BY gain DESC NULLS LAST, symbol) AS BIGINT) END AS session_rank
FROM g
