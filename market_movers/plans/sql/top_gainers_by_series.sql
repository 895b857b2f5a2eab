-- The 10 best gains within every series on the latest session, listed or not.
WITH @clean@,
g AS (
  SELECT series, symbol,
         CAST((close_price - open_price) * 100 AS DOUBLE) / NULLIF(CAST(open_price * 100 AS DOUBLE), 0) AS gain
  FROM clean WHERE trade_date = (SELECT max(trade_date) FROM price_history))
SELECT series, CAST(row_number() OVER (PARTITION BY series ORDER BY gain DESC NULLS LAST, symbol) AS BIGINT) AS rank,
       symbol, gain
FROM g
QUALIFY rank <= 10
