-- How often each listed symbol made the daily top 25 over the 30 latest sessions.
WITH @clean@, @names@, @win30@,
g AS (
  SELECT c.trade_date, n.name, c.symbol,
         CAST((c.close_price - c.open_price) * 100 AS DOUBLE)
           / NULLIF(CAST(c.open_price * 100 AS DOUBLE), 0) AS gain
  FROM clean c JOIN names n USING (symbol), win
  WHERE c.series = 'EQ' AND c.trade_date BETWEEN win.s AND win.e),
daily AS (
  SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY gain DESC NULLS LAST, symbol) AS rank
  FROM g QUALIFY rank <= 25)
SELECT symbol, min(name) AS name, count(*) AS days_in_top, CAST(min(rank) AS BIGINT) AS best_rank,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM daily GROUP BY symbol
