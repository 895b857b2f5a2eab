-- The 25 best open-to-close gains of listed EQ symbols on the latest session.
WITH @clean@, @names@,
g AS (
  SELECT c.symbol, n.name,
         CAST((c.close_price - c.open_price) * 100 AS DOUBLE)
           / NULLIF(CAST(c.open_price * 100 AS DOUBLE), 0) AS gain
  FROM clean c JOIN names n USING (symbol)
  WHERE c.series = 'EQ' AND c.trade_date = (SELECT max(trade_date) FROM price_history))
SELECT CAST(row_number() OVER (ORDER BY gain DESC NULLS LAST, symbol) AS BIGINT) AS rank,
       name, symbol, gain
FROM g
QUALIFY rank <= 25
ORDER BY rank
