-- For each of the 30 latest sessions, the 25 best gains of listed EQ symbols.
WITH @clean@, @names@, @win30@,
g AS (
  SELECT c.trade_date, n.name, c.symbol,
         CAST((c.close_price - c.open_price) * 100 AS DOUBLE)
           / NULLIF(CAST(c.open_price * 100 AS DOUBLE), 0) AS gain
  FROM clean c JOIN names n USING (symbol), win
  WHERE c.series = 'EQ' AND c.trade_date BETWEEN win.s AND win.e)
SELECT trade_date, name, symbol, gain,
       CAST(row_number() OVER (PARTITION BY trade_date ORDER BY gain DESC NULLS LAST, symbol) AS BIGINT) AS rank
FROM g
QUALIFY rank <= 25
ORDER BY trade_date, rank
