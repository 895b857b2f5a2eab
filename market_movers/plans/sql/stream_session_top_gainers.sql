-- After all deliveries: per session, the top 25 listed EQ gainers of its latest delivery.
WITH @deliveries@, @lines@, @names@,
g AS (
  SELECT l.trade_date, n.name, l.symbol,
         CAST((l.close_price - l.open_price) * 100 AS DOUBLE) / NULLIF(CAST(l.open_price * 100 AS DOUBLE), 0) AS gain
  FROM latest l JOIN names n USING (symbol) WHERE l.series = 'EQ')
SELECT trade_date, CAST(row_number() OVER (PARTITION BY trade_date ORDER BY gain DESC NULLS LAST, symbol) AS BIGINT) AS rank,
       name, symbol, gain
FROM g QUALIFY rank <= 25
