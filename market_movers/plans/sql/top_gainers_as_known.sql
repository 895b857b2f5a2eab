-- Per session and age, the top 25 listed EQ gainers of the delivery that was the latest known at the end of that day.
WITH @deliveries@, @lines@, @names@,
ages AS (
  SELECT trade_date, age, CAST(trade_date + CAST(age + 1 AS INTEGER) AS TIMESTAMP) AS as_of
  FROM (SELECT DISTINCT trade_date FROM deliveries), (VALUES (0), (1), (7)) v(age)),
known AS (
  SELECT a.trade_date, a.age, a.as_of, d.delivery_id
  FROM ages a JOIN deliveries d ON d.trade_date = a.trade_date AND CAST(d.landed_at AS TIMESTAMP) < a.as_of
  QUALIFY row_number() OVER (PARTITION BY a.trade_date, a.age ORDER BY d.landed_at DESC, d.delivery_id DESC) = 1),
g AS (
  SELECT k.trade_date, k.age, k.as_of, n.name, q.symbol,
         CAST((q.close_price - q.open_price) * 100 AS DOUBLE) / NULLIF(CAST(q.open_price * 100 AS DOUBLE), 0) AS gain
  FROM known k JOIN accepted q USING (delivery_id) JOIN names n ON n.symbol = q.symbol WHERE q.series = 'EQ')
SELECT trade_date, age, as_of,
       row_number() OVER (PARTITION BY trade_date, age ORDER BY gain DESC NULLS LAST, symbol) AS rank, name, symbol, gain
FROM g QUALIFY rank <= 25
