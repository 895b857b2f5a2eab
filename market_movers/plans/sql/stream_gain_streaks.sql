-- After all deliveries: each EQ symbol's run of gaining quotes up to its latest one.
WITH @deliveries@, @lines@,
q AS (SELECT symbol, trade_date, close_price > open_price AS gained FROM latest WHERE series = 'EQ'),
s AS (SELECT symbol, max(trade_date) AS last_date, max(trade_date) FILTER (NOT gained) AS stop FROM q GROUP BY symbol)
SELECT s.symbol, s.last_date, count(q.trade_date) AS streak, min(q.trade_date) AS streak_start
FROM s LEFT JOIN q ON q.symbol = s.symbol AND (s.stop IS NULL OR q.trade_date > s.stop)
GROUP BY s.symbol, s.last_date
