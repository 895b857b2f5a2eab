-- Each EQ symbol quoted on the latest session: its 52-week high and low close.
WITH @clean@,
a AS (SELECT max(trade_date) AS d FROM price_history),
g AS (
  SELECT symbol, max(CASE WHEN trade_date = a.d THEN close_price END) AS close_price,
         max(close_price) AS high_close, min(close_price) AS low_close
  FROM clean, a
  WHERE series = 'EQ' AND trade_date BETWEEN a.d - INTERVAL 364 DAY AND a.d
  GROUP BY symbol)
SELECT symbol, close_price, high_close, low_close,
       CAST((close_price - high_close) * 100 AS DOUBLE) / NULLIF(CAST(high_close * 100 AS DOUBLE), 0) AS from_high,
       CAST((close_price - low_close) * 100 AS DOUBLE) / NULLIF(CAST(low_close * 100 AS DOUBLE), 0) AS from_low
FROM g WHERE close_price IS NOT NULL
