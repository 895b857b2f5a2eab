-- Close-to-close return and opening gap of each clean EQ row against the symbol's previous row.
WITH @clean@,
p AS (
  SELECT symbol, trade_date, open_price, close_price,
         lag(trade_date) OVER w AS previous_date, lag(close_price) OVER w AS previous_close
  FROM clean WHERE series = 'EQ'
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
SELECT symbol, trade_date, previous_date, previous_close,
       CAST((close_price - previous_close) * 100 AS DOUBLE) / NULLIF(CAST(previous_close * 100 AS DOUBLE), 0) AS close_return,
       CAST((open_price - previous_close) * 100 AS DOUBLE) / NULLIF(CAST(previous_close * 100 AS DOUBLE), 0) AS gap
FROM p WHERE previous_date IS NOT NULL
