-- Landed quotes whose stated previous close differs from the actual previous close.
WITH @deliveries@, @lines@,
q AS (
  SELECT symbol, series, trade_date, close_price,
         CASE WHEN TRY_CAST(trim(prevclose) AS DECIMAL(38,10)) BETWEEN 0 AND 99999999.99
              THEN CAST(TRY_CAST(trim(prevclose) AS DECIMAL(38,10)) AS DECIMAL(10,2)) END AS prevclose
  FROM latest),
p AS (
  SELECT *, lag(trade_date) OVER w AS previous_date, lag(close_price) OVER w AS previous_close
  FROM q WINDOW w AS (PARTITION BY symbol, series ORDER BY trade_date))
SELECT symbol, series, trade_date, previous_date, previous_close, prevclose,
       CAST(previous_close * 100 AS DOUBLE) / NULLIF(CAST(prevclose * 100 AS DOUBLE), 0) AS ratio
FROM p
WHERE previous_date IS NOT NULL AND (prevclose IS NULL OR prevclose <> previous_close)
