-- Landed EQ closes back-adjusted for splits found from the stated previous close.
WITH @deliveries@, @lines@,
q AS (
  SELECT symbol, trade_date, close_price,
         CASE WHEN TRY_CAST(trim(prevclose) AS DECIMAL(38,10)) BETWEEN 0 AND 99999999.99
              THEN CAST(TRY_CAST(trim(prevclose) AS DECIMAL(38,10)) AS DECIMAL(10,2)) END AS prevclose
  FROM latest WHERE series = 'EQ'),
p AS (
  SELECT *, lag(trade_date) OVER w AS pd, lag(close_price) OVER w AS pc
  FROM q WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
r AS (
  SELECT *, CASE WHEN pd IS NOT NULL AND prevclose > 0
                 THEN floor(CAST(pc AS DOUBLE) / CAST(prevclose AS DOUBLE) + 0.5) END AS whole
  FROM p),
f AS (
  SELECT *, CASE WHEN whole >= 2 AND abs(pc - CAST(whole AS BIGINT) * prevclose) * 50 <= CAST(whole AS BIGINT) * prevclose
                 THEN whole END AS factor
  FROM r)
SELECT symbol, trade_date, close_price AS close,
       coalesce(product(factor) OVER (PARTITION BY symbol ORDER BY trade_date
                ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1.0) AS adjustment,
       CAST(close_price AS DOUBLE) / coalesce(product(factor) OVER (PARTITION BY symbol ORDER BY trade_date
                ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1.0) AS adjusted_close
FROM f
