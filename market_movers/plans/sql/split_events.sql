-- EQ quotes whose actual previous close is within 2% of a whole multiple (2 or more) of the stated one.
WITH @deliveries@, @lines@,
q AS (
  SELECT symbol, trade_date, close_price,
         CASE WHEN TRY_CAST(trim(prevclose) AS DECIMAL(38,10)) BETWEEN 0 AND 99999999.99
              THEN CAST(TRY_CAST(trim(prevclose) AS DECIMAL(38,10)) AS DECIMAL(10,2)) END AS prevclose
  FROM latest WHERE series = 'EQ'),
p AS (
  SELECT *, lag(trade_date) OVER w AS previous_date, lag(close_price) OVER w AS previous_close
  FROM q WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
f AS (
  SELECT *, CAST(floor(CAST(previous_close AS DOUBLE) / CAST(prevclose AS DOUBLE) + 0.5) AS BIGINT) AS factor
  FROM p WHERE prevclose > 0 AND previous_close IS NOT NULL)
SELECT symbol, trade_date, previous_date, factor, previous_close, prevclose
FROM f WHERE factor >= 2 AND abs(previous_close - factor * prevclose) * 50 <= factor * prevclose
