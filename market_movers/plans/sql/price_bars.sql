-- Weekly and monthly bars of the accepted EQ quotes of each symbol.
WITH @deliveries@, @lines@,
q AS (
  SELECT symbol, trade_date, open_price, close_price,
         CASE WHEN TRY_CAST(trim(high) AS DECIMAL(38,10)) BETWEEN 0 AND 99999999.99
              THEN CAST(TRY_CAST(trim(high) AS DECIMAL(38,10)) AS DECIMAL(10,2)) END AS high,
         CASE WHEN TRY_CAST(trim(low) AS DECIMAL(38,10)) BETWEEN 0 AND 99999999.99
              THEN CAST(TRY_CAST(trim(low) AS DECIMAL(38,10)) AS DECIMAL(10,2)) END AS low,
         CASE WHEN regexp_full_match(trim(tottrdqty), '[+-]?[0-9]+') THEN TRY_CAST(trim(tottrdqty) AS BIGINT) END AS qty
  FROM latest WHERE series = 'EQ'),
p AS (
  SELECT 'week' AS period, CAST(date_trunc('week', trade_date) AS DATE) AS period_start, * FROM q
  UNION ALL
  SELECT 'month', CAST(date_trunc('month', trade_date) AS DATE), * FROM q)
SELECT period, period_start, symbol, arg_min(open_price, trade_date) AS open_price, max(high) AS high_price,
       min(low) AS low_price, arg_max(close_price, trade_date) AS close_price,
       CAST(coalesce(sum(qty), 0) AS DECIMAL(38,0)) AS traded_qty, count(*) AS sessions
FROM p GROUP BY period, period_start, symbol
