-- Largest peak-to-trough fall of each EQ symbol's clean close over the whole history.
WITH @clean@,
e AS (SELECT symbol, trade_date, close_price FROM clean WHERE series = 'EQ'),
pk AS (
  SELECT *, max(close_price) OVER (PARTITION BY symbol ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS peak
  FROM e),
d AS (
  SELECT pk.symbol, pk.trade_date,
         (SELECT min(x.trade_date) FROM e x WHERE x.symbol = pk.symbol AND x.trade_date <= pk.trade_date
            AND x.close_price = pk.peak) AS peak_date,
         CAST((pk.peak - pk.close_price) * 100 AS DOUBLE) / CAST(pk.peak * 100 AS DOUBLE) AS drawdown
  FROM pk WHERE pk.peak <> 0)
SELECT symbol, drawdown AS max_drawdown, peak_date, trade_date AS trough_date
FROM d QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, trade_date) = 1
