-- Changes of a symbol's segment series between its consecutive dates with exactly one such series.
WITH d AS (
  SELECT symbol, trade_date, min(series) AS s FROM price_history
  WHERE series IN ('EQ', 'BE', 'BZ', 'SM', 'ST')
  GROUP BY symbol, trade_date HAVING count(DISTINCT series) = 1),
p AS (
  SELECT symbol, trade_date, s AS to_series, lag(trade_date) OVER w AS previous_date, lag(s) OVER w AS from_series
  FROM d WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
SELECT symbol, trade_date, previous_date, from_series, to_series FROM p
WHERE from_series IS NOT NULL AND from_series <> to_series
