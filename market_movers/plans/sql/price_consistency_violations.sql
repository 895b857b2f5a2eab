-- Accepted traded quotes whose high, low, open and close contradict each other.
WITH @deliveries@, @lines@,
q AS (
  SELECT trade_date, symbol, series, open_price AS o, close_price AS c,
         TRY_CAST(trim(high) AS DECIMAL(38,10)) AS h, TRY_CAST(trim(low) AS DECIMAL(38,10)) AS l
  FROM latest WHERE open_price <> 0)
SELECT trade_date, symbol, series, unnest(list_filter([
  CASE WHEN h IS NULL OR l IS NULL THEN 'high_missing' END,
  CASE WHEN h < o OR h < c THEN 'high_below' END,
  CASE WHEN l > o OR l > c THEN 'low_above' END,
  CASE WHEN l > h THEN 'low_over_high' END,
  CASE WHEN h >= 100 * c THEN 'implausible_high' END], lambda x: x IS NOT NULL)) AS rule
FROM q
