-- Calendar dates between the first and last session file that no quote file names.
WITH @deliveries@,
cal AS (
  SELECT CAST(unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY)) AS DATE) AS missing_date
  FROM deliveries)
SELECT missing_date, dayname(missing_date) AS weekday
FROM cal WHERE missing_date NOT IN (SELECT trade_date FROM deliveries)
