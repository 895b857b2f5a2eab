-- Per session on both sides: quotes that match, differ, or exist on one side only.
WITH @clean@, @deliveries@, @lines@,
both_dates AS (SELECT DISTINCT trade_date FROM clean INTERSECT SELECT DISTINCT trade_date FROM latest),
pairs AS (
  SELECT coalesce(h.trade_date, l.trade_date) AS trade_date,
         h.open_price AS ho, h.close_price AS hc, l.open_price AS lo, l.close_price AS lc
  FROM (SELECT * FROM clean WHERE trade_date IN (SELECT trade_date FROM both_dates)) h
  FULL OUTER JOIN (SELECT * FROM latest WHERE trade_date IN (SELECT trade_date FROM both_dates)) l
    ON h.trade_date = l.trade_date AND h.symbol = l.symbol AND h.series = l.series)
SELECT trade_date,
       count(*) FILTER (WHERE ho IS NOT NULL AND lo IS NOT NULL AND ho = lo AND hc = lc) AS matched,
       count(*) FILTER (WHERE ho IS NOT NULL AND lo IS NOT NULL AND NOT (ho = lo AND hc = lc)) AS differing,
       count(*) FILTER (WHERE lo IS NULL) AS only_history,
       count(*) FILTER (WHERE ho IS NULL) AS only_landing
FROM pairs GROUP BY trade_date
