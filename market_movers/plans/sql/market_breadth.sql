-- Per session: clean EQ rows that rose, fell or stayed flat from open to close.
WITH @clean@
SELECT trade_date,
       count(*) FILTER (WHERE close_price > open_price) AS advancers,
       count(*) FILTER (WHERE close_price < open_price) AS decliners,
       count(*) FILTER (WHERE close_price = open_price) AS unchanged,
       CAST(count(*) FILTER (WHERE close_price > open_price) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE close_price < open_price), 0) AS ratio
FROM clean WHERE series = 'EQ' GROUP BY trade_date
