-- After all deliveries: advancing, declining and unchanged accepted EQ quotes per session.
WITH @deliveries@, @lines@
SELECT trade_date, count(*) FILTER (WHERE close_price > open_price) AS advancers,
       count(*) FILTER (WHERE close_price < open_price) AS decliners,
       count(*) FILTER (WHERE close_price = open_price) AS unchanged
FROM latest WHERE series = 'EQ' GROUP BY trade_date
