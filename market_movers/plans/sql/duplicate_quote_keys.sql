-- Quote keys stored more than once and whether the copies agree.
SELECT symbol, trade_date, series, count(*) AS row_count,
       count(DISTINCT (open_price, close_price)) AS distinct_prices,
       count(DISTINCT (open_price, close_price)) > 1 AS conflicting
FROM price_history GROUP BY symbol, trade_date, series HAVING count(*) > 1
