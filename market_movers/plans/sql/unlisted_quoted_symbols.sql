-- Stored symbols with no securities master row.
SELECT symbol, count(*) AS rows, min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(DISTINCT series) AS series_count
FROM price_history
WHERE symbol NOT IN (SELECT upper(trim(symbol)) FROM equity_listing WHERE symbol IS NOT NULL)
GROUP BY symbol
