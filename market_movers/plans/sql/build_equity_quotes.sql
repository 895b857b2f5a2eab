-- Distinct EQ rows without the series column.
SELECT DISTINCT symbol, trade_date, open_price, close_price
FROM price_history WHERE series = 'EQ'
