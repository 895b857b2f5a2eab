-- After all deliveries: every session's accepted quotes from its latest-landed delivery.
WITH @deliveries@, @lines@
SELECT symbol, trade_date, series, open_price, close_price FROM latest
