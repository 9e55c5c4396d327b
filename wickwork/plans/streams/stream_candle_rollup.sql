-- uses: interval_candles
FROM interval_candles WHERE interval_name IN ('1m', '5m', '15m', '1h', '1d')
