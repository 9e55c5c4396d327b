-- uses: interval_candles
FROM interval_candles
