-- uses: minute_candles
FROM minute_candles
