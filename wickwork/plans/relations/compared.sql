-- Our minute candles beside the exchange's, with the names of the values that differ.
-- uses: minute_candles, exchange_minutes
SELECT *,
    [pair[1] FOR pair IN [('open', open, ex_open), ('high', high, ex_high), ('low', low, ex_low),
            ('close', close, ex_close), ('volume', volume, ex_volume)]
        IF (abs(pair[2] - pair[3]) <= 1e-9 * greatest(1, abs(pair[3]))) IS NOT TRUE] AS differences,
    CASE WHEN on_exchange IS NULL THEN 'only_computed' WHEN trades_count IS NULL THEN 'only_exchange'
        WHEN len(differences) = 0 THEN 'match' ELSE 'mismatch' END AS status
FROM minute_candles FULL JOIN exchange_minutes USING (symbol, window_start)
