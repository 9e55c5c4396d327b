-- uses: messages, intervals
WITH kept AS (
    SELECT symbol, k_interval AS interval_name, k_start AS window_start,
        [k_open, k_high, k_low, k_close, k_volume] AS ohlcv
    FROM messages
    WHERE topic = 'kline' AND k_closed AND symbol IS NOT NULL AND k_start IS NOT NULL
        AND list_count(ohlcv) = 5
    QUALIFY row_number() OVER (
        PARTITION BY symbol, k_interval, k_start
        ORDER BY msg_ts DESC, partition_id DESC, msg_offset DESC) = 1
), minutes AS (
    SELECT symbol AS minute_symbol, window_start AS minute_start,
        if(ohlcv[5] > 0, ohlcv, NULL) AS traded
    FROM kept
    WHERE interval_name = '1m'
), summed AS (
    SELECT symbol, interval_name, window_start, ohlcv,
        date_diff('minute', window_start, window_start + length) AS minutes_expected,
        count(minute_start) AS minutes_found,
        [arg_min(traded[1], minute_start), max(traded[2]), min(traded[3]),
            arg_max(traded[4], minute_start), sum(traded[5])] AS merged
    FROM kept JOIN intervals USING (interval_name)
        LEFT JOIN minutes ON minute_symbol = symbol
            AND minute_start >= window_start AND minute_start < window_start + length
    WHERE interval_name <> '1m'
    GROUP BY ALL
)
SELECT symbol, interval_name, window_start, minutes_expected, minutes_found,
    CASE WHEN minutes_found <> minutes_expected THEN 'incomplete'
        WHEN merged[5] IS NULL THEN if(ohlcv[5] = 0, 'match', 'mismatch')
        WHEN list_bool_and(
            [abs(merged[i] - ohlcv[i]) <= 1e-9 * greatest(1, abs(ohlcv[i])) FOR i IN range(1, 6)])
            THEN 'match'
        ELSE 'mismatch' END AS status
FROM summed
