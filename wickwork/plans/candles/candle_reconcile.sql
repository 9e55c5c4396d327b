-- uses: compared
SELECT symbol, window_start, open, high, low, close, volume,
    ex_open, ex_high, ex_low, ex_close, ex_volume, status,
    if(status = 'mismatch', array_to_string(differences, ','), NULL) AS differing,
    trades_count - ex_trades AS trades_diff
FROM compared
