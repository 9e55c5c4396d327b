-- uses: compared
SELECT symbol, window_start, status, close, volume, ex_close, ex_volume
FROM compared
WHERE status <> 'match' AND (status = 'only_exchange' AND ex_volume = 0) IS NOT TRUE
