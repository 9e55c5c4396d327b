-- The candle intervals, with the time that their windows are aligned to.
SELECT interval_name,
    (interval_name[:-2] || MAP {'m': ' minutes', 'h': ' hours', 'd': ' days', 'w': ' weeks',
        'M': ' months'}[interval_name[-1]])::INTERVAL AS length,
    if(interval_name = '1w', TIMESTAMP '1970-01-05', TIMESTAMP '1970-01-01') AS origin
FROM unnest(split('1m 3m 5m 15m 30m 1h 2h 4h 6h 8h 12h 1d 3d 1w 1M', ' ')) AS names(interval_name)
