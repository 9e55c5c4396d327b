-- uses: trades
SELECT symbol, count(*) AS examples,
    if(max(x) - min(x) >= 1e-9, regr_slope(y, x), NULL) AS slope,
    if(max(x) - min(x) >= 1e-9, regr_intercept(y, x), NULL) AS intercept,
    if(max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9, corr(y, x) ^ 2, NULL) AS r_squared
FROM (
    SELECT symbol, window_start, 10000 * ln(arg_max(price, n) / arg_min(price, n)) AS y,
        sum(if(side = 'BUY', quantity, -quantity)) / sum(quantity) AS x
    FROM trades
    WHERE side IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 2
)
GROUP BY symbol
HAVING count(*) >= 5
