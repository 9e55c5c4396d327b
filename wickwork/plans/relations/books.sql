-- Every level at the end of each minute with changes; `live` is its side while it has a quantity.
-- uses: levels
SELECT symbol, active.window_start, side, price, arg_max(quantity, n) AS quantity,
    if(arg_max(quantity, n) > 0, side, NULL) AS live
FROM (SELECT DISTINCT symbol, window_start FROM levels) AS active JOIN levels USING (symbol)
WHERE levels.window_start <= active.window_start
GROUP BY symbol, active.window_start, side, price
