-- uses: levels
SELECT symbol, side, price, quantity, msg_ts AS updated_at
FROM levels
QUALIFY n = max(n) OVER (PARTITION BY symbol, side, price) AND quantity > 0
