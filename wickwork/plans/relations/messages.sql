-- Records with every known field, null where unreadable. A column's prefix picks its reading rule.
-- uses: documents
SELECT *, split(stream, '@')[2] AS feed
FROM (
    SELECT topic, partition_id, msg_offset, msg_ts, msg_key, msg_value, doc,
        CASE WHEN json_type(COLUMNS('^text_(.*)')) = 'VARCHAR'
            THEN COLUMNS('^text_(.*)') ->> '$' END AS '\1',
        CASE WHEN json_type(COLUMNS('^flag_(.*)')) = 'BOOLEAN'
            THEN COLUMNS('^flag_(.*)')::BOOLEAN END AS '\1',
        CASE WHEN regexp_full_match(COLUMNS('^number_(.*)'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(COLUMNS('^number_(.*)') AS DOUBLE))
            THEN try_cast(COLUMNS('^number_(.*)') AS DOUBLE) END AS '\1',
        CASE WHEN regexp_full_match(COLUMNS('^count_(.*)'), '\d+')
            THEN try_cast(COLUMNS('^count_(.*)') AS BIGINT) END AS '\1',
        CASE WHEN regexp_full_match(COLUMNS('^time_(.*)'), '\d+')
                AND try_cast(COLUMNS('^time_(.*)') AS BIGINT) < epoch_ms(TIMESTAMP '2100-01-01')
            THEN epoch_ms(try_cast(COLUMNS('^time_(.*)') AS BIGINT)) END AS '\1'
    FROM (
        SELECT *,
            doc -> '$.symbol' AS text_symbol, doc -> '$.stream' AS text_stream,
            doc ->> '$.ts' AS time_collector_ts,
            doc ->> '$.data.p' AS number_price, doc ->> '$.data.q' AS number_quantity,
            doc ->> '$.data.T' AS time_event_ts, doc -> '$.data.m' AS flag_is_buyer_maker,
            doc ->> '$.data.b' AS number_bid_price, doc ->> '$.data.B' AS number_bid_qty,
            doc ->> '$.data.a' AS number_ask_price, doc ->> '$.data.A' AS number_ask_qty,
            doc ->> '$.data.c' AS number_close, doc ->> '$.data.P' AS number_change_pct,
            doc ->> '$.data.v' AS number_volume, doc ->> '$.data.r' AS number_funding_rate,
            doc ->> '$.data.oi' AS number_open_interest,
            doc ->> '$.data.lsr' AS number_long_short_ratio,
            doc ->> '$.data.b[0][0]' AS number_first_bid, doc ->> '$.data.a[0][0]' AS number_first_ask,
            doc -> '$.data.o.S' AS text_o_side, doc ->> '$.data.o.p' AS number_o_price,
            doc ->> '$.data.o.q' AS number_o_quantity,
            doc ->> '$.data.k.t' AS time_k_start, doc -> '$.data.k.s' AS text_k_symbol,
            doc -> '$.data.k.i' AS text_k_interval, doc -> '$.data.k.x' AS flag_k_closed,
            doc ->> '$.data.k.o' AS number_k_open, doc ->> '$.data.k.h' AS number_k_high,
            doc ->> '$.data.k.l' AS number_k_low, doc ->> '$.data.k.c' AS number_k_close,
            doc ->> '$.data.k.v' AS number_k_volume, doc ->> '$.data.k.n' AS count_k_trades
        FROM documents
    )
)
