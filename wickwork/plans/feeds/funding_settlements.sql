-- uses: messages
SELECT *, funding_rate * 109500 AS annual_pct,
    sum(funding_rate) OVER (PARTITION BY symbol ORDER BY funding_ts) AS cumulative_rate
FROM (
    SELECT symbol, event_ts AS funding_ts, count(*) AS announcements,
        last(funding_rate ORDER BY msg_ts, partition_id, msg_offset) AS funding_rate,
        max(msg_ts) AS announced_at
    FROM messages
    WHERE topic = 'other' AND feed IN ('markPrice', 'fundingRate') AND symbol IS NOT NULL
        AND funding_rate IS NOT NULL AND msg_ts < event_ts
    GROUP BY ALL
)
