-- The records of all topics, with times in plain UTC.
SELECT * REPLACE (make_timestamp(epoch_us(msg_ts)) AS msg_ts)
FROM (
    FROM trade_topic UNION ALL FROM depth_topic UNION ALL FROM kline_topic UNION ALL FROM other_topic
)
