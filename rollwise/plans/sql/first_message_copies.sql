-- The first arrival of every distinct (key, value) message and its copies.
SELECT kafka_partition, kafka_offset, copies
FROM (
    SELECT kafka_partition, kafka_offset,
           row_number() OVER (PARTITION BY msg_key, msg_value ORDER BY broker_ts, kafka_partition, kafka_offset) AS rn,
           count(*) OVER (PARTITION BY msg_key, msg_value)::BIGINT AS copies
    FROM log_messages
)
WHERE rn = 1
