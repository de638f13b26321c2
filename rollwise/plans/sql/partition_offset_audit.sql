-- Per partition: offset range, messages, missing offsets and arrival range.
SELECT kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       count(*)::BIGINT AS messages,
       (max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset))::BIGINT AS missing,
       min(broker_ts) AS first_ts, max(broker_ts) AS last_ts
FROM log_messages GROUP BY kafka_partition
