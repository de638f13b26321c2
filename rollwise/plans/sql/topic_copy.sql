-- The topic as it is: every message with all columns.
SELECT kafka_partition, kafka_offset, broker_ts, msg_key, msg_value, topic FROM log_messages
