-- Records with business id 1 or 2 and their route.
SELECT arrival_seq, biz_id::VARCHAR AS route FROM biz_records WHERE biz_id IN (1, 2)
