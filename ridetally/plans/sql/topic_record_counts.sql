WITH pooled AS (
    SELECT site_id, topic, partition_id, msg_offset FROM result_messages
    UNION SELECT 0, 'topic1', partition_id, msg_offset FROM trip_messages
    UNION SELECT site_id, 'station-count-topic', partition_id, msg_offset FROM station_count_messages
)
SELECT site_id, topic, partition_id, count(*) AS records, min(msg_offset) AS first_offset,
       max(msg_offset) + 1 AS end_offset, (sum(count(*)) OVER (PARTITION BY site_id, topic))::BIGINT AS topic_records
FROM pooled
GROUP BY site_id, topic, partition_id
