SELECT site_id, topic, msg_key, partition_id, msg_offset, msg_value,
       count(*) OVER (PARTITION BY site_id, topic, msg_key) - 1 AS superseded
FROM (SELECT DISTINCT * FROM result_messages WHERE msg_key IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY site_id, topic, msg_key ORDER BY msg_time DESC, partition_id DESC, msg_offset DESC) = 1
