-- The readable station count records, each once, with their place in log order.
SELECT site_id, split_part(msg_key, '|', 1) AS date, substr(msg_key, length(date) + 2) AS station,
       msg_value::BIT::BIGINT AS trips, row_number() OVER (ORDER BY msg_time, partition_id, msg_offset) AS place
FROM (SELECT DISTINCT * FROM station_count_messages WHERE contains(msg_key, '|') AND octet_length(msg_value) = 8)
