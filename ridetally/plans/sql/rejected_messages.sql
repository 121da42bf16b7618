SELECT partition_id, msg_offset, coalesce(message.reason, 'bad_duration') AS reason,
       if(message.reason IS NULL, 'average', 'all') AS dropped_from, msg_value
FROM ($inspected_messages) AS message
WHERE message.reason IS NOT NULL OR duration IS NULL
