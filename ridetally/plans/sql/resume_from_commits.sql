WITH grid AS (
    SELECT *, unnest((SELECT list(DISTINCT group_name) FROM offset_commits)) AS group_name
    FROM (SELECT partition_id, min(msg_offset) AS lowest, max(msg_offset) AS highest FROM trip_messages GROUP BY ALL)
), in_force AS (
    SELECT * FROM offset_commits
    QUALIFY row_number() OVER (PARTITION BY group_name, partition_id ORDER BY commit_time DESC, next_offset DESC) = 1
), points AS (
    SELECT group_name, partition_id, NOT coalesce(next_offset BETWEEN lowest AND highest + 1, false) AS was_reset,
           if(was_reset, lowest, next_offset) AS resume_offset
    FROM grid LEFT JOIN in_force USING (group_name, partition_id)
)
SELECT group_name, partition_id, resume_offset, was_reset,
       count(*) FILTER (msg_offset >= resume_offset) AS unread_messages,
       count(*) FILTER (msg_offset >= resume_offset AND reason IS NULL) AS unread_trips
FROM points JOIN ($inspected_messages) USING (partition_id)
GROUP BY ALL
