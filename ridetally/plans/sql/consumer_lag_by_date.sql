WITH ends AS (
    SELECT DISTINCT partition_id, msg_time,
           max(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_time) + 1 AS end_offset
    FROM trip_messages
), lags AS (
    SELECT group_name, make_timestamp(epoch_us(commit_time))::DATE::VARCHAR AS date,
           greatest(end_offset - next_offset, 0) AS behind
    FROM (SELECT DISTINCT * FROM offset_commits) AS saved
    ASOF LEFT JOIN ends ON saved.partition_id = ends.partition_id AND commit_time >= msg_time
)
SELECT group_name, date, count(*) AS commits, avg(behind) AS mean_lag, max(behind) AS max_lag FROM lags GROUP BY ALL
