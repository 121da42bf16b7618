-- One running count over the whole history, which is also looked at every midnight.
WITH events AS (
    SELECT unnest([started, ended, day::TIMESTAMP]) AS moment, unnest([1, -1, 0]) AS change
    FROM ($export_lines) WHERE ended > started AND ended <= started + INTERVAL 24 HOURS
)
SELECT moment::DATE::VARCHAR AS date, count(*) FILTER (change > 0) AS trips, max(under_way)::BIGINT AS peak,
       strftime(first(moment ORDER BY under_way DESC, moment), '%H:%M:%S') AS peak_time
FROM (SELECT *, sum(change) OVER (ORDER BY moment) AS under_way FROM events)
GROUP BY moment::DATE
HAVING max(change) > 0
