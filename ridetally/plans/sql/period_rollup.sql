WITH periods AS (
    SELECT *, unnest(['week', 'month', 'all']) AS level,
           unnest([date_trunc('week', day)::DATE::VARCHAR, left(date, 7), 'all']) AS period
    FROM ($export_lines) WHERE day IS NOT NULL
)
SELECT level, period, count(*) AS tripsCount, count(DISTINCT day) AS days, avg(finite_duration) AS averageDuration,
       first(from_station ORDER BY so_far DESC, place) AS station, max(so_far) AS trips
FROM (SELECT *, count(*) OVER (PARTITION BY level, period, from_station ORDER BY place) AS so_far FROM periods)
GROUP BY level, period
