WITH events AS (
    SELECT unnest([from_station_name, to_station_name]) AS station, unnest([started, ended]) AS moment,
           unnest([-1, 1]) AS change
    FROM ($export_lines) WHERE ended >= started
)
SELECT station, moment::DATE::VARCHAR AS date, count(*) FILTER (change < 0) AS departures,
       count(*) FILTER (change > 0) AS arrivals, sum(change)::BIGINT AS net,
       greatest(0, -min(balance))::BIGINT AS bikes_needed
FROM (SELECT *, sum(change) OVER (PARTITION BY station, moment::DATE ORDER BY moment) AS balance FROM events)
WHERE station IS NOT NULL
GROUP BY ALL
