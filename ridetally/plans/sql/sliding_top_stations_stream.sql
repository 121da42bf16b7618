WITH spanned AS (
    SELECT *, date_trunc('hour', started) - to_hours(unnest([0, 1, 2])) AS span
    FROM ($logged_trips)
    WHERE started IS NOT NULL
), ranked AS (
    SELECT span, station, count(*) AS trips,
           row_number() OVER (PARTITION BY span ORDER BY count(*) DESC, min(moment)) AS rank
    FROM (SELECT span, unnest([from_station, to_station]) AS station, 2 * place + unnest([0, 1]) AS moment FROM spanned)
    GROUP BY span, station
)
SELECT span::VARCHAR AS span_start, list(station ORDER BY rank) AS stations, list(trips ORDER BY rank) AS counts
FROM ranked
WHERE rank <= 3
GROUP BY span
