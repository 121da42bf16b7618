WITH ranked AS (
    SELECT site_id, date, station, arg_max(trips, place) AS latest,
           row_number() OVER (PARTITION BY site_id, date ORDER BY latest DESC, min(place)) AS rank
    FROM ($count_updates)
    GROUP BY site_id, date, station
)
SELECT site_id, date, list(station ORDER BY rank) AS stations, list(latest ORDER BY rank) AS counts
FROM ranked
WHERE rank <= 3
GROUP BY site_id, date
