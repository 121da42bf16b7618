SELECT site_id, date, station, trips
FROM ($count_updates)
QUALIFY row_number() OVER (PARTITION BY site_id, date ORDER BY trips DESC, place) = 1
