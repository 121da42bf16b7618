WITH exported AS (
    SELECT trip_id,
           arg_max(struct_pack(start_time, end_time, tripduration, from_station_name, to_station_name), line_id) AS old
    FROM trips WHERE trip_id IS NOT NULL GROUP BY trip_id
), streamed AS (
    SELECT trip_id,
           arg_max(struct_pack(start_time, end_time, tripduration, from_station_name, to_station_name), place) AS new
    FROM ($logged_trips) WHERE trip_id IS NOT NULL GROUP BY trip_id
)
SELECT trip_id, unnest(coalesce(new, old)),
       CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'
            WHEN old IS NOT DISTINCT FROM new THEN 'unchanged' ELSE 'updated' END AS action
FROM exported FULL JOIN streamed USING (trip_id)
