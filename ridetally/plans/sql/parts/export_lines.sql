-- Every line of the export with its place and its trip columns.
SELECT *, if(isfinite(duration), duration, NULL) AS finite_duration
FROM (SELECT *, line_id AS place, $trip_columns FROM trips)
