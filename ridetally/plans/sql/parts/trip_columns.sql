-- What follows from the six trip fields.
left(start_time, 10) AS date,
$duration AS duration,
coalesce(from_station_name, 'null') AS from_station,
coalesce(to_station_name, 'null') AS to_station,
CASE WHEN regexp_matches(start_time, '^\d{4}-\d\d-\d\d') AND start_time >= '0001'
     THEN try_cast(left(start_time, 10) AS DATE) END AS day,
CASE WHEN regexp_full_match(start_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND start_time >= '0001'
     THEN try_cast(start_time AS TIMESTAMP) END AS started,
CASE WHEN regexp_full_match(end_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND end_time >= '0001'
     THEN try_cast(end_time AS TIMESTAMP) END AS ended
