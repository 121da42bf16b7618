-- The ride records with a bike and a real start time. An unknown station is null.
SELECT bike_no, record_id, start_time,
       if(regexp_full_match(from_station_name, '(?i) *|null'), NULL, from_station_name) AS origin,
       if(regexp_full_match(to_station_name, '(?i) *|null'), NULL, to_station_name) AS destination
FROM bike_rides
WHERE bike_no IS NOT NULL AND start_time >= '0001' AND try_cast(start_time AS TIMESTAMP) IS NOT NULL
  AND regexp_full_match(start_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
