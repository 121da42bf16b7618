-- The trips in the input topic. Rankings read date|name split at its first bar: key_date, from_key and to_key.
SELECT *, if(isfinite(duration), duration, NULL) AS finite_duration,
       split_part(date, '|', 1) AS key_date,
       substr(date || '|' || from_station, length(key_date) + 2) AS from_key,
       substr(date || '|' || to_station, length(key_date) + 2) AS to_key
FROM ($inspected_messages)
WHERE reason IS NULL
