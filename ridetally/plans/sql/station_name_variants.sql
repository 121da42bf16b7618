WITH names AS (
    SELECT name, trim(regexp_replace(lower(nfc_normalize(name)), '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' ') AS plain_name,
           count(*) AS uses
    FROM (SELECT unnest([from_station_name, to_station_name]) AS name FROM trips)
    GROUP BY name
)
SELECT *, first(name) OVER (PARTITION BY plain_name ORDER BY uses DESC, name) AS main_name
FROM names
WHERE plain_name <> ''
QUALIFY count(*) OVER (PARTITION BY plain_name) > 1
