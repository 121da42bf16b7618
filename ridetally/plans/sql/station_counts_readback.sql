SELECT site_id, date, station, arg_max(trips, place) AS trips, count(*) AS updates, count(*) FILTER (fell) AS decreases
FROM (SELECT *, trips < lag(trips) OVER (PARTITION BY site_id, date, station ORDER BY place) AS fell
      FROM ($count_updates))
GROUP BY site_id, date, station
