SELECT date, coalesce(sum(duration), 0) AS totalDuration, count(duration) AS count,
       coalesce(avg(duration), 0) AS averageDuration, count(DISTINCT date_trunc('month', arrived)) AS loads
FROM ($logged_trips)
GROUP BY date
