SELECT date, count(*) AS tripsCount, avg(duration) AS averageDuration
FROM ($logged_trips)
WHERE arrived < day + 4 AND day + 4 <= (SELECT make_timestamp(epoch_us(max(msg_time))) FROM trip_messages)
GROUP BY date
