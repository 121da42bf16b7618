SELECT date, interval_end, (sum(count(*)) OVER so_far)::BIGINT AS tripsCount,
       sum(sum(duration)) OVER so_far / sum(count(duration)) OVER so_far AS averageDuration
FROM (SELECT *, (floor(epoch(date_trunc('second', arrived)) / 30)::BIGINT + 1) * 30 AS interval_end
      FROM ($logged_trips))
GROUP BY date, interval_end
WINDOW so_far AS (PARTITION BY date ORDER BY interval_end)
