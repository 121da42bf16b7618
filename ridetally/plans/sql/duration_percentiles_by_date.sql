WITH sorted AS (
    SELECT date, list(duration ORDER BY duration) AS ascending, count(*) AS durations
    FROM ($export_lines) WHERE length(date) = 10 AND isfinite(duration) GROUP BY date
)
SELECT date, durations,
       ascending[(50 * durations + 99) // 100] AS p50,
       ascending[(90 * durations + 99) // 100] AS p90,
       ascending[(99 * durations + 99) // 100] AS p99,
       ascending[-1] AS longest,
       list_avg([duration FOR duration IN ascending IF duration <= p99]) AS trimmed_average
FROM sorted
