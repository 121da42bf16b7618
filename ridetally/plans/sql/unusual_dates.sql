WITH days AS (
    SELECT day, count(*) AS lines FROM ($export_lines) WHERE day IS NOT NULL GROUP BY day
), sides AS (
    SELECT day, if(count(*) OVER earlier > 3, median(lines) OVER earlier, 0) AS volume_before,
           if(count(*) OVER later > 3, median(lines) OVER later, 0) AS volume_after
    FROM days
    WINDOW earlier AS (ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING),
           later AS (ORDER BY day RANGE BETWEEN CURRENT ROW AND INTERVAL 6 DAYS FOLLOWING)
), gaps AS (
    SELECT day, coalesce(lead(day) OVER (ORDER BY day) - day, 1) AS step,
           least(volume_before, lead(volume_after) OVER (ORDER BY day)) AS around_gap
    FROM sides
), calendar AS (
    SELECT day + unnest(range(step))::INTEGER AS day, around_gap FROM gaps
)
SELECT day::VARCHAR AS date, coalesce(lines, 0) AS trips,
       if(lines > 0, median(lines) OVER around,
          coalesce(nullif(median(coalesce(lines, 0)) OVER around, 0), around_gap)) AS usual_trips
FROM calendar LEFT JOIN days USING (day)
WINDOW around AS (
    PARTITION BY isodow(day) ORDER BY day RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 28 DAYS FOLLOWING)
QUALIFY trips > 2 * usual_trips OR 2 * trips < usual_trips
