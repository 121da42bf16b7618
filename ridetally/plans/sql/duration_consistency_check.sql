SELECT line_id,
       CASE WHEN started IS NULL THEN 'bad_start' WHEN ended IS NULL THEN 'bad_end'
            WHEN finite_duration IS NULL THEN 'bad_duration' WHEN clock_seconds < 0 THEN 'ends_before_start'
            WHEN abs(finite_duration - clock_seconds) > 1 THEN 'mismatch' END AS reason,
       clock_seconds, finite_duration AS duration
FROM (SELECT *, date_diff('second', started, ended) AS clock_seconds FROM ($export_lines))
WHERE reason IS NOT NULL
