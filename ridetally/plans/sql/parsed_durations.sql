SELECT tripduration, duration, count(*) AS lines FROM ($export_lines) WHERE tripduration IS NOT NULL GROUP BY ALL
