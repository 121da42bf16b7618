SELECT delay_days, count(*) AS trips, count(DISTINCT date) AS dates,
       sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER () AS covered_share
FROM (SELECT date, (arrived::DATE - day)::INTEGER AS delay_days FROM ($logged_trips) WHERE day IS NOT NULL)
GROUP BY delay_days
