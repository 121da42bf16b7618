SELECT topic, count(*) AS equal, 0::BIGINT AS different, 0::BIGINT AS missing, 0::BIGINT AS unexpected
FROM ($final_values)
GROUP BY topic
