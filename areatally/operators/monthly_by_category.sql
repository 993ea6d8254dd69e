WITH {{_count_tables}}
SELECT category, month, CAST(SUM(incidents) AS BIGINT) AS incidents
FROM counts WHERE source = 'suburb' GROUP BY ALL
