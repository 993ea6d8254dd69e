WITH {{_count_tables}}
SELECT source, area, month, CAST(SUM(incidents) AS BIGINT) AS incidents FROM counts GROUP BY ALL
