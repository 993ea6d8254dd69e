WITH {{_count_tables}}
SELECT area, category, year, incidents,
       CAST(SUM(incidents) OVER (PARTITION BY area, year) AS BIGINT) AS area_total,
       CASE WHEN SUM(incidents) OVER (PARTITION BY area, year) <> 0
            THEN incidents / SUM(incidents) OVER (PARTITION BY area, year) END AS share
FROM yearly
