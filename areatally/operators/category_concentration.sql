WITH {{_count_tables}}
SELECT area, year,
       CAST(SUM(incidents) AS BIGINT) AS incidents,
       CAST(COUNT(*) FILTER (WHERE incidents > 0) AS BIGINT) AS categories,
       CASE WHEN SUM(incidents) <> 0 THEN MAX(incidents) / SUM(incidents) END AS top_share,
       CASE WHEN SUM(incidents) <> 0
            THEN SUM(CAST(incidents AS DOUBLE) * incidents)
                 / (CAST(SUM(incidents) AS DOUBLE) * SUM(incidents)) END AS hhi
FROM yearly
GROUP BY area, year
