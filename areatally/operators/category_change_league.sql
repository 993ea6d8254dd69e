WITH {{_count_tables}},
t AS (
  SELECT category, s.y AS year,
         CAST(SUM(CASE WHEN year(month) = s.y THEN incidents ELSE 0 END) AS BIGINT) AS incidents,
         CAST(SUM(CASE WHEN year(month) = s.y - 1 THEN incidents ELSE 0 END) AS BIGINT) AS prior_incidents
  FROM state_counts, suburb_latest s GROUP BY category, s.y
)
SELECT category, year, incidents, prior_incidents, incidents - prior_incidents AS change,
       CASE WHEN prior_incidents <> 0 THEN (incidents - prior_incidents) / prior_incidents * 100.0 END
         AS change_pct,
       row_number() OVER (ORDER BY incidents - prior_incidents DESC, category) AS rank
FROM t
