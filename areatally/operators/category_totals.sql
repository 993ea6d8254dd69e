WITH {{_count_tables}}
SELECT category, year, incidents,
       row_number() OVER (ORDER BY incidents DESC, category) AS rank
FROM (
  SELECT category, s.y AS year,
         CAST(SUM(CASE WHEN year(month) = s.y THEN incidents ELSE 0 END) AS BIGINT) AS incidents
  FROM state_counts, suburb_latest s GROUP BY category, s.y
)
