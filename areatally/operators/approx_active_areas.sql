WITH {{_count_tables}}
SELECT category, year, count(DISTINCT area) FILTER (WHERE incidents > 0) AS active_areas
FROM yearly GROUP BY category, year
