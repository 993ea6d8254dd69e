WITH {{_count_tables}},
top5 AS (
  SELECT category FROM (
    SELECT category, row_number() OVER (ORDER BY incidents DESC, category) AS rank
    FROM (SELECT category,
                 SUM(CASE WHEN year(month) = s.y THEN incidents ELSE 0 END) AS incidents
          FROM state_counts, suburb_latest s GROUP BY category)
  ) WHERE rank <= 5
)
SELECT c.category, c.month, c.incidents
FROM state_counts c, suburb_latest s
WHERE c.category IN (SELECT category FROM top5) AND year(c.month) BETWEEN 2016 AND s.y
