WITH {{_count_tables}},
pairs AS (
  SELECT c.area, c.category, c.incidents, COALESCE(p.incidents, 0) AS prior_incidents,
         c.incidents - COALESCE(p.incidents, 0) AS change
  FROM yearly c, suburb_latest s
  LEFT JOIN yearly p ON p.area = c.area AND p.category = c.category AND p.year = s.y - 1
  WHERE c.year = s.y
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY change DESC, area, category) AS rise_rank,
            row_number() OVER (ORDER BY change, area, category) AS fall_rank
  FROM pairs
)
SELECT area, category, incidents, prior_incidents, change, rise_rank, fall_rank
FROM ranked WHERE rise_rank <= 100 OR fall_rank <= 100
