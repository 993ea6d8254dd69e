-- The area league of every year of the suburb counts.
area_year AS (
  SELECT area, year, CAST(SUM(incidents) AS BIGINT) AS incidents FROM yearly GROUP BY area, year
),
area_top AS (
  SELECT area, year, category AS top_category, incidents AS top_category_incidents FROM (
    SELECT area, year, category, incidents,
           row_number() OVER (PARTITION BY area, year ORDER BY incidents DESC, category) AS r
    FROM yearly) WHERE r = 1
),
league AS (
  SELECT a.area, a.year, a.incidents, p.incidents AS prior_incidents, t.top_category,
         t.top_category_incidents,
         a.incidents - COALESCE(p.incidents, 0) AS change_vs_prior,
         CASE WHEN p.incidents <> 0 THEN (a.incidents - p.incidents) / p.incidents * 100.0 END
           AS change_pct_vs_prior,
         row_number() OVER (PARTITION BY a.year ORDER BY a.incidents DESC, a.area) AS rank
  FROM area_year a
  LEFT JOIN area_year p ON p.area = a.area AND p.year = a.year - 1
  JOIN area_top t ON t.area = a.area AND t.year = a.year
)
