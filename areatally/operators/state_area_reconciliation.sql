WITH {{_count_tables}},
tagged AS (
  SELECT category, CAST(year(month) AS INTEGER) AS year, 'state' AS src, incidents FROM state_counts
  UNION ALL
  SELECT category, CAST(year(month) AS INTEGER), source, incidents FROM counts
),
agg AS (
  SELECT category, year,
         CAST(SUM(incidents) FILTER (WHERE src = 'state') AS BIGINT) AS state_incidents,
         CAST(SUM(incidents) FILTER (WHERE src = 'lga') AS BIGINT) AS lga_incidents,
         CAST(SUM(incidents) FILTER (WHERE src = 'suburb') AS BIGINT) AS suburb_incidents
  FROM tagged GROUP BY ALL
)
SELECT category, year, state_incidents, lga_incidents, suburb_incidents,
       state_incidents - lga_incidents AS lga_gap, state_incidents - suburb_incidents AS suburb_gap
FROM agg
