WITH {{_trend_tables}},
dflt AS (
  SELECT CASE WHEN bool_or(offence_type = 'Domestic violence related assault')
              THEN 'Domestic violence related assault' ELSE min(offence_type) END AS ot FROM trends
)
SELECT CAST(position AS INTEGER) AS position, row_no, lga, incidents_2025, rate, published_rank,
       trend_2y, trend_10y
FROM (
  SELECT t.*, row_number() OVER (ORDER BY rate DESC, lga, row_no) AS position
  FROM trends t, dflt WHERE t.offence_type = dflt.ot AND t.rate IS NOT NULL
) WHERE position <= 25
