WITH {{_trend_tables}},
dflt AS (
  SELECT CASE WHEN bool_or(offence_type = 'Domestic violence related assault')
              THEN 'Domestic violence related assault' ELSE min(offence_type) END AS ot FROM trends
)
SELECT row_no, lga, incidents_2025, rate, trend_2y
FROM trends t, dflt WHERE t.offence_type = dflt.ot AND rate IS NOT NULL AND incidents_2025 IS NOT NULL
