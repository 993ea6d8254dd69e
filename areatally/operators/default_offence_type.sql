WITH {{_trend_tables}}
SELECT offence_type FROM (
  SELECT CASE WHEN bool_or(offence_type = 'Domestic violence related assault')
              THEN 'Domestic violence related assault' ELSE min(offence_type) END AS offence_type
  FROM trends) WHERE offence_type IS NOT NULL
