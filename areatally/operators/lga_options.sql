WITH {{_trend_tables}}
SELECT lga, row_number() OVER (ORDER BY lga) AS position
FROM (SELECT DISTINCT lga FROM trends WHERE lga IS NOT NULL)
