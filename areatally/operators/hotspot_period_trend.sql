WITH {{_hotspot_tables}},
per AS (
  SELECT l.crime_type, l.crime_label, l.period,
         CAST(count(f.id) AS BIGINT) AS features
  FROM labelled l LEFT JOIN features f USING (layer)
  GROUP BY l.crime_type, l.crime_label, l.period
)
SELECT crime_type, crime_label, period, features,
       max(period) OVER w AS prior_period, max(features) OVER w AS prior_features,
       features - max(features) OVER w AS change
FROM per
WINDOW w AS (PARTITION BY crime_type
             ORDER BY CAST(left(period, 4) AS INTEGER) * 4 + CAST(right(period, 1) AS INTEGER)
             RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)
