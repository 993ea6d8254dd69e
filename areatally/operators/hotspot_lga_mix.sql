WITH {{_hotspot_tables}}
SELECT layer, lga_name, count(*) AS features, count(*) FILTER (WHERE density = 'High') AS high_features
FROM features GROUP BY layer, lga_name
