WITH {{_hotspot_tables}},
v AS (SELECT layer, unnest(flatten(rings)) AS p FROM features)
SELECT layer, min(p[1]) AS min_lon, min(p[2]) AS min_lat, max(p[1]) AS max_lon, max(p[2]) AS max_lat,
       (min(p[1]) + max(p[1])) / 2 AS center_lon, (min(p[2]) + max(p[2])) / 2 AS center_lat
FROM v GROUP BY layer
