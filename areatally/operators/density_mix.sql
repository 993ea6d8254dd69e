WITH {{_hotspot_tables}}
SELECT layer, density, count(*) AS features,
       CAST(CASE density WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 END AS INTEGER)
         AS density_order
FROM features GROUP BY layer, density
