WITH {{_hotspot_tables}}
SELECT (SELECT count(*) FROM layer_names) AS layer_count,
       (SELECT count(*) FROM features) AS feature_count
