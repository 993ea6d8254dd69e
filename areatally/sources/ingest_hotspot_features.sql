WITH {{_hotspot_tables}}
SELECT layer, record_no, id, crime_type, crime_label, period, density, geometry_type, rings
FROM features
