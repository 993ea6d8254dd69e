WITH {{_hotspot_tables}}
SELECT id, layer, density, crime_label, period, lga_name FROM features
