WITH {{_hotspot_tables}}
SELECT layer, record_no, ring_no, CAST(len(pts) AS INTEGER) AS n_points, pts AS points
FROM kept_rings
