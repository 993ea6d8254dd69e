WITH {{_hotspot_tables}}
SELECT f.id, f.layer, CAST(r.ring_no AS INTEGER) AS ring_no, CAST(v.vertex_no AS INTEGER) AS vertex_no,
       v.p[1] AS lon, v.p[2] AS lat
FROM features f,
     (SELECT id AS rid, unnest(rings) AS ring, generate_subscripts(rings, 1) - 1 AS ring_no
      FROM features) r,
     (SELECT 1) dummy,
     LATERAL (SELECT unnest(r.ring) AS p, generate_subscripts(r.ring, 1) - 1 AS vertex_no) v
WHERE f.id = r.rid
