-- Shared common table expressions: unique records, their rings and the
-- polygon features, as the hotspot ingest defines them.
shapes_u AS (
  SELECT DISTINCT ON (layer, record_no) * FROM hotspot_shapes
),
ring_starts AS (
  SELECT layer, record_no, attrs, points, parts,
         generate_subscripts(parts, 1) AS i, unnest(parts) AS s
  FROM shapes_u WHERE shape_type <> 0 AND len(parts) > 0
),
rings AS (
  SELECT layer, record_no, attrs, CAST(i - 1 AS INTEGER) AS ring_no,
         points[s + 1 : coalesce(parts[i + 1], len(points))] AS pts
  FROM ring_starts
),
kept_rings AS (
  SELECT * FROM rings WHERE len(pts) >= 4
),
layer_names AS (
  SELECT layer,
         regexp_extract(layer, '^(.*)_[^_]*_[^_]*$', 1) AS crime_type,
         regexp_extract(layer, '([^_]*_[^_]*)$', 1) AS period
  FROM (SELECT DISTINCT layer FROM hotspot_shapes
        UNION SELECT regexp_replace(regexp_extract(member, '([^/]*)$', 1), '\.[sS][hH][pP]$', '')
        FROM hotspot_members WHERE lower(member) LIKE '%.shp')
),
labelled AS (
  SELECT layer, crime_type, period,
         CASE WHEN starts_with(regexp_replace(crime_type, '([A-Z])', ' \1', 'g'), ' ')
                   AND NOT starts_with(crime_type, ' ')
              THEN substr(regexp_replace(crime_type, '([A-Z])', ' \1', 'g'), 2)
              ELSE regexp_replace(crime_type, '([A-Z])', ' \1', 'g') END AS crime_label
  FROM layer_names
),
features AS (
  SELECT k.layer, k.record_no, k.layer || '-' || CAST(k.record_no AS VARCHAR) AS id,
         l.crime_type, l.crime_label, l.period,
         CASE WHEN map_contains(any_value(k.attrs), 'Density')
              THEN regexp_replace(any_value(k.attrs)['Density'], '^\s+|\s+$', '', 'g')
              ELSE 'Hotspot' END AS density,
         CASE WHEN count(*) = 1 THEN 'Polygon' ELSE 'MultiPolygon' END AS geometry_type,
         list(k.pts ORDER BY k.ring_no) AS rings,
         any_value(k.attrs)['LGA_NAME'] AS lga_name
  FROM kept_rings k JOIN labelled l USING (layer)
  GROUP BY k.layer, k.record_no, l.crime_type, l.crime_label, l.period
)
