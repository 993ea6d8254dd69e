WITH {{_hotspot_tables}},
shp AS (
  SELECT archive, member,
         regexp_replace(regexp_extract(member, '([^/]*)$', 1), '\.[sS][hH][pP]$', '') AS layer
  FROM hotspot_members WHERE lower(member) LIKE '%.shp'
)
SELECT s.archive, s.layer, min(s.member) AS member, l.crime_type, l.crime_label, l.period
FROM shp s JOIN labelled l USING (layer)
GROUP BY s.archive, s.layer, l.crime_type, l.crime_label, l.period
