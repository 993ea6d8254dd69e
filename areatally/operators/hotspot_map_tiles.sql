WITH {{_hotspot_tables}},
boxes AS (
  SELECT layer, record_no, min(p[1]) AS west, max(p[1]) AS east, min(p[2]) AS south, max(p[2]) AS north
  FROM (SELECT layer, record_no, unnest(pts) AS p FROM kept_rings) GROUP BY ALL
),
places AS (
  SELECT layer, z, pow(2, z) AS n, (west + 180) / 360 AS x0, (east + 180) / 360 AS x1,
         (1 - asinh(tan(radians(least(85.0511, greatest(-85.0511, north))))) / pi()) / 2 AS y0,
         (1 - asinh(tan(radians(least(85.0511, greatest(-85.0511, south))))) / pi()) / 2 AS y1
  FROM boxes, range(5, 13) r(z)
),
columns_of AS (
  SELECT *, unnest(range(CAST(least(floor(x0 * n), n - 1) AS BIGINT), CAST(least(floor(x1 * n), n - 1) AS BIGINT) + 1)) AS tx
  FROM places
),
tiles AS (
  SELECT *, unnest(range(CAST(least(floor(y0 * n), n - 1) AS BIGINT), CAST(least(floor(y1 * n), n - 1) AS BIGINT) + 1)) AS ty
  FROM columns_of
)
SELECT layer, CAST(z AS INTEGER) AS zoom, CAST(tx AS INTEGER) AS tile_x, CAST(ty AS INTEGER) AS tile_y, count(*) AS features
FROM tiles GROUP BY ALL
