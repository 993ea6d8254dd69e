WITH landed AS (
  SELECT regexp_extract(path, '^raw/([^/]+)/([^/]+)$', 1) AS category,
         regexp_extract(path, '^raw/([^/]+)/([^/]+)$', 2) AS file,
         CAST(octet_length(content) AS BIGINT) AS actual_bytes
  FROM landed_files WHERE regexp_full_match(path, 'raw/[^/]+/[^/]+')
),
listed AS (
  SELECT category, file, count(*) AS listings,
         arg_max(bytes, (downloaded_at IS NOT NULL, downloaded_at, bytes)) AS recorded_bytes,
         min(bytes) AS lo, max(bytes) AS hi
  FROM manifest_rows GROUP BY category, file
)
SELECT coalesce(l.category, m.category) AS category, coalesce(l.file, m.file) AS file,
       l.actual_bytes, m.recorded_bytes, coalesce(m.listings, 0) AS listings,
       CASE WHEN l.actual_bytes IS NULL THEN 'missing'
            WHEN m.listings IS NULL THEN 'unlisted'
            WHEN m.lo <> l.actual_bytes OR m.hi <> l.actual_bytes THEN 'size_mismatch'
            ELSE 'ok' END AS status
FROM landed l FULL OUTER JOIN listed m ON l.category = m.category AND l.file = m.file
