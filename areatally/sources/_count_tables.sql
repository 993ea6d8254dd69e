-- Shared common table expressions: count files, their header months, the
-- deduplicated lines and per-file long counts, as the ingest defines them.
count_files AS (
  SELECT file_id, source, area_header, released_at, headers,
         row_number() OVER (PARTITION BY source ORDER BY released_at DESC, file_id DESC) AS release_no
  FROM source_files WHERE headers IS NOT NULL
),
header_cells AS (
  SELECT file_id, unnest(headers) AS header, generate_subscripts(headers, 1) AS pos
  FROM count_files
),
header_months AS (
  SELECT file_id, pos, header,
    CASE
      WHEN regexp_full_match(header, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}')
        THEN CAST(try_strptime('01 ' || header, '%d %b %Y') AS DATE)
      WHEN regexp_full_match(header, '[0-9]{4}-[0-9]{2}')
        THEN CAST(try_strptime(header || '-01', '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(header, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN CAST(date_trunc('month', try_strptime(header, '%Y-%m-%d')) AS DATE)
      WHEN regexp_full_match(header, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN CAST(date_trunc('month', try_strptime(substr(header, 1, 10), '%Y-%m-%d')) AS DATE)
    END AS month
  FROM header_cells
),
file_keys AS (
  SELECT f.file_id, f.source, f.area_header, f.release_no, len(f.headers) AS n_headers,
    (SELECT min(h.pos) FROM header_cells h
      WHERE h.file_id = f.file_id AND h.header = f.area_header) AS area_pos,
    (SELECT min(h.pos) FROM header_cells h
      WHERE h.file_id = f.file_id AND h.header = 'Offence category') AS category_pos
  FROM count_files f
),
count_lines AS (
  SELECT DISTINCT ON (file_id, row_no) file_id, row_no, cells FROM count_rows
),
line_keys AS (
  SELECT l.file_id, l.row_no, l.cells, k.source, k.release_no, k.area_header, k.n_headers,
         l.cells[k.area_pos] AS area, l.cells[k.category_pos] AS category
  FROM count_lines l JOIN file_keys k USING (file_id)
),
file_cells AS (
  SELECT lk.source, lk.file_id, lk.release_no, lk.area_header, lk.area, lk.category, m.month,
    CASE WHEN regexp_full_match(lk.cells[m.pos], '[ \t]*[0-9]+(\.0+)?[ \t]*')
         THEN COALESCE(TRY_CAST(regexp_extract(lk.cells[m.pos], '[0-9]+') AS BIGINT), 0)
         ELSE 0 END AS n
  FROM line_keys lk JOIN header_months m ON m.file_id = lk.file_id AND m.month IS NOT NULL
),
file_counts AS (
  SELECT source, file_id, release_no, area, category, month, CAST(SUM(n) AS BIGINT) AS incidents
  FROM file_cells
  WHERE source IN ('suburb', 'lga') AND area IS NOT NULL AND area <> ''
    AND category IS NOT NULL AND category <> '' AND area <> area_header
  GROUP BY ALL
),
counts AS (
  SELECT source, area, category, month, incidents FROM file_counts WHERE release_no = 1
),
state_counts AS (
  SELECT category, month, CAST(SUM(n) AS BIGINT) AS incidents FROM file_cells
  WHERE source = 'state' AND release_no = 1 AND category IS NOT NULL AND category <> ''
  GROUP BY ALL
),
suburb_latest AS (
  SELECT CAST(max(year(month)) AS INTEGER) AS y FROM counts WHERE source = 'suburb'
),
yearly AS (
  SELECT area, category, CAST(year(month) AS INTEGER) AS year, CAST(SUM(incidents) AS BIGINT) AS incidents
  FROM counts WHERE source = 'suburb' GROUP BY ALL
),
suburb_index AS (
  SELECT t.area, t.year, t.incidents, t.prior_incidents, tc.category AS top_category,
         tc.incidents AS top_category_incidents,
         t.incidents - COALESCE(t.prior_incidents, 0) AS change_vs_prior,
         CASE WHEN t.prior_incidents <> 0
              THEN (t.incidents - COALESCE(t.prior_incidents, 0)) / t.prior_incidents * 100.0 END
           AS change_pct_vs_prior,
         row_number() OVER (ORDER BY t.incidents DESC, t.area) AS rank
  FROM (
    SELECT area, s.y AS year,
           CAST(SUM(CASE WHEN year = s.y THEN incidents ELSE 0 END) AS BIGINT) AS incidents,
           CASE WHEN (SELECT count(*) FROM yearly WHERE year = s.y - 1) > 0
                THEN CAST(SUM(CASE WHEN year = s.y - 1 THEN incidents ELSE 0 END) AS BIGINT) END
             AS prior_incidents
    FROM yearly, suburb_latest s GROUP BY area, s.y
  ) t
  LEFT JOIN (
    SELECT area, category, incidents FROM (
      SELECT area, category, incidents,
             row_number() OVER (PARTITION BY area ORDER BY incidents DESC, category) AS r
      FROM yearly, suburb_latest s WHERE year = s.y) WHERE r = 1
  ) tc USING (area)
)
