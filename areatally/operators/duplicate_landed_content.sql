WITH d AS (
  SELECT path, sha256(content) AS sha256, octet_length(content) AS n FROM landed_files
),
g AS (
  SELECT sha256, n, count(*) AS group_size, min(path) AS first_path FROM d GROUP BY sha256, n
)
SELECT d.path, d.sha256, g.group_size, g.first_path
FROM d JOIN g USING (sha256, n) WHERE g.group_size > 1
