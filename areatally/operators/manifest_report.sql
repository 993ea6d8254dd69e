SELECT manifest, category, file, url, bytes, CAST(round_even(bytes / 1048576.0, 2) AS DOUBLE) AS size_mb,
       sha256, downloaded_at, count(*) OVER (PARTITION BY manifest) AS file_count
FROM manifest_rows
