WITH {{_count_tables}},
history AS (
  SELECT c.source, c.area, c.category, c.month, c.incidents, count(*) AS years,
         SUM(CAST(h.incidents AS HUGEINT)) AS s, SUM(CAST(h.incidents AS HUGEINT) * h.incidents) AS q
  FROM counts c JOIN counts h USING (source, area, category)
  WHERE month(h.month) = month(c.month) AND year(h.month) BETWEEN year(c.month) - 5 AND year(c.month) - 1
  GROUP BY ALL
)
SELECT source, area, category, month, incidents, CAST(s AS DOUBLE) / 5 AS expected
FROM history
WHERE years = 5 AND 5 * incidents - s > 15
  AND (5 * incidents - s) * (5 * incidents - s) > 9 * (5 * q - s * s)
