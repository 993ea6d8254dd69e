WITH {{_count_tables}},
latest AS (
  SELECT source, max(month) AS m FROM counts GROUP BY source
  HAVING count(DISTINCT CASE WHEN month > (SELECT max(c.month) FROM counts c WHERE c.source = counts.source)
                                            - INTERVAL 24 MONTH THEN month END) = 24
),
recent AS (
  SELECT c.source, c.area, c.category, c.month, c.incidents AS n, c.month > l.m - INTERVAL 12 MONTH AS is_last
  FROM counts c JOIN latest l ON l.source = c.source AND c.month > l.m - INTERVAL 24 MONTH
),
scores AS (
  SELECT a.source, a.area, a.category, CAST(sum(sign(b.n - a.n)) AS BIGINT) AS score
  FROM recent a JOIN recent b USING (source, area, category) WHERE a.month < b.month GROUP BY ALL
),
ties AS (
  SELECT source, area, category, sum(t * (t - 1) * (2 * t + 5)) AS ties
  FROM (SELECT source, area, category, n, count(*) AS t FROM recent GROUP BY ALL) GROUP BY ALL
),
sums AS (
  SELECT source, area, category, CAST(coalesce(sum(n) FILTER (NOT is_last), 0) AS BIGINT) AS prior_incidents,
         CAST(coalesce(sum(n) FILTER (is_last), 0) AS BIGINT) AS incidents
  FROM recent GROUP BY ALL
)
SELECT source, area, category, prior_incidents, incidents,
       CASE WHEN prior_incidents <> 0 THEN (incidents - prior_incidents) / prior_incidents * 100.0 END AS change_pct, score,
       CASE WHEN 180000 * score * score <= 38416 * (29256 - ties) THEN 'Stable' WHEN score > 0 THEN 'Up' ELSE 'Down' END AS trend
FROM sums JOIN scores USING (source, area, category) JOIN ties USING (source, area, category)
