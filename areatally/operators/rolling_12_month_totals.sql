WITH {{_count_tables}}
SELECT a.area, a.category, a.month, a.incidents, CAST(SUM(b.incidents) AS BIGINT) AS rolling_12
FROM counts a JOIN counts b
  ON a.source = b.source AND a.area = b.area AND a.category = b.category
 AND b.month > a.month - INTERVAL 12 MONTH AND b.month <= a.month
WHERE a.source = 'suburb'
GROUP BY a.area, a.category, a.month, a.incidents
