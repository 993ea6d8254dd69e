WITH {{_count_tables}},
sums AS (
  SELECT CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month_num,
         CAST(SUM(incidents) AS BIGINT) AS incidents
  FROM state_counts GROUP BY ALL
),
grid AS (
  SELECT CAST(a.m AS INTEGER) AS month_num, CAST(b.yy AS INTEGER) AS year
  FROM range(1, 13) a(m), suburb_latest s, range(2016, s.y + 1) b(yy)
)
SELECT g.month_num,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][g.month_num] AS month_name,
       g.year, s.incidents
FROM grid g LEFT JOIN sums s USING (year, month_num)
