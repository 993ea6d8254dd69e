WITH {{_count_tables}}
SELECT CAST(year(max(month)) AS INTEGER) AS latest_year, min(month) AS month_min,
       max(month) AS month_max, count(DISTINCT area) AS area_count,
       count(DISTINCT category) AS category_count
FROM counts WHERE source = 'suburb'
