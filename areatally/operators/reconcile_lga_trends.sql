WITH {{_count_tables}}, {{_trend_tables}},
published AS (
  SELECT row_no, lga, offence_type, CAST(y AS INTEGER) AS year,
         [incidents_2016, incidents_2017, incidents_2018, incidents_2019, incidents_2020,
          incidents_2021, incidents_2022, incidents_2023, incidents_2024, incidents_2025][y - 2015] AS published
  FROM trends, range(2016, 2026) r(y)
),
lga_lines AS (
  SELECT l.file_id, l.row_no, l.area, l.category, l.cells[list_position(f.headers, 'Subcategory')] AS subcategory, l.cells
  FROM line_keys l JOIN count_files f USING (file_id)
  WHERE l.source = 'lga' AND l.release_no = 1 AND l.area <> '' AND l.category <> '' AND l.area <> l.area_header
),
named AS (
  SELECT file_id, area, category AS name, cells FROM lga_lines
  UNION ALL SELECT file_id, area, subcategory, cells FROM lga_lines WHERE subcategory <> category
),
counted AS (
  SELECT n.area, n.name, CAST(year(m.month) AS INTEGER) AS year, CAST(sum(
    CASE WHEN regexp_full_match(n.cells[m.pos], '[ \t]*[0-9]+(\.0+)?[ \t]*')
         THEN coalesce(TRY_CAST(regexp_extract(n.cells[m.pos], '[0-9]+') AS BIGINT), 0) ELSE 0 END) AS BIGINT) AS counted
  FROM named n JOIN header_months m ON m.file_id = n.file_id AND m.month IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT m.month) = 12
)
SELECT p.row_no, p.year, p.lga, p.offence_type, p.published, c.counted, p.published - c.counted AS gap
FROM published p LEFT JOIN counted c ON c.area = p.lga AND c.name = p.offence_type AND c.year = p.year
