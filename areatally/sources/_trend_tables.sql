-- Shared common table expressions: the latest trend sheet, its header
-- positions and its typed rows, as the trend ingest defines them.
trend_file AS (
  SELECT file_id, header_row FROM (
    SELECT file_id, header_row,
           row_number() OVER (ORDER BY released_at DESC, file_id DESC) AS r
    FROM source_files WHERE source = 'trends') WHERE r = 1
),
trend_lines AS (
  SELECT DISTINCT ON (t.file_id, t.row_no) t.file_id, t.row_no, t.cells, f.header_row
  FROM trend_cells t JOIN trend_file f USING (file_id)
),
trend_header AS (
  SELECT cells AS h FROM trend_lines WHERE row_no = header_row LIMIT 1
),
trend_pos AS (
  SELECT
    list_position(h, 'Local Government Area') AS p_lga,
    list_position(h, 'Offence type') AS p_ot,
    list_position(h, 'Jan - Dec 2016') AS p16, list_position(h, 'Jan - Dec 2017') AS p17,
    list_position(h, 'Jan - Dec 2018') AS p18, list_position(h, 'Jan - Dec 2019') AS p19,
    list_position(h, 'Jan - Dec 2020') AS p20, list_position(h, 'Jan - Dec 2021') AS p21,
    list_position(h, 'Jan - Dec 2022') AS p22, list_position(h, 'Jan - Dec 2023') AS p23,
    list_position(h, 'Jan - Dec 2024') AS p24, list_position(h, 'Jan - Dec 2025') AS p25,
    list_position(list_transform(h, lambda x: starts_with(x, 'Rate per 100,000')), true) AS p_rate,
    list_position(list_transform(h, lambda x: starts_with(x, 'LGA Rank')), true) AS p_rank,
    list_position(list_transform(h, lambda x: starts_with(x, '2 year trend')), true) AS p_t2,
    list_position(list_transform(h, lambda x: starts_with(x, '10 year trend')), true) AS p_t10
  FROM trend_header
),
trend_raw AS (
  SELECT l.row_no, l.cells[p.p_lga] AS lga, l.cells[p.p_ot] AS offence_type,
    l.cells[p.p16] AS c16, l.cells[p.p17] AS c17, l.cells[p.p18] AS c18, l.cells[p.p19] AS c19,
    l.cells[p.p20] AS c20, l.cells[p.p21] AS c21, l.cells[p.p22] AS c22, l.cells[p.p23] AS c23,
    l.cells[p.p24] AS c24, l.cells[p.p25] AS c25, l.cells[p.p_rate] AS c_rate,
    l.cells[p.p_rank] AS c_rank, l.cells[p.p_t2] AS trend_2y, l.cells[p.p_t10] AS trend_10y
  FROM trend_lines l, trend_pos p WHERE l.row_no > l.header_row
),
trends AS (
  SELECT row_no, lga, offence_type,
    {{_trend_number:c16}} AS incidents_2016, {{_trend_number:c17}} AS incidents_2017,
    {{_trend_number:c18}} AS incidents_2018, {{_trend_number:c19}} AS incidents_2019,
    {{_trend_number:c20}} AS incidents_2020, {{_trend_number:c21}} AS incidents_2021,
    {{_trend_number:c22}} AS incidents_2022, {{_trend_number:c23}} AS incidents_2023,
    {{_trend_number:c24}} AS incidents_2024, {{_trend_number:c25}} AS incidents_2025,
    {{_trend_number:c_rate}} AS rate, {{_trend_number:c_rank}} AS published_rank,
    trend_2y, trend_10y
  FROM trend_raw
  WHERE lga IS NOT NULL AND lga <> '' AND lga <> 'Local Government Area'
)
