WITH {{_trend_tables}},
flags AS (
  SELECT row_no,
    CAST(({{_trend_bad:c16}}) + ({{_trend_bad:c17}}) + ({{_trend_bad:c18}}) + ({{_trend_bad:c19}})
       + ({{_trend_bad:c20}}) + ({{_trend_bad:c21}}) + ({{_trend_bad:c22}}) + ({{_trend_bad:c23}})
       + ({{_trend_bad:c24}}) + ({{_trend_bad:c25}}) + ({{_trend_bad:c_rate}})
       + ({{_trend_bad:c_rank}}) AS INTEGER) AS bad_cells,
    lga, offence_type
  FROM trend_raw
)
SELECT row_no, reason, bad_cells FROM (
  SELECT row_no, bad_cells, CASE
    WHEN lga IS NULL OR lga = '' THEN 'blank'
    WHEN lga = 'Local Government Area' THEN 'header_repeat'
    WHEN offence_type IS NULL OR offence_type = '' THEN 'no_offence_type'
    WHEN bad_cells > 0 THEN 'bad_cells' END AS reason
  FROM flags) WHERE reason IS NOT NULL
