WITH {{_trend_tables}}
SELECT row_no, lga, offence_type, CAST(y AS INTEGER) AS year,
       [incidents_2016, incidents_2017, incidents_2018, incidents_2019, incidents_2020,
        incidents_2021, incidents_2022, incidents_2023, incidents_2024, incidents_2025][y - 2015] AS incidents
FROM trends, range(2016, 2026) r(y)
