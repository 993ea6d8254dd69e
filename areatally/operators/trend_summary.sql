WITH {{_trend_tables}}
SELECT count(DISTINCT lga) AS lga_count, count(DISTINCT offence_type) AS offence_type_count FROM trends
