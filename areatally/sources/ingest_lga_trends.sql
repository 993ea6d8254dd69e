WITH {{_trend_tables}}
SELECT * FROM trends
