WITH {{_count_tables}}
SELECT area, year, incidents, prior_incidents, top_category, top_category_incidents,
       change_vs_prior, change_pct_vs_prior, rank
FROM suburb_index
