WITH {{_count_tables}}
SELECT area, year, incidents, prior_incidents FROM suburb_index
