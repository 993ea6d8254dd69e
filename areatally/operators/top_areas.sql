WITH {{_count_tables}}
SELECT area, incidents, rank FROM suburb_index WHERE rank <= 15
