WITH {{_count_tables}}
SELECT category, month, incidents FROM state_counts
