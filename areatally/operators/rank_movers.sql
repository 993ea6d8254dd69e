WITH {{_count_tables}}, {{_league_tables}}
SELECT c.area, c.rank, p.rank AS prior_rank, p.rank - c.rank AS rank_change
FROM league c JOIN league p ON p.area = c.area AND p.year = c.year - 1, suburb_latest s
WHERE c.year = s.y
