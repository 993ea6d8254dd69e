CASE WHEN $1 IS NULL THEN 0 WHEN regexp_replace($1, '^\s+|\s+$', '', 'g') = '' THEN 0 WHEN regexp_full_match(regexp_replace($1, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN 0 ELSE 1 END
