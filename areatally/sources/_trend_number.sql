CASE WHEN regexp_full_match(regexp_replace($1, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace($1, '^\s+|\s+$', '', 'g') AS DOUBLE) END
