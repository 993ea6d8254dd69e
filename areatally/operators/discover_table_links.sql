SELECT path, 'https://opendata.crimestats.example' || path AS url,
       regexp_extract(path, '([^/]*)$', 1) AS file
FROM (SELECT DISTINCT replace(unnest(regexp_extract_all(html, '/content/dam/[^" ]+\.xlsx')), '&amp;', '&') AS path
      FROM site_pages)
