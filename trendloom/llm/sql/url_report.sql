-- Tries every rule on every page.
WITH rules (verdict, domain, path_start) AS (
    VALUES ('allow', 'com', '/'),
           ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'),
           ('block', 'net', '/fr/')
), places AS (
    SELECT row_number() OVER () AS row_id, page_id, parts.path AS path,
           translate(parts.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM (
        SELECT page_id,
               regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts
        FROM pages
    )
)
SELECT page_id, host, path, domain || path_start AS rule, coalesce(verdict, 'allow') AS verdict
FROM places
LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, path_start)
QUALIFY row_number() OVER (
    PARTITION BY row_id ORDER BY length(domain || path_start) DESC, length(domain) DESC
) = 1
