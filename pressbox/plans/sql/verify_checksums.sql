WITH {release_views},
copies AS (
    SELECT *, 'origin' AS place, url AS path FROM entries
    UNION ALL
    SELECT *, 'cache', cache_path FROM entries WHERE cached
)
SELECT tag, table_name, season_key, c.place, sha256 AS declared_sha256, actual_sha256,
       CASE WHEN f.path IS NULL THEN 'missing'
            WHEN actual_sha256 = sha256 THEN 'ok' ELSE 'mismatch' END AS status
FROM copies c LEFT JOIN files f ON f.path = c.path
