WITH {release_views},
chosen AS (
    SELECT source, version AS pin, tag, schema_version, position
    FROM listings
    WHERE withdrawn IS NOT TRUE
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source, version ORDER BY built_at DESC NULLS LAST, position)
)
SELECT source, pin,
       CASE WHEN position IS NULL THEN 'not_found'
            WHEN schema_version = 1 THEN 'ok' ELSE 'incompatible' END AS status,
       tag, CASE WHEN status = 'ok' THEN coalesce(tag = latest, false) END AS is_latest
FROM (SELECT source, latest, unnest(['2023', '2024', '2025']) AS pin FROM pointers)
LEFT JOIN chosen USING (source, pin)
