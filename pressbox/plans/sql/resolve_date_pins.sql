WITH {release_views},
pins AS (
    SELECT source, substr(tag, length(source) + 2, 10) AS pin
    FROM manifests
    WHERE starts_with(tag, source || '-') AND regexp_full_match(pin, '\d{4}-\d\d-\d\d')
    UNION
    SELECT source, '2025-12-31' FROM pointers
),
firsts AS (FROM listings QUALIFY position = min(position) OVER (PARTITION BY source, tag))
SELECT source, pin, tag, position IS NOT NULL AS listed, withdrawn IS TRUE AS withdrawn,
       CASE WHEN listed AND schema_version IS DISTINCT FROM 1 THEN 'incompatible'
            ELSE 'ok' END AS status,
       tag IS NOT DISTINCT FROM latest AS is_latest
FROM (SELECT *, source || '-' || pin AS tag FROM pins)
JOIN pointers USING (source)
LEFT JOIN firsts USING (source, tag)
