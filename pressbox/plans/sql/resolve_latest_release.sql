WITH {release_views},
chosen AS (
    SELECT s.source, client, p.source IS NOT NULL AS has_pointer, by_schema, latest,
           CASE WHEN client = 'v1_v2' AND map_contains(by_schema, '2') THEN 2
                WHEN map_contains(by_schema, '1') THEN 1 END::BIGINT AS schema_version
    FROM (SELECT source, unnest(['v1', 'v1_v2']) AS client FROM sources) s
    LEFT JOIN pointers p ON p.source = s.source
)
SELECT source, client,
       CASE WHEN NOT has_pointer THEN 'no_pointer'
            WHEN schema_version IS NULL THEN 'unsupported' ELSE 'ok' END AS status,
       schema_version, by_schema[schema_version::VARCHAR] AS tag,
       CASE WHEN status = 'ok' THEN coalesce(tag = latest, false) END AS is_latest,
       latest AS latest_tag
FROM chosen
