polls AS (
    SELECT DISTINCT *,
           coalesce(status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{'), false)
               AS is_update,
           is_update OR coalesce(status = 304, false) AS is_good
    FROM pointer_polls
),
sources AS (SELECT DISTINCT source FROM pointer_polls),
last_checks AS (
    SELECT source, checked_at,
           CASE WHEN regexp_full_match(checked_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
                THEN try_cast(checked_at AS TIMESTAMP)
                WHEN regexp_full_match(
                    checked_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN make_timestamp(epoch_us(try_cast(checked_at AS TIMESTAMPTZ)))
           END AS last_checked,
           last_checked + INTERVAL 604800 SECOND AS next_check
    FROM polls
    WHERE is_good
    QUALIFY poll_id = max(poll_id) OVER (PARTITION BY source)
),
pointers AS MATERIALIZED (
    SELECT source, etag, doc.latest, doc.by_schema, doc.releases, doc.by_schema['1'] AS current_tag
    FROM (
        SELECT source, etag, from_json(body, '{
            "latest": "VARCHAR",
            "by_schema": "MAP(VARCHAR, VARCHAR)",
            "releases": [{"tag": "VARCHAR", "version": "VARCHAR", "schema_version": "BIGINT",
                          "built_at": "VARCHAR", "withdrawn": "BOOLEAN"}]}') AS doc
        FROM polls
        WHERE is_update
        QUALIFY poll_id = max(poll_id) OVER (PARTITION BY source)
    )
),
listings AS (
    SELECT source, position, release.*
    FROM (
        SELECT source, unnest(releases) AS release, generate_subscripts(releases, 1) AS position
        FROM pointers
    )
),
readable AS MATERIALIZED (
    SELECT * FROM manifests WHERE json_valid(body) AND regexp_matches(body, '^\s*\{')
),
declared AS (
    SELECT source, tag, cached, item.key AS table_name, item.value AS doc,
           coalesce((item.value ->> 'partitioned') = 'true', false) AS is_split
    FROM (
        SELECT *, unnest(map_entries(CAST(body -> 'tables' AS MAP(VARCHAR, JSON)))) AS item
        FROM readable
    )
),
entries AS (
    SELECT source, tag, cached, table_name, is_split, item.key AS season_key,
           item.value ->> 'url' AS url,
           item.value ->> 'sha256' AS sha256,
           CAST(item.value ->> 'rows' AS BIGINT) AS declared_rows,
           CAST(item.value ->> 'bytes' AS BIGINT) AS declared_bytes,
           source || CASE WHEN is_split THEN '/objects/' || sha256
                          ELSE '/' || tag || '/' || table_name END || '.parquet' AS cache_path
    FROM (
        SELECT *, unnest(map_entries(CAST(doc -> 'partitions' AS MAP(VARCHAR, JSON)))) AS item
        FROM declared WHERE is_split
        UNION ALL
        SELECT *, {'key': '', 'value': doc} FROM declared WHERE NOT is_split
    )
),
files AS (
    SELECT path, source, place, make_timestamp(epoch_us(modified_at)) AS modified_at,
           coalesce(octet_length(content), 0) AS n_bytes, sha256(content) AS actual_sha256,
           place = 'cache' AND starts_with(path, source || '/objects/')
               AND ends_with(path, '.parquet') AS is_object
    FROM data_files
)
