WITH {release_views},
pairs AS (
    SELECT tag, lag(tag) OVER builds AS previous_tag,
           (body ->> 'schema_version') IS DISTINCT FROM lag(body ->> 'schema_version') OVER builds
               AS announced
    FROM readable
    WINDOW builds AS (PARTITION BY source ORDER BY body ->> 'built_at' NULLS FIRST, tag)
),
layouts AS (
    SELECT tag, table_name, CAST(coalesce(doc -> 'columns', '{}') AS MAP(VARCHAR, VARCHAR)) AS types
    FROM declared
),
compared AS (
    SELECT p.*, n.table_name, o.types AS old_types, n.types AS new_types,
           unnest(list_distinct(map_keys(o.types) || map_keys(n.types))) AS column_name
    FROM pairs p
    JOIN layouts n ON n.tag = p.tag
    JOIN layouts o ON o.tag = previous_tag AND o.table_name = n.table_name
)
SELECT tag, table_name, column_name, previous_tag,
       CASE WHEN NOT map_contains(old_types, column_name) THEN 'added'
            WHEN NOT map_contains(new_types, column_name) THEN 'dropped'
            ELSE 'retyped' END AS change,
       old_types[column_name] AS old_type, new_types[column_name] AS new_type, announced
FROM compared
WHERE old_type IS DISTINCT FROM new_type
