WITH {release_views},
pairs AS (
    SELECT tag, lag(tag) OVER (PARTITION BY source ORDER BY body ->> 'built_at' NULLS FIRST, tag)
               AS previous_tag
    FROM readable
    QUALIFY previous_tag IS NOT NULL
),
slots AS (
    SELECT DISTINCT p.*, table_name, season_key
    FROM pairs p JOIN entries e ON e.tag IN (p.tag, p.previous_tag)
)
SELECT s.tag, s.table_name, s.season_key, previous_tag,
       CASE WHEN s.table_name NOT IN (SELECT table_name FROM declared d WHERE d.tag = previous_tag)
            THEN 'table_added'
            WHEN s.table_name NOT IN (SELECT table_name FROM declared d WHERE d.tag = s.tag)
            THEN 'table_removed'
            WHEN o.tag IS NULL THEN 'season_added'
            WHEN n.tag IS NULL THEN 'season_removed'
            ELSE 'changed' END AS change,
       o.declared_rows AS old_rows, n.declared_rows AS new_rows,
       coalesce(new_rows, 0) - coalesce(old_rows, 0) AS row_delta
FROM slots s
LEFT JOIN entries o
       ON o.tag = previous_tag AND o.table_name = s.table_name AND o.season_key = s.season_key
LEFT JOIN entries n
       ON n.tag = s.tag AND n.table_name = s.table_name AND n.season_key = s.season_key
WHERE o.tag IS NULL OR n.tag IS NULL OR o.sha256 IS DISTINCT FROM n.sha256
