WITH {release_views},
requests AS (
    SELECT source, tag, table_name,
           unnest(['2024', '2023', '2001', '2000', '2026']) AS season_key,
           unnest([1, 2, 3, 4, 5]) AS request_pos
    FROM declared JOIN pointers USING (source)
    WHERE is_split AND tag = current_tag
)
SELECT source, table_name, season_key, request_pos, tag,
       (SELECT count(*) FROM entries e WHERE e.tag = r.tag AND e.table_name = r.table_name)
           AS n_available
FROM requests r ANTI JOIN entries USING (tag, table_name, season_key)
