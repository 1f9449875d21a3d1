WITH {release_views},
sizes AS (
    SELECT tag, table_name, count(*) AS n_files,
           sum(declared_rows) AS n_rows, sum(declared_bytes) AS n_bytes
    FROM entries GROUP BY ALL
)
SELECT source, tag, table_name, tag IS NOT DISTINCT FROM current_tag AS is_current, is_split,
       coalesce(len(json_keys(doc -> 'columns')), 0)::INT AS n_columns,
       array_to_string(CAST(doc -> 'primary_key' AS VARCHAR[]), ',') AS primary_key,
       doc ->> 'season_column' AS season_column,
       coalesce(n_files, 0) AS n_files,
       coalesce(n_rows, 0)::BIGINT AS declared_rows,
       coalesce(n_bytes, 0)::BIGINT AS declared_bytes
FROM declared LEFT JOIN sizes USING (tag, table_name) LEFT JOIN pointers USING (source)
