WITH {release_views},
tallies AS (
    SELECT source, count(*) FILTER (is_update) AS n_updates,
           count(*) FILTER (NOT is_good) AS n_failed
    FROM polls GROUP BY source
)
SELECT source, etag, latest AS latest_tag, last_checked, n_updates, n_failed
FROM tallies LEFT JOIN pointers USING (source) LEFT JOIN last_checks USING (source)
