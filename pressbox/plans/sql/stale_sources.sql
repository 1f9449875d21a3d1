WITH {release_views}
SELECT source, last_checked, next_check,
       coalesce(TIMESTAMP '2026-11-01 00:00:00' >= next_check, true) AS stale
FROM sources LEFT JOIN last_checks USING (source)
