WITH rebuilt AS (
    SELECT gid, id, stat, sum(amount) AS total
    FROM (
        SELECT DISTINCT gid, pn, batter AS id, unnest(['pa', 'h', 'hr', 'w', 'k']) AS stat,
               unnest([pa, list_sum([single, "double", triple, hr]), hr, walk, k]) AS amount
        FROM plays WHERE batter IS NOT NULL
    )
    GROUP BY ALL
),
published AS (
    SELECT gid, id, stat, sum(amount) AS total
    FROM (
        SELECT gid, id, unnest(['pa', 'h', 'hr', 'w', 'k']) AS stat,
               unnest([b_pa, b_h, b_hr, b_w, b_k]) AS amount
        FROM (SELECT DISTINCT * FROM batting)
        WHERE stattype = 'value' AND gid IN (SELECT gid FROM plays)
    )
    GROUP BY ALL
)
SELECT gid, id, stat,
       coalesce(rebuilt.total, 0)::BIGINT AS from_plays,
       coalesce(published.total, 0)::BIGINT AS from_box
FROM rebuilt FULL JOIN published USING (gid, id, stat)
WHERE from_plays <> from_box
