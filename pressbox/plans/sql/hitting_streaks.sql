WITH games AS (
    SELECT id, season, gid, min(date) AS day, bool_or(b_h > 0) IS TRUE AS hit
    FROM batting
    WHERE gametype = 'regular' AND stattype = 'value' AND date IS NOT NULL
    GROUP BY id, season, gid
    HAVING bool_or(b_h > 0 OR (b_ab > 0 AND b_h = 0))
),
numbered AS (
    SELECT *, count(*) FILTER (NOT hit) OVER (PARTITION BY id, season ORDER BY day, gid) AS streak
    FROM games
)
SELECT id, season, count(*) AS games,
       first(gid ORDER BY day, gid) AS first_gid, last(gid ORDER BY day, gid) AS last_gid
FROM numbered
WHERE hit
GROUP BY id, season, streak
QUALIFY row_number() OVER (PARTITION BY id, season ORDER BY count(*) DESC, streak) = 1
