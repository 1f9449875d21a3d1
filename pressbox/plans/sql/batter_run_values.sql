WITH used AS (
    SELECT DISTINCT gid, pn, season, inning, top_bot, outs_pre, outs_post, batter, pa,
           coalesce(runs, 0) AS scored,
           [br1_pre IS NULL, br2_pre IS NULL, br3_pre IS NULL] AS bases_pre,
           [br1_post IS NULL, br2_post IS NULL, br3_post IS NULL] AS bases_post
    FROM plays
    WHERE gametype = 'regular' AND inning IS NOT NULL AND top_bot IS NOT NULL
),
complete AS (
    SELECT *, sum(scored) OVER (half ORDER BY pn DESC) AS remaining
    FROM used
    WINDOW half AS (PARTITION BY gid, inning, top_bot)
    QUALIFY bool_or(outs_post = 3) OVER half
),
states AS (
    SELECT season, outs_pre AS outs, bases_pre AS bases, avg(remaining) AS expected
    FROM complete WHERE outs_pre IN (0, 1, 2) GROUP BY ALL
)
SELECT batter, p.season, count(*) AS n_plays,
       sum(scored + coalesce(a.expected, 0) - b.expected) AS run_value
FROM complete p
JOIN states b ON b.season = p.season AND b.outs = outs_pre AND b.bases = bases_pre
LEFT JOIN states a ON a.season = p.season AND a.outs = outs_post AND a.bases = bases_post
WHERE pa = 1 AND batter IS NOT NULL AND (outs_post = 3 OR a.expected IS NOT NULL)
GROUP BY batter, p.season
