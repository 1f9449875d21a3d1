WITH used AS (
    SELECT DISTINCT gid, pn, season, inning, top_bot, outs_pre, outs_post, runs,
           (br1_pre IS NOT NULL)::INT + 2 * (br2_pre IS NOT NULL)::INT
               + 4 * (br3_pre IS NOT NULL)::INT AS bases
    FROM plays
    WHERE gametype = 'regular'
),
ahead AS (
    SELECT p.gid, p.pn, p.season, p.outs_pre::INT AS outs, p.bases,
           coalesce(sum(q.runs) FILTER (q.pn >= p.pn), 0) AS remaining
    FROM used p JOIN used q USING (gid, inning, top_bot)
    WHERE p.outs_pre IN (0, 1, 2)
    GROUP BY ALL
    HAVING bool_or(q.outs_post = 3)
)
SELECT season, outs, bases, count(*) AS n_plays, avg(remaining) AS expected_runs,
       avg((remaining > 0)::INT) AS score_share
FROM ahead
GROUP BY season, outs, bases
