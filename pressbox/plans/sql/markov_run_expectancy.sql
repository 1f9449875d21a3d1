WITH RECURSIVE moves AS MATERIALIZED (
    SELECT DISTINCT gid, pn, batteam, coalesce(runs, 0) AS scored,
           outs_pre::INT AS outs, outs_post::INT AS next_outs,
           (br1_pre IS NOT NULL)::INT + 2 * (br2_pre IS NOT NULL)::INT
               + 4 * (br3_pre IS NOT NULL)::INT AS bases,
           (br1_post IS NOT NULL)::INT + 2 * (br2_post IS NOT NULL)::INT
               + 4 * (br3_post IS NOT NULL)::INT AS next_bases
    FROM plays
    WHERE gametype = 'regular' AND batteam IS NOT NULL
      AND outs_pre IN (0, 1, 2) AND outs_post IS NOT NULL
),
steps AS (
    SELECT 1 AS step, batteam, outs, bases, count(*) AS n_plays, avg(scored) AS expected_runs
    FROM moves GROUP BY batteam, outs, bases
    UNION ALL
    SELECT (SELECT max(step) + 1 FROM steps), m.batteam, m.outs, m.bases, count(*),
           avg(scored + coalesce(s.expected_runs, 0))
    FROM moves m
    LEFT JOIN steps s ON s.batteam = m.batteam AND s.outs = next_outs AND s.bases = next_bases
    WHERE (SELECT max(step) FROM steps) < 20
    GROUP BY m.batteam, m.outs, m.bases
)
SELECT batteam, outs, bases, n_plays, expected_runs FROM steps WHERE step = 20
