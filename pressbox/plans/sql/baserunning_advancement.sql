WITH regular AS (SELECT DISTINCT ON (gid, pn) * FROM plays WHERE gametype = 'regular'),
runners AS (
    SELECT season, br1_pre AS runner, sb2 AS stole, cs2 AS was_caught, pko1 AS was_picked
    FROM regular
    UNION ALL SELECT season, br2_pre, sb3, cs3, pko2 FROM regular
    UNION ALL SELECT season, br3_pre, sbh, csh, pko3 FROM regular
),
situations AS (
    SELECT season, outs_pre, 1 AS kind, br1_pre AS runner, br1_pre IN (br3_post, run1) AS took
    FROM regular WHERE single = 1
    UNION ALL SELECT season, outs_pre, 2, br2_pre, br2_pre = run2 FROM regular WHERE single = 1
    UNION ALL SELECT season, outs_pre, 3, br1_pre, br1_pre = run1 FROM regular WHERE "double" = 1
),
extra_bases AS (
    SELECT season, runner, count(*) AS chances, count(*) FILTER (took) AS taken,
           sum(share) AS expected_taken
    FROM (
        SELECT *, avg(CAST(took IS TRUE AS INT)) OVER (PARTITION BY season, kind, outs_pre) AS share
        FROM situations WHERE runner IS NOT NULL
    )
    GROUP BY ALL
),
running AS (
    SELECT season, runner, count(*) FILTER (stole = 1) AS steals,
           count(*) FILTER (was_caught = 1) AS caught,
           count(*) FILTER (was_picked = 1) AS picked_off
    FROM runners WHERE runner IS NOT NULL
    GROUP BY ALL
)
SELECT running.*, coalesce(chances, 0) AS chances, coalesce(taken, 0) AS taken,
       coalesce(expected_taken, 0) AS expected_taken
FROM running LEFT JOIN extra_bases USING (season, runner)
