WITH letters AS (
    SELECT *, unnest(thrown) AS pitch, generate_subscripts(thrown, 1) AS position
    FROM (
        SELECT DISTINCT gid, pn, season, k, walk, hr,
               regexp_extract_all(pitches, '[BICSFXH]') AS thrown
        FROM plays
        WHERE gametype = 'regular' AND pa = 1
    )
),
counted AS (
    SELECT *, least(3, count(*) FILTER (pitch IN ('B', 'I')) OVER earlier)::INT AS balls,
           least(2, count(*) FILTER (pitch IN ('C', 'S', 'F')) OVER earlier)::INT AS strikes
    FROM letters
    WINDOW earlier AS (
        PARTITION BY gid, pn ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT season, balls, strikes, count(*) AS n_pitches,
       count(*) FILTER (pitch IN ('S', 'F', 'X')) AS swings,
       count(DISTINCT (gid, pn)) AS appearances,
       count(DISTINCT (gid, pn)) FILTER (k = 1) AS strikeouts,
       count(DISTINCT (gid, pn)) FILTER (walk = 1) AS walks,
       count(DISTINCT (gid, pn)) FILTER (hr = 1) AS home_runs
FROM counted
GROUP BY season, balls, strikes
