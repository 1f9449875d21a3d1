WITH ids AS (
    SELECT id, (SELECT count(*) FROM people WHERE retro_id = id) AS n_people,
           count(*) AS n_rows, min(season) AS first_season, max(season) AS last_season
    FROM (
        SELECT id, season FROM batting
        UNION ALL SELECT id, season FROM pitching
        UNION ALL SELECT id, season FROM fielding
    )
    GROUP BY id
)
SELECT id, CASE n_people WHEN 0 THEN 'unmapped' ELSE 'ambiguous' END AS problem,
       n_people, n_rows, first_season, last_season
FROM ids
WHERE n_people <> 1
