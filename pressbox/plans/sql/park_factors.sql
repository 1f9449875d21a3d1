WITH games AS (
    SELECT DISTINCT gid, season, visteam, hometeam, vruns::INT + hruns AS runs
    FROM game_info
    WHERE gametype = 'regular' AND COLUMNS(['visteam', 'hometeam', 'vruns', 'hruns']) IS NOT NULL
)
SELECT team, h.season,
       count(*) FILTER (hometeam = team) AS home_games,
       count(*) FILTER (visteam = team) AS road_games,
       CASE WHEN avg(runs) FILTER (visteam = team) > 0
            THEN avg(runs) FILTER (hometeam = team) / avg(runs) FILTER (visteam = team)
       END AS factor
FROM (SELECT DISTINCT hometeam AS team, season FROM games) h
JOIN games g ON team IN (hometeam, visteam) AND h.season::INT - g.season BETWEEN 0 AND 2
GROUP BY team, h.season
