WITH games AS (
    SELECT DISTINCT gid, season, visteam, hometeam, vruns, hruns
    FROM game_info
    WHERE gametype = 'regular' AND COLUMNS(['visteam', 'hometeam', 'vruns', 'hruns']) IS NOT NULL
),
sides AS (
    SELECT season, visteam AS team, vruns AS own, hruns AS other FROM games
    UNION ALL
    SELECT season, hometeam, hruns, vruns FROM games
)
SELECT season, team, count(*) AS games,
       count(*) FILTER (own > other) AS wins,
       count(*) FILTER (own < other) AS losses,
       count(*) FILTER (own = other) AS ties,
       sum(own)::BIGINT AS runs_for, sum(other)::BIGINT AS runs_against,
       wins / nullif(wins + losses, 0) AS win_pct,
       runs_for ** 2 / nullif(runs_for ** 2 + runs_against ** 2, 0) AS expected_pct
FROM sides
GROUP BY season, team
