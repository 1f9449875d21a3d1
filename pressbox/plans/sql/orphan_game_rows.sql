SELECT table_name, gid, min(season) AS season, count(*) AS n_rows
FROM (
    SELECT 'plays' AS table_name, gid, season FROM plays
    UNION ALL SELECT 'batting', gid, season FROM batting
    UNION ALL SELECT 'pitching', gid, season FROM pitching
    UNION ALL SELECT 'fielding', gid, season FROM fielding
    UNION ALL SELECT 'team_stats', gid, season FROM team_stats
)
WHERE gid NOT IN (SELECT gid FROM game_info)
GROUP BY table_name, gid
