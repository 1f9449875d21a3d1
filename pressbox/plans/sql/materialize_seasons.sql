SELECT table_name, season, count(*) AS n_rows,
       CASE WHEN table_name <> 'all_players' THEN count(DISTINCT gid) END AS n_games
FROM (
    SELECT 'plays' AS table_name, gid, season FROM plays
    UNION ALL SELECT 'batting', gid, season FROM batting
    UNION ALL SELECT 'pitching', gid, season FROM pitching
    UNION ALL SELECT 'fielding', gid, season FROM fielding
    UNION ALL SELECT 'team_stats', gid, season FROM team_stats
    UNION ALL SELECT 'game_info', gid, season FROM game_info
    UNION ALL SELECT 'all_players', NULL, season FROM all_players
)
WHERE season BETWEEN 2015 AND 2024 OR table_name IN ('game_info', 'all_players')
GROUP BY table_name, season
