WITH variants AS (
    SELECT 'plays' AS table_name, [gid, pn::VARCHAR] AS key, n
    FROM (SELECT *, count(*) AS n FROM plays GROUP BY ALL)
    UNION ALL
    SELECT 'game_info', [gid], n FROM (SELECT *, count(*) AS n FROM game_info GROUP BY ALL)
    UNION ALL
    SELECT 'batting', [gid, id, team, stattype], n
    FROM (SELECT *, count(*) AS n FROM batting GROUP BY ALL)
    UNION ALL
    SELECT 'pitching', [gid, id, team, stattype], n
    FROM (SELECT *, count(*) AS n FROM pitching GROUP BY ALL)
    UNION ALL
    SELECT 'fielding', [gid, id, team, d_seq::VARCHAR, d_pos::VARCHAR, stattype], n
    FROM (SELECT *, count(*) AS n FROM fielding GROUP BY ALL)
    UNION ALL
    SELECT 'team_stats', [gid, team, stattype], n
    FROM (SELECT *, count(*) AS n FROM team_stats GROUP BY ALL)
    UNION ALL
    SELECT 'all_players', [id, team, season::VARCHAR], n
    FROM (SELECT *, count(*) AS n FROM all_players GROUP BY ALL)
    UNION ALL
    SELECT 'people', [player_id], n FROM (SELECT *, count(*) AS n FROM people GROUP BY ALL)
    UNION ALL
    SELECT 'season_batting', [player_id, year_id::VARCHAR, stint::VARCHAR], n
    FROM (SELECT *, count(*) AS n FROM season_batting GROUP BY ALL)
)
SELECT table_name,
       array_to_string([coalesce(part, '<null>') FOR part IN key], '|') AS key_text,
       sum(n)::BIGINT AS n_rows, count(*) AS n_variants, list_count(key) < len(key) AS has_null
FROM variants
GROUP BY table_name, key
HAVING n_rows > 1 OR has_null
