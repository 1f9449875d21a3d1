WITH cells AS (
    SELECT 'plays' AS table_name, unnest(['season', 'gid', 'gametype', 'batter']) AS column_name,
           unnest([season::VARCHAR, gid, gametype, batter]) AS cell
    FROM plays
    UNION ALL
    SELECT table_name, unnest(['season', 'gid', 'gametype', 'id']),
           unnest([season::VARCHAR, gid, gametype, id])
    FROM (
        SELECT 'batting' AS table_name, season, gid, gametype, id FROM batting
        UNION ALL SELECT 'pitching', season, gid, gametype, id FROM pitching
        UNION ALL SELECT 'fielding', season, gid, gametype, id FROM fielding
    )
    UNION ALL
    SELECT 'team_stats', unnest(['season', 'gid', 'gametype']),
           unnest([season::VARCHAR, gid, gametype])
    FROM team_stats
),
reported AS (
    SELECT table_name, unnest(['season', 'gid', 'gametype'] || players) AS column_name
    FROM (VALUES ('plays', ['batter']), ('batting', ['id']), ('pitching', ['id']),
                 ('fielding', ['id']), ('team_stats', [])) AS t (table_name, players)
)
SELECT r.table_name, r.column_name, count(c.table_name) AS n_rows,
       n_rows - count(cell) AS n_null, count(DISTINCT cell) + (n_null > 0)::INT AS n_distinct
FROM reported r LEFT JOIN cells c ON c.table_name = r.table_name AND c.column_name = r.column_name
GROUP BY r.table_name, r.column_name
