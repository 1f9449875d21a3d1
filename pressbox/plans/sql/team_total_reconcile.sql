WITH figures AS (
    SELECT gid, team, stattype, 'players' AS side,
           unnest(['b_ab', 'b_r', 'b_h', 'b_hr']) AS stat, unnest([b_ab, b_r, b_h, b_hr]) AS amount
    FROM (SELECT DISTINCT * FROM batting)
    UNION ALL
    SELECT gid, team, stattype, 'players', unnest(['p_er', 'p_k']), unnest([p_er, p_k])
    FROM (SELECT DISTINCT * FROM pitching)
    UNION ALL
    SELECT gid, team, stattype, 'players', unnest(['d_po', 'd_e']), unnest([d_po, d_e])
    FROM (SELECT DISTINCT * FROM fielding)
    UNION ALL
    SELECT gid, team, stattype, 'team',
           unnest(['b_ab', 'b_r', 'b_h', 'b_hr', 'p_er', 'p_k', 'd_po', 'd_e']),
           unnest([b_ab, b_r, b_h, b_hr, p_er, p_k, d_po, d_e])
    FROM (SELECT DISTINCT * FROM team_stats)
)
SELECT gid, team, stat,
       (sum(amount) FILTER (side = 'players'))::BIGINT AS player_total,
       (sum(amount) FILTER (side = 'team'))::BIGINT AS team_total,
       player_total - team_total AS difference
FROM figures
WHERE stattype = 'value'
GROUP BY gid, team, stat
HAVING player_total IS DISTINCT FROM team_total
