WITH sums AS (
    SELECT id, season, d_pos, count(DISTINCT gid) AS games,
           sum(coalesce(d_ifouts, 0))::BIGINT AS outs, sum(coalesce(d_po, 0))::BIGINT AS putouts,
           sum(coalesce(d_a, 0))::BIGINT AS assists, sum(coalesce(d_e, 0))::BIGINT AS errors
    FROM fielding
    WHERE gametype = 'regular' AND stattype = 'value' AND d_pos BETWEEN 1 AND 9
    GROUP BY id, season, d_pos
)
SELECT id, season, ['P', 'C', '1B', '2B', '3B', 'SS', 'LF', 'CF', 'RF'][d_pos] AS pos,
       games, outs, putouts, assists, errors,
       CASE WHEN putouts + assists + errors > 0
            THEN (putouts + assists) / (putouts + assists + errors) END AS fielding_pct,
       row_number() OVER (PARTITION BY id, season ORDER BY games DESC, outs DESC, d_pos) = 1
           AS is_main
FROM sums
