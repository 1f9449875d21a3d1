WITH sums AS (
    SELECT id, season, count(DISTINCT gid) AS games,
           sum(coalesce(COLUMNS('^(p_.*|wp|lp|save)$'), 0))::BIGINT
    FROM pitching
    WHERE gametype = 'regular' AND stattype = 'value'
    GROUP BY id, season
)
SELECT id, season, games, p_gs AS starts, wp AS wins, lp AS losses, save AS saves,
       p_ipouts AS outs, p_er AS earned_runs, p_k AS strikeouts,
       CASE WHEN p_ipouts > 0 THEN 27 * p_er / p_ipouts END AS era,
       CASE WHEN p_ipouts > 0 THEN 3 * (p_h + p_w) / p_ipouts END AS whip
FROM sums
