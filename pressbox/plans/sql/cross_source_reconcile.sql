WITH figures AS (
    SELECT player_id, season, 'games' AS side,
           unnest(['ab', 'h', 'hr']) AS stat, unnest([b_ab, b_h, b_hr]) AS amount
    FROM (SELECT DISTINCT * FROM batting) JOIN people ON retro_id = id
    WHERE gametype = 'regular' AND stattype = 'value'
    UNION ALL
    SELECT player_id, year_id, 'register', unnest(['ab', 'h', 'hr']), unnest([ab, h, hr])
    FROM (SELECT DISTINCT * FROM season_batting) JOIN people USING (player_id)
    WHERE retro_id IS NOT NULL AND year_id IN (SELECT season FROM batting)
)
SELECT player_id, season, stat,
       (sum(coalesce(amount, 0)) FILTER (side = 'games'))::BIGINT AS from_games,
       (sum(coalesce(amount, 0)) FILTER (side = 'register'))::BIGINT AS from_register
FROM figures
GROUP BY player_id, season, stat
HAVING from_games IS DISTINCT FROM from_register
