SELECT id, season,
       coalesce(sum(b_hr) FILTER (gametype = 'regular' AND stattype = 'value'), 0)::BIGINT
           AS hr_regular,
       coalesce(sum(b_hr) FILTER (gametype = 'worldseries' AND stattype = 'value'), 0)::BIGINT
           AS hr_worldseries,
       coalesce(sum(b_hr) FILTER (stattype = 'value'), 0)::BIGINT AS hr_all_games,
       coalesce(sum(b_hr) FILTER (gametype = 'regular'), 0)::BIGINT AS hr_all_stattypes
FROM batting
GROUP BY id, season
