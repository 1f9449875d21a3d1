SELECT gid, id, team, season, b_ab, b_h, b_hr, player_id, name_first, name_last
FROM batting JOIN people ON retro_id = id
WHERE gametype = 'regular' AND stattype = 'value'
