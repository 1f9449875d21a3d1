SELECT id, gid, team, stattype, gametype, date, b_pa, b_ab, b_h, b_hr, season
FROM batting
WHERE stattype IN ('value', 'official')
  AND id IN (SELECT id FROM all_players WHERE team = 'ROV' AND season = 2024)
