SELECT gid, date, visteam, hometeam, vruns, hruns, attendance, gametype, season
FROM game_info
WHERE season IN (1850, 2001, 2024, 2025)
  AND gametype IN ('regular', 'worldseries')
  AND (visteam = 'ROV' OR hometeam = 'ROV')
