SELECT event, gid, pn, batter, pitcher, hr
FROM plays
WHERE season = 2024 AND gametype = 'regular' AND (batteam = 'ROV' OR pitteam = 'ROV')
