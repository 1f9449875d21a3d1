SELECT id, last, first, bat, throw, g, g_p, g_c, g_of, first_g, last_g, season
FROM all_players
WHERE team = 'ROV' AND season BETWEEN 2020 AND 2025
