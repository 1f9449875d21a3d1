SELECT gid, team, opp, date, inn1, inn9, lob, mgr, b_r, b_h, p_er, d_e, win, season
FROM team_stats
WHERE season IN (2023, 2024) AND team = 'ROV' AND gametype = 'regular' AND stattype = 'value'
