SELECT gid, id, d_seq, d_pos, d_ifouts, d_po, d_a, d_e, season
FROM fielding
WHERE d_pos IN (2, 3, 6, 8, 12) AND team = 'ROV' AND gametype = 'regular' AND stattype = 'value'
