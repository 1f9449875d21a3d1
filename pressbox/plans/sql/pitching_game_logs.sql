SELECT gid, id, team, gametype, p_seq, p_ipouts, p_h, p_er, p_k, wp, lp, save, season
FROM pitching
WHERE season BETWEEN 2015 AND 2024
  AND gametype IN ('wildcard', 'divisionseries', 'lcs', 'worldseries')
  AND stattype = 'value'
