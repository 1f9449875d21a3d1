WITH sides AS (
    SELECT gid, team, sum(b_pa)::BIGINT AS pa,
           sum(list_sum([b_w, b_hbp, b_roe, b_xi, 0]))::BIGINT AS reached
    FROM (SELECT DISTINCT * FROM batting WHERE stattype = 'value')
    GROUP BY gid, team
    HAVING bool_and(b_h IS NOT DISTINCT FROM 0) AND sum(b_pa) >= 27
)
SELECT s.gid, s.team, pa, reached, pa = 27 AND reached = 0 AS perfect,
       count(DISTINCT id) AS n_pitchers, min(id) FILTER (p_seq = 1) AS starter
FROM sides s LEFT JOIN pitching p ON p.gid = s.gid AND p.team <> s.team AND stattype = 'value'
GROUP BY s.gid, s.team, pa, reached
