WITH variants AS (SELECT *, count(*) AS copies FROM batting GROUP BY ALL),
judged AS (
    SELECT season, copies,
           CASE WHEN count(*) OVER (PARTITION BY gid, id, team, stattype) > 1 THEN 'rival_key'
                WHEN gid NOT IN (SELECT gid FROM game_info) THEN 'unknown_game'
                WHEN b_pa < 0 OR b_ab < 0 OR b_r < 0 OR b_h < 0 OR b_d < 0 OR b_t < 0
                     OR b_hr < 0 OR b_rbi < 0 OR b_w < 0 OR b_k < 0 THEN 'negative'
                WHEN b_ab > b_pa THEN 'ab_over_pa'
                WHEN b_h > b_ab THEN 'hits_over_ab'
                WHEN b_d::INT + b_t + b_hr > b_h THEN 'extra_over_hits'
                ELSE 'clean' END AS verdict
    FROM variants
)
SELECT season, verdict, count(*) AS n_rows FROM judged GROUP BY season, verdict
UNION ALL
SELECT season, 'repeat', sum(copies - 1)::BIGINT FROM judged WHERE copies > 1 GROUP BY season
