WITH last_plays AS (
    SELECT DISTINCT gid, count(DISTINCT pn) OVER game AS n_plays, pn AS last_pn, inning,
           score_v::INT + if(vis_home = 0, coalesce(runs, 0), 0) AS visitor_score,
           score_h::INT + if(vis_home = 1, coalesce(runs, 0), 0) AS home_score
    FROM plays
    WINDOW game AS (PARTITION BY gid)
    QUALIFY pn = max(pn) OVER game
)
SELECT *, EXISTS (
           FROM game_info g WHERE g.gid = p.gid AND vruns = visitor_score AND hruns = home_score
       ) AS matches_final
FROM last_plays p
