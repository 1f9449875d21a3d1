WITH used AS (
    SELECT DISTINCT gid, pn, p.season, batter, pa, vis_home, (hruns > vruns)::INT AS home_won,
           concat_ws(' ', least(inning, 9), vis_home, outs_pre, br1_pre IS NULL, br2_pre IS NULL,
                     br3_pre IS NULL, greatest(-5, least(5, score_h::INT - score_v))) AS state
    FROM plays p JOIN game_info USING (gid)
    WHERE p.gametype = 'regular' AND vis_home IN (0, 1) AND hruns <> vruns
      AND COLUMNS(['inning', 'outs_pre', 'score_v', 'score_h']) IS NOT NULL
),
rated AS (SELECT *, avg(home_won) OVER (PARTITION BY state) AS chance FROM used),
changed AS (
    SELECT *, coalesce(lead(chance) OVER (PARTITION BY gid ORDER BY pn), home_won) - chance AS gain
    FROM rated
)
SELECT batter, season, count(*) AS n_plays, sum(gain * (2 * vis_home - 1)) AS wpa
FROM changed
WHERE pa = 1 AND batter IS NOT NULL
GROUP BY batter, season
