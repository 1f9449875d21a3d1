WITH sums AS (
    SELECT id, season, count(DISTINCT gid) AS games, sum(coalesce(COLUMNS('^b_'), 0))::BIGINT
    FROM batting
    WHERE gametype = 'regular' AND stattype = 'value'
    GROUP BY id, season
)
SELECT id, season, games, b_pa AS pa, b_ab AS ab, b_h AS h, b_hr AS hr, b_w AS walks,
       CASE WHEN b_ab > 0 THEN b_h / b_ab END AS batting_avg,
       CASE WHEN b_ab + b_w + b_hbp + b_sf > 0
            THEN (b_h + b_w + b_hbp) / (b_ab + b_w + b_hbp + b_sf) END AS on_base,
       CASE WHEN b_ab > 0 THEN (b_h + b_d + 2 * b_t + 3 * b_hr) / b_ab END AS slugging,
       rank() OVER (PARTITION BY season ORDER BY b_hr DESC) AS hr_rank
FROM sums
