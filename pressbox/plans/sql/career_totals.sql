WITH best AS (
    SELECT player_id, year_id AS best_year, sum(coalesce(hr, 0))::BIGINT AS best_hr
    FROM season_batting
    GROUP BY player_id, year_id
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY best_hr DESC, year_id) = 1
)
SELECT player_id, name_last, count(DISTINCT year_id) AS seasons,
       min(year_id) AS first_year, max(year_id) AS last_year, count(DISTINCT team_id) AS teams,
       sum(coalesce(ab, 0))::BIGINT AS ab,
       sum(coalesce(h, 0))::BIGINT AS h,
       sum(coalesce(hr, 0))::BIGINT AS hr,
       CASE WHEN sum(ab) > 0 THEN sum(coalesce(h, 0)) / sum(ab) END AS batting_avg,
       best_year, best_hr
FROM season_batting JOIN best USING (player_id) LEFT JOIN people USING (player_id)
GROUP BY player_id, name_last, best_year, best_hr
