WITH lines AS (SELECT player_id, year_id, stint, team_id, lg_id, ab, h, hr FROM season_batting)
SELECT 'scalar' AS request, * FROM lines WHERE year_id = 2024 AND team_id = 'ROV'
UNION ALL
SELECT 'lists', * FROM lines
WHERE year_id IN (2001, 2023, 2024) AND lg_id IN ('EAS', 'WES')
  AND player_id IN (SELECT player_id FROM people WHERE bats = 'L')
UNION ALL
SELECT 'none', * FROM lines
