WITH lines AS (
    SELECT gid, team,
           [trim(cell, ' ') FOR cell IN written IF trim(cell, ' ') NOT IN ('', 'x', 'X')] AS cells
    FROM (
        SELECT DISTINCT *, list_value(*COLUMNS('^inn\d+$')) AS written
        FROM team_stats WHERE stattype = 'value'
    )
),
parsed AS (
    SELECT *, [try_cast(cell AS INT) FOR cell IN cells IF regexp_full_match(cell, '[0-9]{1,3}')]
               AS numbers
    FROM lines
)
SELECT gid, team, len(numbers)::INT AS innings, coalesce(list_sum(numbers), 0)::INT AS line_runs,
       (len(cells) - len(numbers))::INT AS unreadable,
       CASE team WHEN visteam THEN vruns WHEN hometeam THEN hruns END::INT AS final_runs
FROM parsed
LEFT JOIN (SELECT DISTINCT gid, visteam, hometeam, vruns, hruns FROM game_info) USING (gid)
WHERE unreadable > 0 OR final_runs IS DISTINCT FROM line_runs
