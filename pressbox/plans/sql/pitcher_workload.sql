WITH appearances AS (
    SELECT id, gid, min(date) AS game_date, coalesce(max(p_bfp), 0)::INT AS faced
    FROM pitching
    WHERE stattype = 'value' AND date IS NOT NULL
    GROUP BY id, gid
)
SELECT a.id, a.gid, a.game_date, a.faced,
       min(a.game_date - e.game_date)::INT AS days_since,
       coalesce(sum(e.faced) FILTER (a.game_date - e.game_date <= 7), 0)::BIGINT AS faced_7,
       coalesce(sum(e.faced) FILTER (a.game_date - e.game_date <= 30), 0)::BIGINT AS faced_30
FROM appearances a LEFT JOIN appearances e ON e.id = a.id AND e.game_date < a.game_date
GROUP BY a.id, a.gid, a.game_date, a.faced
