WITH seasons AS (
    UNPIVOT (
        SELECT player_id, CAST(year_id AS INT) AS year_id, sum(ab) AS ab,
               coalesce(sum(h), 0) AS h, coalesce(sum(hr), 0) AS hr,
               coalesce(sum(bb), 0) AS bb, coalesce(sum(so), 0) AS so
        FROM season_batting
        GROUP BY ALL
        HAVING sum(ab) > 0
    ) ON h, hr, bb, so INTO NAME stat VALUE events
),
ages AS (
    SELECT stat, age, count(*) AS n_pairs, sum(weight * earlier) / sum(weight) AS rate_before,
           sum(weight * later) / sum(weight) AS rate_after
    FROM (
        SELECT a.stat, a.year_id - birth_year - CAST((birth_month > 6) IS TRUE AS INT) AS age,
               2 * a.ab * b.ab / (a.ab + b.ab) AS weight,
               a.events / a.ab AS earlier, b.events / b.ab AS later
        FROM seasons a
        JOIN seasons b ON (b.player_id, b.stat, b.year_id) = (a.player_id, a.stat, a.year_id + 1)
        JOIN people ON people.player_id = a.player_id AND birth_year IS NOT NULL
    )
    GROUP BY ALL
)
SELECT *, first(rate_before) OVER so_far + sum(rate_after - rate_before) OVER so_far AS curve
FROM ages
WINDOW so_far AS (PARTITION BY stat ORDER BY age)
