WITH games AS (
    SELECT team, date - (isodow(date) - 1)::INT AS week_start, gid,
           coalesce(max(win), 0) AS won,
           coalesce(max(b_r), 0) AS scored,
           coalesce(max(p_r), 0) AS allowed
    FROM team_stats
    WHERE gametype = 'regular' AND stattype = 'value' AND date IS NOT NULL
    GROUP BY team, week_start, gid
)
SELECT team, week_start, count(*) AS games, sum(won)::BIGINT AS wins,
       sum(scored)::BIGINT AS runs_for, sum(allowed)::BIGINT AS runs_against
FROM games
GROUP BY team, week_start
