WITH totals AS (
    SELECT year_id, lg_id, stat, player_id, sum(coalesce(amount, 0))::BIGINT AS total
    FROM (
        SELECT *, unnest(['hr', 'h', 'rbi', 'sb']) AS stat, unnest([hr, h, rbi, sb]) AS amount
        FROM season_batting WHERE lg_id IS NOT NULL
    )
    GROUP BY ALL
)
SELECT year_id, lg_id, stat, player_id, name_last, total,
       rank() OVER (PARTITION BY year_id, lg_id, stat ORDER BY total DESC)::INT AS place
FROM totals LEFT JOIN people USING (player_id)
QUALIFY place <= 5 AND total > 0
