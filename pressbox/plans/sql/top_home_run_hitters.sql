SELECT row_number() OVER (ORDER BY hr DESC, batter)::INT AS place, batter, hr
FROM (
    SELECT batter, sum(coalesce(hr, 0))::BIGINT AS hr
    FROM plays
    WHERE season BETWEEN 2015 AND 2024 AND gametype = 'regular' AND batter IS NOT NULL
    GROUP BY batter
)
QUALIFY place <= 10
