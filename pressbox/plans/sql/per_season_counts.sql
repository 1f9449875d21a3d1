SELECT season, count(*) AS n_rows,
       count(*) FILTER (gametype = 'regular' AND stattype = 'value') AS n_default_rows,
       coalesce(sum(b_hr) FILTER (gametype = 'regular' AND stattype = 'value'), 0)::BIGINT AS hr
FROM batting
WHERE season BETWEEN 2015 AND 2024
GROUP BY season
