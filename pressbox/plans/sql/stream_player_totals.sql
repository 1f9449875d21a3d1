SELECT id, season, count(*) AS n_lines,
       sum(coalesce(b_ab, 0))::BIGINT AS ab,
       sum(coalesce(b_h, 0))::BIGINT AS h,
       sum(coalesce(b_hr, 0))::BIGINT AS hr,
       max(date) AS last_date
FROM (SELECT DISTINCT * FROM batting WHERE gametype = 'regular' AND stattype = 'value')
GROUP BY id, season
