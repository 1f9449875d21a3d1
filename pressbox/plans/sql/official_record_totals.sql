WITH lines AS (
    SELECT gid, id, team, season, bool_or(stattype = 'official') AS has_official,
           max(b_h) FILTER (stattype = 'value') AS v_h,
           max(b_hr) FILTER (stattype = 'value') AS v_hr,
           max(b_h) FILTER (stattype = 'official') AS o_h,
           max(b_hr) FILTER (stattype = 'official') AS o_hr
    FROM batting
    WHERE gametype = 'regular'
    GROUP BY gid, id, team, season
)
SELECT id, season, count(*) FILTER (has_official) AS official_lines,
       sum(coalesce(v_h, 0))::BIGINT AS value_h,
       sum(coalesce(v_hr, 0))::BIGINT AS value_hr,
       sum(coalesce(o_h, v_h, 0))::BIGINT AS official_h,
       sum(coalesce(o_hr, v_hr, 0))::BIGINT AS official_hr
FROM lines
GROUP BY id, season
HAVING bool_or(has_official)
