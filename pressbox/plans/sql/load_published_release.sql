SELECT season, team,
       sum(coalesce(p_ipouts, 0))::BIGINT AS outs, sum(coalesce(p_k, 0))::BIGINT AS strikeouts
FROM pitching
WHERE gametype = 'regular' AND stattype = 'value'
GROUP BY season, team
