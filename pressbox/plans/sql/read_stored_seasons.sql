SELECT season, team,
       sum(coalesce(p_ipouts, 0))::BIGINT AS outs, sum(coalesce(p_k, 0))::BIGINT AS strikeouts
FROM pitching
WHERE gametype = 'regular' AND stattype = 'value'
  AND season IN (SELECT DISTINCT season FROM pitching ORDER BY season DESC LIMIT 2)
GROUP BY season, team
