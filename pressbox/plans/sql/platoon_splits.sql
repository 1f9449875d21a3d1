SELECT batter, CASE WHEN pithand IN ('L', 'R') THEN pithand ELSE 'unknown' END AS hand,
       count(*) AS pa,
       sum(coalesce(ab, 0))::BIGINT AS ab,
       sum(hits)::BIGINT AS h,
       sum(coalesce(hr, 0))::BIGINT AS hr,
       sum(coalesce(walk, 0))::BIGINT AS walks,
       sum(coalesce(k, 0))::BIGINT AS strikeouts,
       CASE WHEN sum(ab) > 0 THEN sum(hits) / sum(ab) END AS batting_avg
FROM (
    SELECT DISTINCT gid, pn, batter, pithand, ab, hr, walk, k,
           list_sum([single, "double", triple, hr, 0]) AS hits
    FROM plays
    WHERE gametype = 'regular' AND pa = 1 AND batter IS NOT NULL
)
GROUP BY batter, hand
