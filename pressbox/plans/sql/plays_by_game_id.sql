WITH wanted AS (
    SELECT unnest(['omitted', 'all', 'regular', 'worldseries']) AS request,
           gid, pn, event, gametype, season
    FROM plays
    WHERE gid IN (SELECT min(gid) FROM plays GROUP BY season, gametype)
)
SELECT * FROM wanted WHERE request IN ('omitted', 'all') OR request = gametype
