SELECT event, count(*) AS estimate, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM plays
WHERE event IS NOT NULL
GROUP BY event
QUALIFY 100 * estimate >= n_total
