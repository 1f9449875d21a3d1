WITH {release_views}
SELECT s.source,
       (SELECT max(tag) FROM manifests m WHERE m.source = s.source AND cached) AS local_tag,
       p.latest AS latest_tag,
       (SELECT built_at FROM listings l WHERE l.source = s.source AND l.tag = p.latest
        ORDER BY position LIMIT 1) AS released,
       c.checked_at AS last_checked
FROM (SELECT source FROM sources UNION SELECT source FROM manifests) s
LEFT JOIN pointers p ON p.source = s.source
LEFT JOIN last_checks c ON c.source = s.source
