WITH {release_views},
purged AS (SELECT source, min(tag) AS purged_tag FROM manifests WHERE cached GROUP BY source)
SELECT path, source, purged_tag,
       CASE WHEN starts_with(path, source || '/' || purged_tag || '/') THEN 'release_removed'
            WHEN is_object AND NOT EXISTS (
                FROM entries e WHERE e.cached AND e.tag <> purged_tag AND e.cache_path = path)
            THEN 'object_removed'
            ELSE 'kept' END AS action,
       n_bytes
FROM files JOIN purged USING (source)
WHERE place = 'cache'
