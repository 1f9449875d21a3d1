WITH {release_views}
SELECT path, source, path[length(source) + 10:-9] AS sha256, n_bytes, modified_at
FROM files f
WHERE is_object
  AND NOT EXISTS (FROM entries e WHERE e.cached AND e.is_split AND e.cache_path = f.path)
