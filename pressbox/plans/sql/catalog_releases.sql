WITH {release_views}
SELECT source, tag, version, schema_version, built_at, withdrawn,
       schema_version IS NOT DISTINCT FROM 1 AS supported
FROM listings
