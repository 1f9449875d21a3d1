"""Resolving, verifying, loading, caching, comparing and publishing releases.

A *source* publishes immutable releases tagged ``<source>-YYYY-MM-DD``, with suffixes ``-2``, ``-3``
and so on for same-day releases. Tags sort lexicographically, so ``-10`` comes before ``-2``. The
source's *pointer* lists its releases, and each release's *manifest* declares tables, each either a
single file or *split* (partitioned) into one file per season. Each declared file is an *entry*.

A copy of an entry is *intact* if its SHA-256 checksum matches the manifest, and *verified* if it is
also a Parquet file with the declared column names and types.

Every job processes all sources at once, using joins and aggregations over this metadata.
"""
