"""Near-duplicate clustering using an inverted-index join on MinHash signature coordinates."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.errors import RequestError
from pressbox.llm.frames import (
    DOCUMENT_KEY,
    with_udf_fields,
    composite_join_key,
    apply_block_udf,
    nest_columns,
    document_key,
    select_keyed_texts,
    lookup_texts,
    unnest_columns,
)
from pressbox.llm.tasks import minhash
from pressbox.llm.tiles import link_tiles, find_spanning_edges
from pressbox.operators.graphs import connected_components
from pressbox.workspace import stored, materialize_result

# Posting lists up to this length that share their first set always fit in a single task.
_SHORT_LIST = 128
# Per-set overhead, in shingles, added when sizing a tile.
_SET_WEIGHT = 512


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose word shingle sets meet a Jaccard ``similarity`` threshold.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Null texts and texts without words never match.

    1. Identical sets are deduplicated and indexed by their signature's (coordinate, value) pairs.
       Similar sets collide at least ``min_matches`` times, except with probability ``miss_chance``.
    2. They therefore share one of their shortest posting lists, the *prefix*. Each set's longest
       ``min_matches`` - 1 lists are skipped, and those collisions are counted from the signatures.
    3. Sets with enough collisions form candidate groups (*families*), verified on the full sets.
       A long list becomes a candidate group directly, and its collisions are counted there.

    Candidate groups are processed in tiles of about ``tile_sets`` sets, or fewer if the sets are
    large. Each task returns a spanning forest rather than all matching pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 64
    miss_chance: float = 1e-7
    tile_sets: int = 64

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise RequestError(
                "A shingle needs a word, and similarity must lie between 0 and 1."
            )
        if self.min_matches < 1:
            raise RequestError(
                "So low a similarity or miss_chance needs more coordinates."
            )

    @property
    def min_matches(self) -> int:
        """The highest collision threshold with a false negative rate of at most ``miss_chance``."""
        n, p = self.coordinates, self.similarity
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_chance for probability in cdf)

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

        ``component_id`` is the smallest id in the connected component, or null if all are null.
        ``kept`` is true where it equals ``doc_id``, so duplicate rows get the same flag.
        """
        component_id = F.col("keeper.doc_id")
        return self._keepers(docs).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            F.col("doc_id").eqNullSafe(component_id).alias("kept"),
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one unmodified row per cluster, keeping the smallest id."""
        canonical_df = self._keepers(docs).where(
            F.struct(*DOCUMENT_KEY) == F.col("keeper")
        )
        keyed_df = nest_columns(
            docs, composite_join_key(*document_key()).alias("keeper")
        ).dropDuplicates(["keeper"])
        return unnest_columns(
            keyed_df.join(
                canonical_df.select("keeper").distinct(), "keeper", "left_semi"
            )
        )

    def _keepers(self, docs: DataFrame) -> DataFrame:
        """Return each row's key, shingle count and canonical document key (``keeper``)."""
        return materialize_result(partial(self._find_keepers, docs), "keepers")

    def _find_keepers(self, docs: DataFrame) -> DataFrame:
        sketch_fn = partial(
            minhash.sketch, width=self.shingle_words, coordinates=self.coordinates
        )
        schema = "n_shingles long, digest binary, signature array<long>"
        sketches = stored(
            with_udf_fields(select_keyed_texts(docs), sketch_fn, schema).drop("text"),
            "sketches",
        )
        min_key = F.min(
            F.struct(F.isnull("doc_id"), F.struct(*DOCUMENT_KEY).alias("key"))
        )
        shingle_sets = stored(
            sketches.where("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(min_key.alias("first"), F.any_value("signature").alias("signature"))
            .withColumn("node", F.monotonically_increasing_id()),
            "sets",
        )
        candidates = self._families(self._prefixes(shingle_sets)).join(
            shingle_sets.drop("signature"), "node"
        )
        components = self._confirmed(
            stored(candidates.select("*", "first.key.*")), docs
        )

        clustered_df = stored(
            components.join(shingle_sets.select("node", "digest", "first"), "node")
        )
        component_keys = stored(
            clustered_df.groupBy("component").agg(F.min("first").alias("first"))
        )
        canonical_df = (
            shingle_sets.select("digest", "first")
            .unionByName(
                clustered_df.drop("first")
                .join(component_keys, "component")
                .select("digest", "first")
            )
            .groupBy("digest")
            .agg(F.min("first")["key"].alias("keeper"))
        )
        canonical_key = F.coalesce("keeper", F.struct(*DOCUMENT_KEY)).alias("keeper")
        joined_df = sketches.join(stored(canonical_df), "digest", "left")
        return joined_df.select(*DOCUMENT_KEY, "n_shingles", canonical_key)

    def _prefixes(self, shingle_sets: DataFrame) -> DataFrame:
        """Return the sets that share enough coordinates with others, with their prefix ``groups``.

        Posting lists with the same first set overlap heavily, so they are merged into one group.
        Groups of long lists have negative ids.
        """
        postings = shingle_sets.select(
            "node", F.posexplode("signature").alias("coordinate", "value")
        )
        list_stats = postings.groupBy("value").agg(
            F.count("*").alias("n"), F.min("node").alias("head")
        )
        group_id = F.when(F.col("n") <= _SHORT_LIST, F.col("head")).otherwise(
            -1 - F.col("head")
        )
        # Truncating hashes to 16 bits can only add collisions, and cuts their shuffle size by 75%.
        short_hash = F.shiftright("value", 48).cast("short")
        posting = F.struct(
            "n", "coordinate", group_id.alias("group"), short_hash.alias("short")
        )
        # Singleton posting lists are the shortest, but cannot produce candidate pairs.
        prefix = F.slice("shared.group", 1, F.size("shared") - self.min_matches + 1)
        signature_sql = f"""transform(sequence(0, {self.coordinates - 1}), at -> coalesce(
            get(shared, int(array_position(shared.coordinate, at)) - 1).short,
            smallint(shiftright(xxhash64(node, at), 48))
        ))"""
        return stored(
            postings.join(stored(list_stats.where("n > 1"), "lists"), "value")
            .groupBy("node")
            .agg(
                F.sort_array(F.collect_list(posting)).alias("shared"),
                F.sum("n").alias("total"),
            )
            .where(F.size("shared") >= self.min_matches)
            .select(
                "node",
                F.col("total").alias("centrality"),
                F.expr(signature_sql).alias("signature"),
                F.array_distinct(prefix).alias("groups"),
            ),
            "prefixes",
        )

    def _families(self, prefixes: DataFrame) -> DataFrame:
        """Return the sets that may reach ``min_matches``, with their candidate ``groups``."""
        members = prefixes.withColumns(
            {"member": F.struct("node", "signature"), "group": F.explode("groups")}
        )
        link_fn = partial(
            minhash.spanning_forests, min_matches=self.min_matches, similarity=None
        )
        candidates = link_tiles(
            members.where("group >= 0"), F.array(F.lit(0)), link_fn
        ).select(
            F.explode(F.array("node", "root")).alias("node"),
            F.col("root").alias("family"),
        )
        # Merge a hot cluster's long posting lists into their members' most common first group.
        hot_members = members.where("group < 0")
        modal_group = F.mode(
            F.array_max(F.filter("groups", lambda group: group < 0)), deterministic=True
        )
        group_mapping = stored(
            hot_members.groupBy("group").agg(modal_group.alias("family"))
        )
        return (
            candidates.union(
                hot_members.join(group_mapping, "group").select("node", "family")
            )
            .groupBy("node")
            .agg(F.collect_set("family").alias("groups"))
            .join(prefixes.drop("groups"), "node")
        )

    def _confirmed(self, candidates: DataFrame, docs: DataFrame) -> DataFrame:
        """Return the ``component`` of each ``node`` with a match verified by exact Jaccard."""
        pack_fn = partial(minhash.packed_sets, width=self.shingle_words)
        full_sets = stored(
            lookup_texts(candidates, docs)
            .withColumn("shingles", apply_block_udf(pack_fn, "binary", F.col("text")))
            .select(
                "groups",
                "centrality",
                (F.col("n_shingles") + _SET_WEIGHT).alias("weight"),
                F.struct("node", "signature", "shingles").alias("member"),
            ),
            "families",
        )
        members = full_sets.withColumn("group", F.explode("groups")).drop("groups")
        threshold = Fraction(self.similarity).limit_denominator(10**6)
        link_fn = partial(
            minhash.spanning_forests, min_matches=self.min_matches, similarity=threshold
        )
        edges = find_spanning_edges(members, link_fn, self.tile_sets * _SET_WEIGHT)
        return connected_components(edges, keep=stored)
