"""Incremental secret scanning of all document versions, once per distinct text and rule."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressbox.errors import RequestError
from pressbox.llm.frames import nest_columns, let, unnest_columns, sanitized_text
from pressbox.operators.joins import prefiltered_join
from pressbox.sources.folders import Folder
from pressbox.workspace import stored

_LEDGER_SCHEMA = "blob binary, rule string, spans array<struct<start long, end long>>"
_FINDINGS_TYPE = "array<struct<kind string, start long, end long>>"


@dataclass(frozen=True)
class SecretRule:
    """Detects one kind of secret using the leftmost, non-overlapping matches of a Java regex.

    ``group`` is the capture group holding the secret and must end where the match ends. Secrets
    shorter than ``min_length`` are dropped. The pattern must not match the empty string.
    A finding spans only the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A fingerprint of the rule's fields, so that editing a rule triggers a rescan."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]}"


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The documented formats of PEM private keys, JWTs, passwords in URLs and service tokens.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+"
        r"-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule(
        "url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1, min_length=3
    ),
    SecretRule("bearer", r"Bearer +([\w.~+/-]{20,}=*)", group=1),
    SecretRule(
        "service_token",
        r"(?=[gxsA])\b(?:gh[opsru]_|xox[abprs]-|sk_live_|AIza)[\w-]{20,}",
    ),
)


class SecretLedger:
    """A Parquet directory of scan results, keyed by *blob* and rule version.

    A blob is a text identified by its SHA-256, so paths and revisions with the same content share
    one scan. The ledger stores only offsets, never secrets. Rows are independent: after an
    interrupted run, the next one scans what is missing, and duplicate rows are harmless.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise RequestError(
                "A scan needs at least one rule, and each of a kind of its own."
            )
        self.spark = spark
        self.folder = Folder(spark, path)
        self.rules = tuple(rules)
        self._versions = [rule.version for rule in rules]

    def scan(self, docs: DataFrame) -> DataFrame:
        """Scan incrementally and add ``findings`` (kind, start, end) to every row.

        ``docs`` has a ``text`` column and any metadata columns, such as path and revision.
        Offsets are in code points, with an exclusive end. Findings are sorted by start, then by
        rule order; findings of different kinds may overlap. Null or empty texts have no findings,
        and duplicate rows each get the findings for their blob.
        """
        self._spans(self.unseen(docs)).write.mode("append").parquet(self.folder.path)
        findings = stored(self._findings(), "findings").hint("merge")
        joined_df = nest_columns(docs, _blob_hash()).join(findings, "blob", "left")
        return unnest_columns(
            joined_df, F.coalesce("findings", F.array()).alias("findings")
        )

    def entries(self) -> DataFrame:
        """Return all recorded scans: ``blob``, ``rule`` version and possibly empty ``spans``."""
        paths = [self.folder.path] if self.folder.names() else []
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(*paths)

    def unseen(self, docs: DataFrame) -> DataFrame:
        """Return each distinct ``blob`` left to scan, with its ``text`` and pending ``rules``."""
        texts = docs.select(_blob_hash(), sanitized_text().alias("text"))
        if not self.folder.names():
            return texts.dropDuplicates(["blob"]).withColumn(
                "rules", F.lit(self._versions)
            )
        scanned_df = self.entries().where(F.col("rule").isin(self._versions))
        pending_df = (
            texts.select("blob")
            .unionByName(scanned_df.drop("spans"), allowMissingColumns=True)
            .groupBy("blob")
            .agg(
                F.bool_or(F.col("rule").isNull()).alias("present"),
                F.array_except(F.lit(self._versions), F.collect_set("rule")).alias(
                    "rules"
                ),
            )
            .where(F.col("present") & (F.size("rules") > 0))
        )
        return prefiltered_join(
            texts, stored(pending_df.drop("present")), "blob"
        ).dropDuplicates(["blob"])

    def _spans(self, pending_df: DataFrame) -> DataFrame:
        """Build ledger rows for pending blobs. A running sum makes relative offsets absolute."""
        rule_matches = [
            F.when(
                F.array_contains("rules", rule.version),
                F.struct(
                    F.lit(rule.version).alias("rule"),
                    _find_rule_matches(rule).alias("matches"),
                ),
            )
            for rule in self.rules
        ]
        match_window = Window.partitionBy("blob", "rule").orderBy("number")
        span = F.struct((F.col("end") - F.col("match.length")).alias("start"), "end")
        return (
            pending_df.select("blob", F.inline(F.array(*rule_matches)))
            .where(F.col("rule").isNotNull())
            .select(
                "blob", "rule", F.posexplode_outer("matches").alias("number", "match")
            )
            .withColumn("end", F.sum("match.advance").over(match_window))
            .groupBy("blob", "rule")
            .agg(F.collect_list(F.when(F.col("match.counts"), span)).alias("spans"))
        )

    def _findings(self) -> DataFrame:
        rule_order = F.array_position(F.lit(self._versions), F.col("rule")).cast("int")
        kinds = F.lit([rule.kind for rule in self.rules])
        distinct_spans = F.collect_set(
            F.struct("start", rule_order.alias("order"), "end")
        )
        findings = F.transform(
            F.sort_array(distinct_spans),
            lambda span: F.struct(
                F.element_at(kinds, span["order"]), span["start"], span["end"]
            ),
        )
        return (
            self.entries()
            .where(F.col("rule").isin(self._versions))
            .select("blob", "rule", F.inline("spans"))
            .groupBy("blob")
            .agg(findings.cast(_FINDINGS_TYPE).alias("findings"))
        )


def redacted(text: Column, findings: Column, mask: str = "[REDACTED]") -> Column:
    """Replace findings in ``text`` with ``mask``, merging overlapping or adjacent spans."""
    # With starts and ends sorted separately, no finding lies between the nth end and next start.
    ends = F.array_prepend(F.sort_array(findings["end"]), F.lit(0).cast("long"))
    starts = F.array_append(
        F.sort_array(findings["start"]), F.length(text).cast("long")
    )
    gaps = F.filter(
        F.arrays_zip(ends.alias("begin"), starts.alias("stop")),
        lambda gap, i: (gap["begin"] < gap["stop"])
        | (i == 0)
        | (i == F.size(findings)),
    )

    def extract_unmasked_segments(characters: Column) -> Column:
        return F.transform(
            gaps,
            lambda gap: F.array_join(
                F.slice(characters, gap["begin"] + 1, gap["stop"] - gap["begin"]), ""
            ),
        )

    masked = F.array_join(let(F.split(text, ""), extract_unmasked_segments), mask)
    return F.when(F.size(findings) > 0, masked).otherwise(text)


def _blob_hash() -> Column:
    return F.unhex(F.sha2(sanitized_text(), 256)).alias("blob")


def _find_rule_matches(rule: SecretRule) -> Column:
    """Return each match's end offset relative to the previous match's, and its finding length."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", pattern).alias("before"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )
    lengths = F.transform(
        parts,
        lambda part: F.struct(
            (F.length(part["before"]) + F.length(part["whole"])).alias("advance"),
            F.length(part["whole" if rule.whole_match else "secret"]).alias("length"),
            (F.length(part["secret"]) >= rule.min_length).alias("counts"),
        ),
    )
    return F.when(F.rlike("text", pattern), lengths)
