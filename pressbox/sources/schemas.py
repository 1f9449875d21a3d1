"""Table schema definitions and schema validation."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from pressbox.errors import SchemaMismatchError
from pressbox.functions.text import quoted

# Maps manifest type names to Spark types.
MANIFEST_TYPES = {
    "String": StringType(),
    "Int8": ByteType(),
    "Int16": ShortType(),
    "Int32": IntegerType(),
    "Int64": LongType(),
    "Float32": FloatType(),
    "Float64": DoubleType(),
    "Boolean": BooleanType(),
    "Date": DateType(),
}
# Each type family is ordered from narrowest to widest; widening within a family is lossless.
_WIDENINGS = (("Int8", "Int16", "Int32", "Int64"), ("Float32", "Float64"))

_TEXT, _TINY, _SMALL, _INT, _DATE = (
    MANIFEST_TYPES[name] for name in ("String", "Int8", "Int16", "Int32", "Date")
)


def _schema(*runs: tuple[DataType, str]) -> StructType:
    """Build a schema from (data type, space-separated column names) pairs."""
    return StructType(
        [StructField(name, dtype) for dtype, names in runs for name in names.split()]
    )


def _expand_numbered_patterns(patterns: str, last: int, first: int = 1) -> str:
    """Expand each pattern, replacing ``#`` with the numbers ``first`` through ``last``."""
    return " ".join(
        pattern.replace("#", str(number))
        for pattern in patterns.split()
        for number in range(first, last + 1)
    )


_BATTING_COUNTERS = "b_pa b_ab b_r b_h b_d b_t b_hr b_rbi b_sh b_sf b_hbp b_w b_iw b_k b_sb b_cs b_gdp b_xi b_roe"
_PITCHING_COUNTERS = (
    "p_ipouts p_noout p_bfp p_h p_d p_t p_hr p_r p_er p_w p_iw p_k p_hbp p_wp p_bk p_sh p_sf "
    "p_sb p_cs p_pb"
)
_FIELDING_COUNTERS = "d_po d_a d_e d_dp d_tp d_pb d_wp d_sb d_cs"
_UMPIRES = "umphome ump1b ump2b ump3b umplf umprf"
_GAME_CONTEXT = (
    (_DATE, "date"),
    (_TINY, "number"),
    (_TEXT, "site vishome opp"),
    (_TINY, "win loss tie"),
    (_TEXT, "gametype box pbp"),
    (_SMALL, "season"),
)

PLAYS = _schema(
    (_TEXT, "gid event"),
    (_TINY, "inning top_bot vis_home"),
    (_TEXT, "site batteam pitteam"),
    (_TINY, "score_v score_h"),
    (_TEXT, "batter pitcher"),
    (_TINY, "lp bat_f"),
    (_TEXT, "bathand pithand"),
    (_TINY, "balls strikes"),
    (_TEXT, "count pitches"),
    (
        _TINY,
        "nump pa ab single double triple hr sh sf hbp walk k xi roe fc othout noout oth",
    ),
    (_TINY, "bip bunt ground fly line iw gdp othdp tp fle wp pb bk oa di"),
    (_TINY, "sb2 sb3 sbh cs2 cs3 csh pko1 pko2 pko3 k_safe"),
    (_TINY, _expand_numbered_patterns("e#", 9)),
    (_TINY, "outs_pre outs_post"),
    (_TEXT, _expand_numbered_patterns("br#_pre br#_post lob_id# pr#_pre pr#_post", 3)),
    (_TEXT, "run_b run1 run2 run3 prun_b prun1 prun2 prun3"),
    (_TINY, "ur_b ur1 ur2 ur3 rbi_b rbi1 rbi2 rbi3 runs rbi er tur"),
    (_TEXT, _expand_numbered_patterns("l#", 9)),
    (_TINY, _expand_numbered_patterns("lf#", 9)),
    (_TEXT, _expand_numbered_patterns("f#", 9, first=2)),
    (_TINY, _expand_numbered_patterns("po#", 9, first=0)),
    (_TINY, _expand_numbered_patterns("a#", 9)),
    (_TEXT, "fseq"),
    (_TINY, "batout1 batout2 batout3 brout_b brout1 brout2 brout3 firstf"),
    (_TEXT, "loc hittype"),
    (_TINY, "dpopp pivot"),
    (_SMALL, "pn"),
    (_TEXT, _UMPIRES),
    (_DATE, "date"),
    (_TEXT, "gametype pbp"),
    (_SMALL, "season"),
)

GAME_INFO = _schema(
    (_TEXT, "gid visteam hometeam site"),
    (_DATE, "date"),
    (_TINY, "number"),
    (_TEXT, "starttime daynight"),
    (_TINY, "innings tiebreaker"),
    (_TEXT, "usedh htbf"),
    (_SMALL, "timeofgame"),
    (_TEXT, "attendance fieldcond precip sky temp winddir"),
    (_TINY, "windspeed"),
    (_TEXT, "oscorer forfeit"),
    (_INT, "suspend"),
    (_TEXT, f"{_UMPIRES} wp lp save gametype"),
    (_TINY, "vruns hruns"),
    (_TEXT, "wteam lteam line batteries lineups box pbp"),
    (_SMALL, "season"),
)

BATTING = _schema(
    (_TEXT, "gid id team"),
    (_TINY, "b_lp b_seq"),
    (_TEXT, "stattype"),
    (_TINY, f"{_BATTING_COUNTERS} dh ph pr"),
    *_GAME_CONTEXT,
)

PITCHING = _schema(
    (_TEXT, "gid id team"),
    (_TINY, "p_seq"),
    (_TEXT, "stattype"),
    (_TINY, f"{_PITCHING_COUNTERS} wp lp save p_gs p_gf p_cg"),
    *_GAME_CONTEXT,
)

FIELDING = _schema(
    (_TEXT, "gid id team"),
    (_TINY, "d_seq d_pos"),
    (_TEXT, "stattype"),
    (_TINY, f"d_ifouts {_FIELDING_COUNTERS} d_gs"),
    *_GAME_CONTEXT,
)

INNING_COLUMNS = _expand_numbered_patterns("inn#", 28).split()

TEAM_STATS = _schema(
    (_TEXT, "gid team"),
    (_TEXT, " ".join(INNING_COLUMNS)),
    (_TINY, "lob"),
    (_TEXT, "mgr stattype"),
    (_TINY, f"{_BATTING_COUNTERS} {_PITCHING_COUNTERS} {_FIELDING_COUNTERS}"),
    (_TEXT, _expand_numbered_patterns("start_l#", 9)),
    (_TEXT, _expand_numbered_patterns("start_f#", 10)),
    *_GAME_CONTEXT,
)

ALL_PLAYERS = _schema(
    (_TEXT, "id last first bat throw team"),
    (_SMALL, "g"),
    (_TINY, "g_p g_sp g_rp"),
    (_SMALL, "g_c g_1b g_2b g_3b g_ss g_lf g_cf g_rf g_of g_dh"),
    (_TINY, "g_ph g_pr"),
    (_INT, "first_g last_g"),
    (_SMALL, "season"),
)

PEOPLE = _schema(
    (_TEXT, "player_id retro_id name_first name_last name_given"),
    (_SMALL, "birth_year"),
    (_TINY, "birth_month birth_day"),
    (_SMALL, "weight height"),
    (_TEXT, "bats throws"),
)

SEASON_BATTING = _schema(
    (_TEXT, "player_id"),
    (_SMALL, "year_id"),
    (_TINY, "stint"),
    (_TEXT, "team_id lg_id"),
    (_SMALL, "g ab r h doubles triples hr rbi sb cs bb so ibb hbp sh sf gidp"),
)

POINTER_POLLS = _schema(
    (LongType(), "poll_id"),
    (_TEXT, "source checked_at"),
    (_SMALL, "status"),
    (_TEXT, "etag body"),
)

MANIFESTS = _schema((_TEXT, "tag source"), (BooleanType(), "cached"), (_TEXT, "body"))

DATA_FILES = _schema(
    (_TEXT, "path source place"),
    (TimestampType(), "modified_at"),
    (BinaryType(), "content"),
)


def to_manifest_type(kind: DataType) -> str:
    """Return the manifest type name for a Spark type."""
    for name, dtype in MANIFEST_TYPES.items():
        if dtype == kind:
            return name
    raise SchemaMismatchError(
        f"A manifest cannot declare the type {kind.simpleString()}."
    )


def common_type(names: Collection[str]) -> DataType:
    """Return the narrowest common Spark type for manifest type names, falling back to string."""
    families = [*_WIDENINGS, *((name,) for name in MANIFEST_TYPES)]
    for family in families:
        if names and set(names) <= set(family):
            return MANIFEST_TYPES[max(names, key=family.index)]
    return StringType()


def merge_column_types(declarations: DataFrame) -> dict[str, DataType]:
    """Merge a table's column declarations across releases into an ordered name-to-type mapping.

    ``declarations`` has ``position``, ``name`` and ``type`` columns. A declaration with a null
    position can widen an existing column but cannot add one.
    """
    columns = (
        declarations.groupBy("name")
        .agg(F.min("position").alias("position"), F.collect_set("type").alias("types"))
        .where("position IS NOT NULL")
        .collect()
    )
    sorted_columns = sorted(columns, key=lambda column: (column.position, column.name))
    return {column.name: common_type(column.types) for column in sorted_columns}


def manifest_schema(columns: Mapping[str, str]) -> StructType:
    """Build a schema from a manifest's columns, skipping those with unsupported types."""
    supported = {
        name: MANIFEST_TYPES[dtype]
        for name, dtype in columns.items()
        if dtype in MANIFEST_TYPES
    }
    return StructType([StructField(*field) for field in supported.items()])


def widen_columns(rows: DataFrame, types: Mapping[str, DataType]) -> list[Column]:
    """Return expressions that cast the columns of ``rows`` to ``types``; missing ones are null."""
    existing = set(rows.columns)
    return [
        (F.col(quoted(name)) if name in existing else F.lit(None))
        .cast(dtype)
        .alias(name)
        for name, dtype in types.items()
    ]


def project_schema(schema: StructType, columns: Iterable[str]) -> StructType:
    """Return the subset of ``schema`` for ``columns``, in the order given."""
    return StructType([schema[name] for name in columns])


def require_schema(rows: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Return ``rows``, raising unless its column names and types match ``schema`` in any order."""
    expected = {f"{field.name} {field.dataType.simpleString()}" for field in schema}
    actual = {f"{name} {dtype}" for name, dtype in rows.dtypes}
    if actual != expected or len(rows.columns) != len(schema):
        raise SchemaMismatchError(
            f"{table} does not have its declared schema. "
            f"Declared only: {sorted(expected - actual)}. Found only: {sorted(actual - expected)}."
        )
    return rows
