"""Join strategies for a large fact side and a small dimension-like side.

The small side (daily weather per station-day, the airport lookup) grows with
the number of stations and days, not with the number of flights, but it is
not bounded by a constant either.  So it is computed once and cached, its
rows are counted, and it is broadcast only when the estimated size is under
a limit.  Beyond the limit
the join falls back to a shuffle join in which hot keys are salted: a key
holding at least a partition's fair share of the large side (a hub airport
on one day may carry a third of all flights) is spread over several tasks,
and only that key's lookup row is replicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

# Default cap on the estimated in-memory size of a broadcast side.
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Default number of salt buckets for the shuffle fallback.
DEFAULT_SALT_BUCKETS = 16

_CONF_MAX_BYTES = "spark.aerowx.maxBroadcastBytes"
_CONF_SALT = "spark.aerowx.saltBuckets"


def _type_width(dt: T.DataType) -> int:
    if isinstance(dt, (T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType)):
        return 8
    if isinstance(dt, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(dt, (T.BooleanType, T.ByteType, T.ShortType)):
        return 2
    if isinstance(dt, T.StructType):
        return sum(_type_width(f.dataType) for f in dt.fields)
    return 32  # strings, binaries and nested values: a conservative average


def estimated_row_bytes(df: DataFrame) -> int:
    """A per-row size estimate from the schema (UnsafeRow header included)."""
    return 16 + sum(_type_width(f.dataType) for f in df.schema.fields)


def max_broadcast_bytes(spark) -> int:
    return int(spark.conf.get(_CONF_MAX_BYTES, str(DEFAULT_MAX_BROADCAST_BYTES)))


def salt_buckets(spark) -> int:
    return int(spark.conf.get(_CONF_SALT, str(DEFAULT_SALT_BUCKETS)))


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint folder and read it back.

    Used for intermediate results that are reused or iterated on; the
    checkpoint survives executor loss and cuts the lineage.  The data is
    cached while the checkpoint is written, so it is computed once.
    """
    from aerowx.session import workspace

    workspace(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved


def computed_once(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and keep it (memory, spilling to disk) for the
    several passes that follow; a lost block is recomputed from lineage.
    Callers release it with ``unpersist()`` once those passes are done."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def checked_small_side(small: DataFrame, max_bytes: int | None = None) -> tuple[DataFrame, bool]:
    """Store ``small`` in the checkpoint folder, count its rows and decide
    whether it may be broadcast.

    Returns the stored frame and True when rows × estimated row width is
    within ``max_bytes``.  Nothing stays cached, so files that were replaced
    are read anew by the next call.  Runs Spark jobs while the plan is built.
    """
    spark = small.sparkSession
    limit = max_broadcast_bytes(spark) if max_bytes is None else max_bytes
    small = materialize(small)
    rows = small.count()
    return small, rows * estimated_row_bytes(small) <= limit


def _equi(big: DataFrame, small: DataFrame, left_on: list[str], right_on: list[str]) -> Column:
    cond = None
    for lk, rk in zip(left_on, right_on):
        c = big[lk] == small[rk]
        cond = c if cond is None else cond & c
    return cond


def hot_keys(big: DataFrame, left_on: list[str], share: float | None = None) -> list:
    """Key values of ``big`` that each hold at least ``share`` of its rows
    (default: one shuffle partition's fair share).  Counted with a partial
    aggregate; at most 1/share keys can qualify, so the list is bounded."""
    spark = big.sparkSession
    if share is None:
        share = 1.0 / max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    counts = computed_once(big.groupBy(*left_on).agg(F.count(F.lit(1)).alias("_n")))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    hot = (counts.filter(F.col("_n") >= F.lit(total * share))
           .orderBy(F.desc("_n")).limit(int(1 / share) + 1).collect())
    counts.unpersist()
    return [tuple(r[c] for c in left_on) for r in hot]


def salted_join(big: DataFrame, small: DataFrame, left_on: list[str], right_on: list[str],
                how: str, buckets: int, share: float | None = None) -> DataFrame:
    """Shuffle join that splits hot keys over ``buckets`` salts.

    Rows of a hot key take a salt from a hash of all their columns, so the
    assignment is deterministic (a recomputed task after an executor loss
    gets the same salts) and identical rows stay together; the small side's
    row for a hot key is replicated once per salt.  Other keys keep salt 0
    and are not replicated.
    """
    spark = big.sparkSession
    hot = hot_keys(big, left_on, share)
    key_types = [big.schema[c].dataType for c in left_on]
    hot_schema = T.StructType([T.StructField(f"_hk{i}", t) for i, t in enumerate(key_types)]
                              + [T.StructField("_hot", T.BooleanType())])
    hot_df = F.broadcast(spark.createDataFrame([(*k, True) for k in hot], hot_schema))

    def mark(df, cols):
        cond = None
        for i, c in enumerate(cols):
            e = df[c] == hot_df[f"_hk{i}"]
            cond = e if cond is None else cond & e
        marked = df.join(hot_df, cond, "left")
        return marked.drop(*[f"_hk{i}" for i in range(len(cols))])

    is_hot = F.coalesce(F.col("_hot"), F.lit(False))
    salted_big = mark(big, left_on).withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(buckets)))
        .otherwise(F.lit(0)).cast("int")).drop("_hot")
    salted_small = mark(small, right_on).withColumn(
        "_salt_r", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1)))
                             .otherwise(F.array(F.lit(0))))).drop("_hot")
    condition = _equi(salted_big, salted_small, left_on, right_on)
    joined = salted_big.join(salted_small,
                             condition & (salted_big["_salt"] == salted_small["_salt_r"]), how)
    return joined.drop("_salt", "_salt_r")


def lookup_join(big: DataFrame, small: DataFrame, left_on: list[str], right_on: list[str],
                how: str = "left", max_bytes: int | None = None,
                buckets: int | None = None, hot_share: float | None = None) -> DataFrame:
    """Equi-join a large side to a small lookup (key columns named apart):
    broadcast when its size is proven small, else a shuffle join in which
    hot keys are salted."""
    small, fits = checked_small_side(small, max_bytes)
    if fits:
        small = F.broadcast(small)
        return big.join(small, _equi(big, small, left_on, right_on), how)
    n = salt_buckets(big.sparkSession) if buckets is None else buckets
    return salted_join(big, small, left_on, right_on, how, n, hot_share)
