"""Equi-joins that stay balanced when a few keys carry most of the rows.

A plain shuffle join sends every row of a key to one task, so a product with a
third of all reviews would leave one task with a third of the data. The
functions here find the hot keys of the large side, split each hot key's rows
over enough buckets to keep every bucket near ``rows_per_task`` rows, and copy
the matching rows of the small side into every bucket of that key.

The hot-key table is small by construction: a key is hot only when it has at
least ``rows_per_task`` rows, so there are at most ``n / rows_per_task`` hot
keys for ``n`` rows, which is what makes broadcasting it safe. Buckets are
chosen by a hash of the row's own values (not a random number), so a retried
task puts every row into the same bucket again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with at least this many rows on the large side is split; each bucket
# then holds about this many rows.
DEFAULT_ROWS_PER_TASK = 1_000_000

_BUCKETS = "__skew_buckets"
_SALT = "__skew_salt"


def hot_keys(df: DataFrame, keys: Sequence[str], rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Keys of ``df`` with at least ``rows_per_task`` rows, and their bucket count.

    At most ``count(df) / rows_per_task`` rows, so the result may be broadcast.
    NULL keys never match an equi-join and are left out.
    """
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    counts = df.where(not_null).groupBy(*keys).count()
    return counts.where(F.col("count") >= rows_per_task).select(
        *keys, F.ceil(F.col("count") / F.lit(rows_per_task)).cast("int").alias(_BUCKETS)
    )


def salt_large(large: DataFrame, keys: Sequence[str], hot: DataFrame) -> DataFrame:
    """Large side of a salted join: rows of hot keys get a bucket number from
    a hash of their values, all other rows bucket 0 (column ``__skew_salt``)."""
    value_cols = [c for c in large.columns if c not in keys]
    row_hash = F.xxhash64(*[F.col(c) for c in (value_cols or keys)])
    return large.join(F.broadcast(hot), list(keys), "left").withColumn(
        _SALT,
        F.when(F.col(_BUCKETS).isNull(), F.lit(0)).otherwise(F.pmod(row_hash, F.col(_BUCKETS)).cast("int")),
    ).drop(_BUCKETS)


def salt_small(small: DataFrame, keys: Sequence[str], hot: DataFrame) -> DataFrame:
    """Small side of a salted join: rows of hot keys are copied into every
    bucket of their key, all other rows go to bucket 0."""
    return small.join(F.broadcast(hot), list(keys), "left").withColumn(
        _SALT,
        F.explode(
            F.when(F.col(_BUCKETS).isNull(), F.array(F.lit(0))).otherwise(
                F.sequence(F.lit(0), F.col(_BUCKETS) - 1)
            )
        ),
    ).drop(_BUCKETS)


def join_salted(large_salted: DataFrame, small_salted: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join two sides prepared by :func:`salt_large` and :func:`salt_small`."""
    return large_salted.join(small_salted, list(keys) + [_SALT], how).drop(_SALT)


def skew_join(
    large: DataFrame,
    small: DataFrame,
    on: Sequence[str] | str,
    how: str = "inner",
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``large`` with ``small`` on same-named ``on`` columns.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti`` (the large
    side is the left side). Results equal ``large.join(small, on, how)``; only
    the physical distribution differs. ``hot`` may pass a precomputed
    :func:`hot_keys` table when the same large side is joined repeatedly.

    Spark may still pick a broadcast join for the salted plan when ``small``
    is measured small; the salting then costs almost nothing.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if hot is None:
        hot = hot_keys(large, keys, rows_per_task)
    return join_salted(salt_large(large, keys, hot), salt_small(small, keys, hot), keys, how)


def partitions_for(rows: int, rows_per_partition: int = 1_000_000) -> int:
    """Number of partitions that keeps about ``rows_per_partition`` rows each."""
    return max(1, -(-rows // rows_per_partition))


# Rows of a wide table that may be sent to every task.
FEW_ROWS = 50_000


def join_few(
    large: DataFrame,
    few: DataFrame,
    key: str,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    how: str = "inner",
    max_rows: int = FEW_ROWS,
) -> DataFrame:
    """Join with a table that usually has few rows, which are counted first.

    Up to ``max_rows`` rows are broadcast, so ``large`` stays where it is;
    beyond that the join is salted. ``how`` is as in :func:`skew_join`.
    """
    cached, rows = cache_and_count(few)
    if rows <= max_rows:
        return large.join(F.broadcast(cached), key, how)
    return skew_join(large, cached, key, how, rows_per_task=rows_per_task)


# Largest row count :func:`broadcast_if_small` will broadcast.
BROADCAST_MAX_ROWS = 1_000_000


def cache_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Cache ``df`` and count it once; later uses read the cached rows."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    return cached, cached.count()


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    For tables whose size is small in practice but not bounded by
    construction (for example k winners per category). The table is cached
    and counted once (one job), so the size is checked on the real data
    before any join is planned around it; above the limit it is returned
    unmarked and Spark plans an ordinary join.
    """
    cached, rows = cache_and_count(df)
    return F.broadcast(cached) if rows <= max_rows else cached
