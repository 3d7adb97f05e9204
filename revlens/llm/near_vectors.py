"""Near-duplicate embeddings: groups linked by a high cosine within a label.

Vectors are turned by a fixed random rotation; the signs of the result are a
binary code. Two vectors at the threshold agree in most signs, so they meet in
one of several tables of short sign keys, however many bits those keys need to
keep the buckets small. In a bucket, the code of one vector and a stored
correction factor give an unbiased estimate of its inner product with another,
with a confidence bound; only pairs that the bound leaves open are computed
exactly, in double precision.

Equal vectors are compared once, for all of them. Buckets with many vectors are cut into blocks, and every two blocks meet in a
task of their own. Tasks return counts and one link per vector, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.graph import connected_components
from revlens.operators.joins import skew_join
from revlens.sources import storage

LEAST_COSINE = 0.98
BUCKET = 500  # vectors that a bucket should hold
BLOCK = 1000  # vectors of a block of a large bucket
MISSED = 1e-4  # share of the pairs at the threshold that may meet in no table
CONFIDENCE = 4.0  # standard errors; a pair is dropped only if its estimate is that far below the threshold


def rotation(size: int, table: int) -> np.ndarray:
    """The fixed random orthogonal matrix of a table."""
    return np.linalg.qr(np.random.default_rng([size, table]).normal(size=(size, size)))[0]


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def table_count(bits: int, cosine: float) -> int:
    """Tables needed so that all but ``MISSED`` of the pairs at ``cosine`` share a key of ``bits`` signs."""
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return 1 if bits == 0 else math.ceil(math.log(MISSED) / math.log(1 - together))


def keys_of(units: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """A key per vector and table."""
    bits = min(bits, units.shape[1])
    weights = 1 << np.arange(bits, dtype=np.int64)
    return np.column_stack([((units @ rotation(units.shape[1], t)[:, :bits]) > 0) @ weights for t in range(tables)])


def codes_of(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The signs of every turned vector, eight to a byte, and the inner product of the vector and its code."""
    turned = units @ rotation(units.shape[1], 0)
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / math.sqrt(units.shape[1])


def linked_pairs(units: np.ndarray, codes: np.ndarray, factors: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit vectors reach ``cosine`` with which: estimated by codes, then computed where open."""
    size = units.shape[1]
    code = (2.0 * np.unpackbits(codes, axis=1, count=size) - 1) / math.sqrt(size)
    correction = factors[:, None]
    estimate = code @ (units @ rotation(size, 0)).T / correction
    # The part of a vector outside the plane of the other and its code errs by this much at the cosine looked for.
    error = np.sqrt(np.maximum(1 - correction**2, 0) * (1 - cosine**2) / max(1, size - 1)) / correction
    exact = np.zeros(estimate.shape, dtype=bool)
    a, b = np.nonzero(estimate >= cosine - CONFIDENCE * error - 1e-9)
    for start in range(0, len(a), 100_000):
        i, j = a[start : start + 100_000], b[start : start + 100_000]
        exact[i, j] = (units[i] * units[j]).sum(axis=1) >= cosine
    return exact


def smallest_reachable(links: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches by ``links`` (symmetric)."""
    order = np.argsort(ids, kind="stable")
    label = np.empty(len(ids), dtype=np.int64)
    label[order] = np.arange(len(ids))
    while True:
        near = np.where(links, label[None, :], len(ids)).min(axis=1)
        new = np.minimum(label, near)
        new = np.minimum(new, new[order[new]])
        if (new == label).all():
            return ids[order[label]]
        label = new


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors that can be compared: no NULL, NaN or infinite component, and not zero."""
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda v: v != 0)
    )


def _compare(rows: pa.Table, bits: int, tables: int, cosine: float) -> pa.Table:
    """Links found in one bucket, or between two blocks of it, counted in the first table where a pair meets."""
    ids, block = rows.column("id").to_numpy(), rows.column("block").to_numpy()
    table, first, second = (rows.column(c)[0].as_py() for c in ("table", "first", "second"))
    units = unit_rows(np.array(rows.column("vector").to_pylist(), dtype=float))
    codes = np.frombuffer(b"".join(rows.column("code").to_pylist()), np.uint8).reshape(len(ids), -1)
    links = linked_pairs(units, codes, rows.column("factor").to_numpy(), cosine)
    links |= links.T  # an estimate may leave a pair open from one side only
    np.fill_diagonal(links, False)
    if first != second:
        links &= block[:, None] != block[None, :]
    keys = keys_of(units, bits, tables)
    counted = links.copy()
    for earlier in range(table):
        counted &= keys[:, [earlier]] != keys[None, :, earlier]
    found = links.any(axis=1)
    roots = smallest_reachable(links, ids)
    return pa.table({"id": ids[found], "links": (counted @ rows.column("copies").to_numpy())[found], "root": roots[found]})


def group(
    embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = LEAST_COSINE
) -> DataFrame:
    """Links and component of every vector: ``key, n_links, component_id, kept``.

    Vectors of the same label are linked by a cosine of at least ``cosine``, in
    double precision. A component is what links reach, named by its smallest
    key, whose vector is ``kept``. Vectors that are NULL, zero or hold NULL or
    non-finite components, and those without a label, are linked with nothing;
    so are vectors of different lengths. Keys are whole numbers and distinct;
    rows without one are kept. An empty table gives no rows. Other columns are left out.
    """
    storage.ensure_checkpoint_dir(embeddings.sparkSession)
    rows = embeddings.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    usable = _usable(rows).select("id", "vector", F.struct("label", F.size("vector").alias("size")).alias("label"))
    classes = usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(1, largest) / BUCKET)))
    tables = table_count(bits, cosine)

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").to_pylist()
            found: list = [None] * len(vectors)
            for size in set(map(len, vectors)):
                at = [i for i, v in enumerate(vectors) if len(v) == size]
                units = unit_rows(np.array([vectors[i] for i in at], dtype=float))
                codes, factors = codes_of(units)
                for i, *one in zip(at, keys_of(units, bits, tables).tolist(), codes, factors.tolist()):
                    found[i] = one
            added = [[f[0] for f in found], [f[1].tobytes() for f in found], [f[2] for f in found]]
            types = [pa.list_(pa.int64()), pa.binary(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *map(pa.array, added, types)], [*batch.schema.names, "keys", "code", "factor"]
            )

    kind = usable.schema["label"].dataType.simpleString()
    keyed = classes.mapInArrow(
        add_keys, f"label {kind}, vector array<double>, id long, copies long, keys array<bigint>, code binary, factor double"
    )
    bucket = ["label", "table", "bucket"]
    carried = ["id", "vector", "copies", "code", "factor"]
    placed = keyed.select(*carried, "label", F.posexplode("keys").alias("table", "bucket"))
    sizes = placed.groupBy(*bucket).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    blocks = placed.join(sizes, bucket).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    meetings = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *carried, *bucket, "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")
    )
    found = meetings.groupBy(*bucket, "first", "second").applyInArrow(
        lambda part: _compare(part, bits, tables, cosine), "id long, links long, root long"
    ).checkpoint()
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("id").alias("src"), F.col("root").alias("dst"))).withColumnRenamed("node", "id")
    of_class = classes.join(counts, "id", "left").join(parts, "id", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component")
    )
    found = skew_join(usable, of_class, ["label", "vector"]).select("id", "links", "component")
    component = F.coalesce("component", "id")
    return rows.select("id").join(found, "id", "left").select(
        F.col("id").alias(key),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
