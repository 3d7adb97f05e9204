"""Short codes for vectors: each part of a vector becomes the number of a codebook entry.

Codebooks are learned by k-means on whole numbers, so that results don't depend
on the order of additions. The nearest entry is found by Orchard's search: every
entry keeps the others sorted by their distance from it. The search follows the
list of the best entry so far, jumps to the list of any better one, skips
entries seen before and stops at one more than twice as far from the best entry
as that is from the vector: no later one can be nearer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.vectors import is_finite, matrix, sum_positions
from revlens.operators.joins import FEW_ROWS, skew_join
from revlens.sources import storage

PARTS = 8
ENTRIES = 16
ROUNDS = 6
STEPS = 4096  # whole steps that a component of 1.0 has


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every point, ties to the lower number, and its squared distance."""
    between = squared_distances(entries[:, None], entries[None])
    order = np.argsort(between, axis=1, kind="stable")
    # A last column that is always too far ends every list.
    far = np.full((len(entries), 1), np.iinfo(np.int64).max)
    gaps = np.hstack([np.take_along_axis(between, order, axis=1), far])

    best = np.zeros(len(points), dtype=np.int64)
    distance = squared_distances(points, entries[0])
    place = np.zeros(len(points), dtype=np.int64)
    seen = np.zeros((len(points), len(entries)), dtype=bool)
    seen[:, 0] = True
    searching = np.arange(len(points))
    while True:
        # Entries exactly twice as far may tie, so only those beyond end the search.
        searching = searching[gaps[best[searching], place[searching]] <= 4 * distance[searching]]
        if not len(searching):
            return best, distance
        candidate = order[best[searching], place[searching]]
        place[searching] += 1
        new = ~seen[searching, candidate]
        rows, candidate = searching[new], candidate[new]
        seen[rows, candidate] = True
        found = squared_distances(points[rows], entries[candidate])
        better = (found < distance[rows]) | ((found == distance[rows]) & (candidate < best[rows]))
        rows = rows[better]
        best[rows], distance[rows], place[rows] = candidate[better], found[better], 0


def _whole_parts(vectors: pa.Array, parts: int, size: int) -> np.ndarray:
    """Vectors in whole steps: an array of (part, vector, component)."""
    steps = np.floor(STEPS * matrix(vectors, size))
    if steps.size and np.abs(steps).max() >= 2**29 / max(1, size) ** 0.5:
        raise ValueError("components are too large for exact distances")
    return steps.astype(np.int64).reshape(len(steps), parts, -1).transpose(1, 0, 2)


def _usable(embeddings: DataFrame, key: str, vector: str, label: str | None) -> DataFrame:
    rows = embeddings.select(
        F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"), (F.col(label) if label else F.lit(None)).alias("label")
    )
    return rows.where(is_finite(F.col("vector")))


def fit(
    embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray:
    """Codebooks learned from all vectors: an array of (part, entry, component) in whole steps.

    They start as the vectors with the smallest keys; every round assigns all
    vectors and moves each entry to the mean of its own, rounded down. An entry
    without any stays. Vectors that are NULL or hold NULL or non-finite
    components, and those of another length than the first, don't count. With
    fewer vectors than ``entries`` there are fewer entries; without any, none.
    """
    rows = _usable(embeddings, key, vector, None)
    first = rows.where("id is not null").orderBy("id", "vector").limit(entries).select("vector").collect()
    if not first:
        return np.zeros((parts, 0, 0), dtype=np.int64)
    size = len(first[0].vector)
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    start = pa.array([r.vector for r in first if len(r.vector) == size], pa.list_(pa.float64()))
    books = _whole_parts(start, parts, size)
    rows = rows.where(F.size("vector") == size).select("vector")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums and, in the last place, the number of the vectors of each entry."""
        totals = np.zeros((parts, books.shape[1], size // parts + 1), dtype=np.int64)
        for batch in batches:
            for part, points in enumerate(_whole_parts(batch.column("vector"), parts, size)):
                codes, _ = nearest(points, books[part])
                np.add.at(totals[part], codes, np.hstack([points, np.ones((len(points), 1), dtype=np.int64)]))
        used = [(part, entry) for part, entry in np.argwhere(totals[:, :, -1] > 0).tolist()]
        yield pa.RecordBatch.from_pydict(
            {
                "part": pa.array([part for part, _ in used], pa.int32()),
                "entry": pa.array([entry for _, entry in used], pa.int32()),
                "values": pa.array([totals[at].tolist() for at in used], pa.list_(pa.int64())),
            }
        )

    for _ in range(rounds):
        moved = books.copy()
        for at, total in sum_positions(rows.mapInArrow(assign, "part int, entry int, values array<bigint>"), "part", "entry").items():
            moved[at] = total[:-1] // total[-1]
        books = moved
    return books


def encode(embeddings: DataFrame, books: np.ndarray, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Codes of all vectors: ``key, label, code, error``.

    ``code`` has a byte per part, ``error`` is the squared distance in whole
    steps from what the code stands for. Rows whose vector is NULL or holds NULL
    or non-finite components are dropped. Vectors of another length than the
    codebooks' get a NULL code and error. Other columns are left out.
    """
    parts, entries, width = books.shape
    if entries > 256:
        raise ValueError("a part's code must fit in a byte")
    rows = _usable(embeddings, key, vector, label)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            fits = np.diff(vectors.offsets.to_numpy()) == parts * width if entries else np.zeros(len(vectors), dtype=bool)
            found = [nearest(p, books[i]) for i, p in enumerate(_whole_parts(vectors.filter(pa.array(fits)), parts, parts * width))] if fits.any() else []
            codes = iter(np.column_stack([c for c, _ in found]).astype(np.uint8) if found else [])
            errors = iter(sum(d for _, d in found).tolist() if found else [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("label"),
                    pa.array([next(codes).tobytes() if f else None for f in fits], pa.binary()),
                    pa.array([next(errors) if f else None for f in fits], pa.int64()),
                ],
                ["id", "label", "code", "error"],
            )

    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    coded = rows.mapInArrow(write, f"id {types['id']}, label {types['label']}, code binary, error bigint")
    return coded.toDF(key, label, "code", "error")


def decode(coded: DataFrame, books: np.ndarray, code: str = "code", vector: str = "vector") -> DataFrame:
    """``coded`` with the vector that each code stands for; NULL for a NULL code."""
    decoded = []
    for part, book in enumerate(books.tolist()):
        entries = F.array(*[F.array(*[F.lit(v / STEPS) for v in entry]) for entry in book])
        decoded.append(entries[F.conv(F.hex(F.substring(code, part + 1, 1)), 16, 10).cast("int")])
    return coded.withColumn(vector, F.when(F.col(code).isNotNull(), F.concat(*decoded)))


def with_label_errors(coded: DataFrame, label: str = "label") -> DataFrame:
    """``coded`` with ``label_error``, the errors of all rows of the same label added up; NULL is a label, too."""
    storage.ensure_checkpoint_dir(coded.sparkSession)
    saved = coded.withColumn("__label", F.struct(label)).checkpoint()
    totals = saved.groupBy("__label").agg(F.sum("error").alias("label_error")).checkpoint()
    few = totals.count() <= FEW_ROWS
    joined = saved.join(F.broadcast(totals), "__label") if few else skew_join(saved, totals, "__label")
    return joined.drop("__label")
