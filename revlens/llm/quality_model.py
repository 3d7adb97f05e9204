"""Quality scores from a regularised quadratic discriminant over text statistics.

Each text becomes a short vector of statistics, transformed so that they are
closer to normal. Each class is a normal distribution with a covariance of its
own, shrunk towards the classes' common one, so that rare classes and constant
statistics do no harm. A score compares the two densities: it needs only the
distances from both class centres, through Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.columns import text_slices

SHRINKAGE = 0.2  # weight of the common covariance
RIDGE = 0.02  # added to every variance, in units of the common one plus RIDGE

_UPPER = np.arange(ord("A"), ord("Z") + 1)
_LOWER = np.arange(ord("a"), ord("z") + 1)
_DIGITS = np.arange(ord("0"), ord("9") + 1)
_SPACES = np.array([9, 10, 11, 12, 13, 32])
_ENDS = np.frombuffer(b".,;:!?'\"()-", np.uint8)
_SYMBOLS = np.frombuffer(b"#*$%&|<>@^~=+_/\\[]{}`", np.uint8)
N_STATISTICS = 13


def statistics(text: str | None) -> np.ndarray:
    """Transformed statistics of one text; all defined for empty texts."""
    raw = (text or "").encode()
    words, lines = raw.split(), [line for line in raw.split(b"\n") if line.strip()]
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    visible = max(1, len(raw) - int(seen[_SPACES].sum()))
    n_words, n_lines = max(1, len(words)), max(1, len(lines))
    upper, lower = seen[_UPPER].sum(), seen[_LOWER].sum() + seen[128:].sum()
    triples = set(zip(words, words[1:], words[2:]))
    return np.array([
        np.log1p(len(words)),
        np.log1p(len(lines)),
        np.log(1 + visible / n_words),
        np.sqrt(upper / max(1, upper + lower)),
        np.sqrt(seen[_DIGITS].sum() / visible),
        np.sqrt(seen[_ENDS].sum() / visible),
        np.sqrt(seen[_SYMBOLS].sum() / visible),
        np.sqrt(seen[ord("!")] / visible),
        np.sqrt(1 - len(set(words)) / n_words),
        np.sqrt(1 - min(1.0, len(triples) / max(1, len(words) - 2))),
        np.sqrt(1 - len(set(lines)) / n_lines),
        np.sqrt(sum(line.rstrip()[-1:] in b".!?" for line in lines) / n_lines),
        np.log1p(max(map(len, words), default=0)),
    ])


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, statistics`` of every document; NULL texts count as empty."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = [statistics(one).tolist() for one in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(found, pa.list_(pa.float64()))], ["key", "statistics"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(work, f"key {kind}, statistics array<double>").withColumnRenamed("key", key)


@dataclass
class Discriminant:
    """Class centres, inverse Cholesky factors of their covariances and constant terms."""

    centres: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every row of statistics."""
        if not len(self.centres):
            return np.full(len(rows), 1 / (1 + np.exp(-self.constants[1] + self.constants[0])))
        density = [c - 0.5 * (((rows - m) @ f.T) ** 2).sum(axis=1) for m, f, c in zip(self.centres, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(measured: DataFrame, label: str, shrinkage: float = SHRINKAGE, ridge: float = RIDGE) -> Discriminant:
    """Fit the two classes of ``label`` (0 and 1) on all rows of ``(statistics, label)``.

    Counts, sums and products are added up by Spark; two rows of moments reach
    the driver. Rows with another label or none are passed over. With fewer
    than two rows of a class, every text gets the labels' smoothed mean.
    """
    rows = measured.where(F.col(label).isin(0, 1)).select(F.col(label).cast("int").alias("label"), "statistics")

    def moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            labels = batch.column("label").to_numpy()
            values = np.array(batch.column("statistics").to_pylist()).reshape(len(labels), -1)
            for one in np.unique(labels).tolist():
                x = np.column_stack([np.ones((labels == one).sum()), values[labels == one]])
                sums[one] = sums.get(one, 0) + x.T @ x
        for one, total in sums.items():
            flat = total.ravel()
            yield pa.RecordBatch.from_pydict({"label": pa.array([one] * len(flat), pa.int32()), "at": pa.array(range(len(flat)), pa.int32()), "value": flat})

    added = rows.mapInArrow(moments, "label int, at int, value double").groupBy("label", "at").agg(F.sum("value").alias("value"))
    size = N_STATISTICS + 1
    total = np.zeros((2, size * size))
    for r in added.collect():
        total[r.label, r.at] = r.value
    total = total.reshape(2, size, size)
    n = total[:, 0, 0]
    priors = np.log((n + 1) / (n.sum() + 2))
    if n.min() < 2:
        return Discriminant(np.empty((0, size)), np.empty(0), priors)
    centres = total[:, 0, 1:] / n[:, None]
    own = total[:, 1:, 1:] / n[:, None, None] - centres[:, :, None] * centres[:, None, :]
    common = (own * n[:, None, None]).sum(axis=0) / n.sum()
    floor = np.diag(ridge * (np.diag(common) + ridge))
    factors, constants = [], []
    for covariance, prior in zip(own, priors):
        lower = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * common + floor)
        factors.append(np.linalg.inv(lower))
        constants.append(prior - np.log(np.diag(lower)).sum())
    return Discriminant(centres, np.array(factors), np.array(constants))


def score(measured: DataFrame, model: Discriminant, key: str = "doc_id") -> DataFrame:
    """``key, score``: the probability that each text belongs to class 1."""
    rows = measured.select(F.col(key).alias("key"), "statistics")

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(batch.column("statistics").to_pylist()).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(model.probability(values))], ["key", "score"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(work, f"key {kind}, score double").withColumnRenamed("key", key)
