"""Near-duplicate documents: groups linked by a high Jaccard similarity.

A document's set is its distinct five-word shingles, as 64-bit hashes. Its
sketch is the ``SKETCH`` smallest of them, so one hash function serves for all.

1. Documents with equal sets form one class; one of each class goes on.
2. Inverted lists of the retained values show who shares them. Two documents
   above the threshold share a good part of their sketches, so documents that
   share too few values with any other are done, and of the rest only the
   rarest shared values are looked at.
3. In every list the most connected member, usually the original, is compared
   with the others: the union of two sketches estimates the similarity, and the
   full sets decide. So a group of copies costs one comparison each.
4. Lists whose members are all connected are done. The full sets of the others
   meet in one task, or in blocks if they are many. It counts what the sets of
   different groups have in common and returns only links that join two groups,
   never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.columns import text_slices
from revlens.llm.linking import components, save
from revlens.operators.joins import skew_join
from revlens.sources import storage

SHINGLE_WORDS = 5
PERCENT = 75  # least size of the intersection, in percent of the union
SKETCH = 48
BLOCK = 1_000_000  # shingles of a block of a list
TEXTS_PER_TASK = 500  # pairs of one document that a task compares, each with its texts
# At the threshold the estimate and the share of common sketch values stay above this in all but one of a million pairs.
LEAST_SHARED = 0.42


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; words are split at ASCII white space, A-Z lower-cased."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    width = min(SHINGLE_WORDS, len(words))
    mixed = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashed[i : len(words) - width + 1 + i]
        mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def _sketched(docs: DataFrame) -> DataFrame:
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sets = [shingles(one) for one in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                part.column("doc"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.md5(s.tobytes()).digest() for s in sets], pa.binary()),
                pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
            ], ["doc", "n_shingles", "digest", "sketch"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(work, f"doc {kind}, n_shingles long, digest binary, sketch array<bigint>")


def _least_shared() -> Column:
    return F.ceil(LEAST_SHARED * F.size("sketch"))


def _lists(classes: DataFrame) -> DataFrame:
    """``value, doc, weight, n_shingles``: the rarest shared sketch values of documents that share enough of them."""
    postings = classes.select("doc", F.explode("sketch").alias("value"))
    shared = postings.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    found = postings.join(shared, "value").groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("n", "value"))).alias("values"), F.sum("n").alias("weight")
    )  # at most SKETCH values each
    unshared = F.size("sketch") - F.size("values")
    looked_at = F.size("sketch") - _least_shared() + 1 - unshared
    return (
        found.join(classes, "doc")
        .where(F.size("values") >= _least_shared())
        .select("doc", "weight", "n_shingles", F.explode(F.slice("values", F.lit(1), looked_at.cast("int"))).alias("v"))
        .select(F.col("v.value").alias("value"), "doc", "weight", "n_shingles")
    )


def _similar_sketches(a: Column, b: Column) -> Column:
    """The estimate from the smallest values of the union: which share of them lies in both."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(F.array_intersect(a, b), union)) >= LEAST_SHARED * F.size(union)


def _with_sides(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """``pairs`` with the column of both documents, named for the side.

    All pairs of a large group share one document, so its pairs are dealt to several tasks."""
    for side in ("a", "b"):
        own = table.select(F.col("doc").alias(side), F.col(column).alias(f"{column}_{side}"))
        pairs = skew_join(pairs, own, side, rows_per_task=TEXTS_PER_TASK)
    return pairs


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``a, b`` whose full sets reach the threshold."""

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text_a"):
            known: dict[str, np.ndarray] = {}
            keep = []
            for one, other in zip(part.column("text_a").to_pylist(), part.column("text_b").to_pylist()):
                x, y = (known[t] if t in known else known.setdefault(t, shingles(t)) for t in (one, other))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= PERCENT * (len(x) + len(y) - both))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = _with_sides(pairs, texts, "text").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(confirm, pairs.schema)


def _with_original(lists: DataFrame) -> DataFrame:
    """``a, b``: every member of a list with the list's most connected one, if their sizes allow a link."""
    originals = lists.groupBy("value").agg(F.min(F.struct((-F.col("weight")).alias("order"), "doc", "n_shingles")).alias("first"))
    near_size = 100 * F.least("n_shingles", "first.n_shingles") >= PERCENT * F.greatest("n_shingles", "first.n_shingles")
    return skew_join(lists, originals, "value").where(near_size & (F.col("doc") != F.col("first.doc"))).select(
        F.least("doc", "first.doc").alias("a"), F.greatest("doc", "first.doc").alias("b")
    ).distinct()


def joining_links(sets: list[np.ndarray], groups: np.ndarray, blocks: np.ndarray) -> list[tuple[int, int]]:
    """Links between sets of different groups that connect all that can be connected, by position.

    With two blocks, only sets of different blocks are compared.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, value = np.unique(np.concatenate(sets), return_inverse=True)
    holders = owner[np.argsort(value, kind="stable")]
    ends = np.cumsum(np.bincount(value))
    starts, own = ends - np.bincount(value), np.split(value, np.cumsum(sizes)[:-1])
    group = np.unique(groups, return_inverse=True)[1]
    largest = np.bincount(group).argmax()
    across = len(np.unique(blocks)) > 1
    links = []
    for one in np.flatnonzero(group != largest):  # of two groups, one at least isn't the largest
        common = np.zeros(len(sets), np.int64)
        lengths = ends[own[one]] - starts[own[one]]
        for part in np.array_split(np.arange(len(lengths)), 1 + int(lengths.sum()) // 4_000_000):
            n = lengths[part]
            at = np.arange(n.sum()) + np.repeat(starts[own[one][part]] - np.cumsum(n) + n, n)
            common += np.bincount(holders[at], minlength=len(sets))
        linked = 100 * common >= PERCENT * (sizes[one] + sizes - common)
        if across:
            linked &= blocks != blocks[one]
        for other in np.flatnonzero(linked & (group != group[one])):
            if group[other] != group[one]:
                links.append((int(one), int(other)))
                group[group == group[other]] = group[one]
    return links


def _link_rest(lists: DataFrame, labels: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """``a, b``: links between members of a list that ``labels`` doesn't connect."""

    def sets_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sets = [shingles(one).tobytes() for one in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(sets, pa.binary())], ["doc", "shingles"])

    def compare(rows: pa.Table) -> pa.Table:
        sets = [np.frombuffer(one, np.uint64) for one in rows.column("shingles").to_pylist()]
        groups = np.array(rows.column("component").to_pylist())
        links = joining_links(sets, groups, rows.column("block").to_numpy())
        docs = rows.column("doc").combine_chunks()
        return pa.table({side: docs.take(pa.array([link[i] for link in links], pa.int64())) for i, side in enumerate("ab")})

    kind = lists.schema["doc"].dataType.simpleString()
    placed = lists.join(labels, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    unconnected = placed.groupBy("value").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks")
    ).where("least != most").select("value", "blocks")
    rest = save(placed.join(unconnected, "value").select("value", "doc", "component", "blocks"), size)
    sets = texts.join(rest.select("doc").distinct(), "doc", "left_semi").mapInArrow(sets_of, f"doc {kind}, shingles binary")
    meetings = rest.withColumn("block", F.pmod(F.xxhash64("doc"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).select("value", "doc", "component", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    return meetings.join(sets, "doc").groupBy("value", "first", "second").applyInArrow(compare, f"a {kind}, b {kind}")


def _link_classes(classes: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc, component`` of the classes that are linked with another."""
    lists = _lists(classes).checkpoint()
    size = lists.count()
    suspects = lists.select("doc").distinct()
    texts = save(docs.join(suspects, "doc", "left_semi").dropDuplicates(["doc"]), size)
    sketches = classes.join(suspects, "doc", "left_semi").select("doc", "sketch")
    similar = _similar_sketches(F.col("sketch_a"), F.col("sketch_b"))
    likely = _with_sides(_with_original(lists), sketches, "sketch").where(similar).select("a", "b")
    links = save(_linked(save(likely, size), texts), size)
    labels = components(links, size).withColumnRenamed("node", "doc")
    more = save(_link_rest(lists, labels, texts, size), size)
    return components(links.union(more), size).withColumnRenamed("node", "doc")


def group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Component of every document: ``key, n_shingles, component_id, kept``.

    Documents are linked if their intersection has at least 75 percent of the
    size of their union; a component is what links reach, named by its smallest
    key, whose document is ``kept``. Texts under five words have one shingle.
    NULL texts and texts without words have none and are linked with nothing.
    Rows with a NULL key are a component each, and kept. Repeated keys share a
    component. An empty table gives no rows. Other columns are left out.
    """
    storage.ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    sketched = _sketched(rows).checkpoint()
    classes = (
        sketched.where("n_shingles > 0 and doc is not null").groupBy("digest")
        .agg(F.min(F.struct("doc", "sketch", "n_shingles")).alias("first")).select("digest", "first.*").checkpoint()
    )
    labels = _link_classes(classes.select("doc", "sketch", "n_shingles"), rows)
    of_class = classes.join(labels, "doc", "left").select(
        "digest", F.coalesce("component", "doc").alias("component")
    )
    return (
        skew_join(sketched.drop("sketch"), of_class, "digest", "left")
        .withColumn("component", F.when(F.col("n_shingles") > 0, F.col("component")))
        .select(
            F.col("doc").alias(key),
            "n_shingles",
            F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc")).alias("component_id"),
            F.coalesce(F.col("doc") == F.coalesce("component", "doc"), F.lit(True)).alias("kept"),
        )
    )


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those that are near copies of one with a smaller key; all columns stay."""
    copies = group(docs, key, text).where("not kept").select(key).distinct()
    return docs.join(copies, key, "left_anti")
