"""Log-probabilities of texts under a hierarchical Pitman-Yor word model.

Every word is drawn in the restaurant of the word before it. The restaurants of
all words with the same ending, one of ``CLASSES`` classes, share a parent;
these parents share one without context, whose own base is uniform over the
known words and one unknown word. A customer who opens a table sits down in the
parent, too.

Seatings are sampled by blocked Gibbs sweeps: given the restaurants' sizes and
the parents' probabilities from the sweep before, the seatings of different
pairs of words are independent. Texts are read once. All pairs that end in the
same word lie in one part of the table of pairs, so a word's seats in its
classes and their parent are found within a task. Only the sizes of words'
restaurants are added up across parts, and those of the ``CLASSES`` parents on
the driver. A word's probability is the average over the last sweeps.

Pairs are kept as packed arrays, a row per part and piece: a word that fills more
than its share of a text slice is dealt to several pieces by the word before, and
a pair that does so by slice, so that no task gets all occurrences of either. A
part later holds each different pair of its words once, in about six bytes.
Words before are told apart by ending class and 32 bits of their hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.columns import text_slices
from revlens.sources import storage

CLASSES = 256
SWEEPS = 4
KEPT_SWEEPS = 3
STRENGTH = 1.0
SLICE_BYTES = 8 << 20
SLICE_TEXTS = 1 << 16  # texts are numbered in 16 bits
PART_BYTES = 8 << 20  # of text, on average
LEAST_PARTS = 16
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

CONTEXT = (1 << 40) - 1
PAIR_TYPES = {"word": np.int64, "before": np.uint32, "ending": np.uint8, "n": np.int64}
ADDED_TYPES = {"text": np.uint16, "n_known": np.int32, "score": np.float64, "base_score": np.float64}
ARRAYS = "part int, name string, number long, data binary"


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every token, its context (class and hash of the one before) and text number; each text closes with an end token, the empty word."""
    words: list[bytes] = []
    sizes = []
    for text in texts:
        own = (text or "").encode().lower().split()
        words += own
        words.append(b"")
        sizes.append(len(own) + 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer(b"\0\0" + b"".join(words), np.uint8).astype(np.int64)
    ends = np.cumsum(lengths) + 1
    ending = 1 + (letters[ends] * 31 + np.where(lengths > 1, letters[ends - 1], 0)) % (CLASSES - 1)
    hashed = pd.util.hash_array(np.array(words, dtype=object), categorize=False).view(np.int64)
    context = np.where(lengths > 0, ending, 0) << 32 | hashed & 0xFFFFFFFF
    # The last token is an end, which also stands before the first text.
    return hashed, np.roll(context, 1), np.repeat(np.arange(len(texts)), sizes)


def _unique_pairs(word: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different words, and for every row its word's number and a key that sorts by word, then context."""
    words, number = np.unique(word, return_inverse=True)
    return words, number, number << 40 | context


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of runs of ``sizes`` that begin at ``starts``, one run after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _cut(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.array([values[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def count_pairs(docs: DataFrame, parts: int) -> DataFrame:
    """The pairs of all texts by part and piece, with the texts they stand in; rows of part -1 name the texts of a slice.

    ``docs`` has ``key, text, learn``. ``n`` counts a pair in the texts to learn from, ``seen`` in all.
    """
    key_type = docs.schema["key"].dataType.simpleString()
    sliced = f"""part int, piece long, slice long, word binary, before binary, ending binary, n binary, seen binary, texts binary,
        keys array<{key_type}>, sizes array<long>"""

    def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in text_slices(batches, "text", SLICE_BYTES):
            for at in range(0, batch.num_rows, SLICE_TEXTS):
                yield from one_slice(batch.slice(at, SLICE_TEXTS), number)
                number += 1

    def one_slice(batch: pa.RecordBatch, number: int) -> Iterator[pa.RecordBatch]:
        word, context, text = tokens(batch.column("text").to_pylist())
        learn = batch.column("learn").to_numpy(zero_copy_only=False).astype(np.int64)
        words, word_number, key = _unique_pairs(word, context)
        order = np.argsort(key, kind="stable")
        key, text = key[order], text[order]
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        seen = np.diff(starts, append=len(key))
        n = np.add.reduceat(learn[text], starts)
        of_word, context = key[starts] >> 40, key[starts] & CONTEXT
        part = (words.view(np.uint64) % np.uint64(parts)).astype(np.int64)[of_word]
        pieces = 1 + np.bincount(word_number)[of_word] * parts // len(key)
        piece = ((context & 0xFFFFFFFF) + np.where(seen * parts > len(key), number, 0)) % pieces
        group = part * (parts + 1) + piece
        order = np.argsort(group, kind="stable")
        group, seen, context = group[order], seen[order], context[order]
        cuts = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
        first = group[cuts[:-1]]
        text = text[_runs(starts[order], seen)].astype(np.uint16)
        none = pa.nulls(len(first), pa.list_(batch.column("key").type)), pa.nulls(len(first), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([
            pa.array((first // (parts + 1)).astype(np.int32)), pa.array(first % (parts + 1)), pa.array(np.full(len(first), number)),
            _cut(words[of_word[order]], cuts), _cut(context.astype(np.uint32), cuts), _cut((context >> 32).astype(np.uint8), cuts),
            _cut(n[order], cuts), _cut(seen, cuts), _cut(text, np.append(0, np.cumsum(seen))[cuts]), *none,
        ], names)
        sizes = np.bincount(text, minlength=batch.num_rows)
        yield pa.RecordBatch.from_arrays([
            pa.array([-1], pa.int32()), pa.array([number]), pa.array([number]), *[pa.nulls(1, pa.binary())] * 6,
            pa.ListArray.from_arrays([0, batch.num_rows], batch.column("key")), pa.ListArray.from_arrays([0, batch.num_rows], pa.array(sizes)),
        ], names)

    names = ["part", "piece", "slice", "word", "before", "ending", "n", "seen", "texts", "keys", "sizes"]

    def merge(rows: pa.Table) -> pa.Table:
        if rows.column("part")[0].as_py() < 0:
            return rows.append_column("slices", pa.nulls(rows.num_rows, pa.binary())).select(merged_names)
        word, before, ending, n = (_joined(rows.column(name), kind) for name, kind in PAIR_TYPES.items())
        seen = _joined(rows.column("seen"), np.int64)
        words, _, key = _unique_pairs(word, ending.astype(np.int64) << 32 | before)
        order = np.argsort(key, kind="stable")
        key = key[order]
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        text = _joined(rows.column("texts"), np.uint16)[_runs((np.cumsum(seen) - seen)[order], seen[order])]
        from_slice = np.repeat(np.arange(rows.num_rows), [len(x) // 8 for x in rows.column("word").to_pylist()])
        from_slice = np.repeat(from_slice[order], seen[order]).astype(np.uint32)
        context = key[starts] & CONTEXT
        columns = [
            words[key[starts] >> 40], context.astype(np.uint32), (context >> 32).astype(np.uint8),
            np.add.reduceat(n[order], starts), np.add.reduceat(seen[order], starts), text,
        ]
        return pa.table([
            rows.column("part").slice(0, 1), rows.column("piece").slice(0, 1), pa.nulls(1, pa.int64()),
            *(pa.array([x.tobytes()], pa.binary()) for x in columns), rows.column("keys").slice(0, 1), rows.column("sizes").slice(0, 1),
            pa.array([_joined_slices(rows, from_slice)], pa.binary()),
        ], merged_names)

    merged_names = [*names, "slices"]
    return docs.mapInArrow(slices, sliced).groupBy("part", "piece").applyInArrow(merge, f"{sliced}, slices binary")


def _joined_slices(rows: pa.Table, number: np.ndarray) -> bytes:
    """The slices' names, their count first, then the number of the slice of every occurrence in as few bytes as it takes."""
    names = rows.column("slice").to_numpy()
    return np.append(len(names), names).astype(np.int64).tobytes() + number.astype(np.min_scalar_type(len(names))).tobytes()


def _slices_of(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    count = int(np.frombuffer(data, np.int64, 1)[0])
    return np.frombuffer(data, np.int64, count, 8), np.frombuffer(data, np.min_scalar_type(count), offset=8 * (count + 1)).astype(np.int64)


def _discount(ones: float, twos: float) -> float:
    return float(min(max(ones / max(1.0, ones + 2 * twos), 0.1), 0.95))


@dataclass
class Sizes:
    """Customers and tables of every class's restaurant and of their parent, after a sweep."""

    customers: np.ndarray
    tables: np.ndarray
    parent_customers: float
    parent_tables: float
    words: float
    discount: float
    parent_discount: float
    pair_discount: float
    n_tokens: float

    @classmethod
    def of(cls, sums: np.ndarray) -> Sizes:
        """From the sums over all parts of what ``Part.measure`` gives."""
        customers, tables, (guests, held, words, n, *few) = sums[:CLASSES], sums[CLASSES : 2 * CLASSES], sums[2 * CLASSES :]
        return cls(customers, tables, guests, held, words, _discount(*few[:2]), _discount(*few[2:4]), _discount(*few[4:]), n)

    def new_table(self) -> np.ndarray:
        """Weight of a new table in each class, before the parent's probability."""
        return STRENGTH + self.discount * self.tables

    def parent_new(self) -> float:
        return (STRENGTH + self.parent_discount * self.parent_tables) / (self.words + 1)


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that ``customers`` of one dish open, seated one by one; of a large party, an eighth of those seated at a time."""
    tables, seated = np.minimum(customers, 1.0), np.ones(len(customers))
    left = np.flatnonzero(customers > 1)
    while len(left):
        come = np.minimum(np.maximum(seated[left] // 8, 1), customers[left] - seated[left])
        weight = new_table[left]
        tables[left] += rng.binomial(come.astype(np.int64), weight / (weight + seated[left] - discount * tables[left]))
        seated[left] += come
        left = left[seated[left] < customers[left]]
    return tables


class Part:
    """All pairs that end in the words of one part, and their seats; built from rows of named arrays."""

    def __init__(self, rows: pa.Table, parts: int):
        self.parts, self.number = parts, rows.column("part")[0].as_py()
        rows = rows.sort_by([("name", "ascending"), ("number", "ascending")])
        self.data: dict[str, list[bytes]] = {}
        for name, data in zip(rows.column("name").to_pylist(), rows.column("data").to_pylist()):
            self.data.setdefault(name, []).append(data)
        word, before, ending, n = (self.read(name, kind) for name, kind in PAIR_TYPES.items())
        self.words, _, key = _unique_pairs(word, ending.astype(np.int64) << 32 | before)
        pairs, self.row = np.unique(key, return_inverse=True)
        self.n = np.bincount(self.row, n)
        self.word = pairs >> 40
        self.contexts, self.context = np.unique(pairs & CONTEXT, return_inverse=True)
        self.dishes, self.dish = np.unique(pairs >> 32, return_inverse=True)
        self.dish_class, self.dish_word = self.dishes & 0xFF, self.dishes >> 8
        # A context's sizes are added up in one of as many places as there are parts.
        self.place = self.contexts % parts
        self.by_place = np.argsort(self.place, kind="stable")

    def read(self, name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(self.data[name]), kind)

    def of_context(self, name: str) -> np.ndarray:
        values = np.empty(len(self.contexts))
        values[self.by_place] = self.read(name, np.float32)
        return values

    def share_table(self) -> None:
        """Let everyone who eats the same in a restaurant share a table."""
        self.tables = np.minimum(self.n, 1)
        self._seat_parents(lambda customers: np.minimum(customers, 1), lambda customers: np.minimum(customers, 1))

    def recall(self, sweep: int) -> None:
        """Take the seats after an earlier sweep."""
        self.tables, dish, word = (self.read(f"{name} {sweep}", np.int32).astype(float) for name in ("tables", "dish", "word"))
        self._seat_parents(lambda _: dish, lambda _: word)

    def _seat_parents(self, dish, word) -> None:
        self.dish_customers = np.bincount(self.dish, self.tables, len(self.dishes))
        self.dish_tables = dish(self.dish_customers)
        self.word_customers = np.bincount(self.dish_word, self.dish_tables, len(self.words))
        self.word_tables = word(self.word_customers)

    def word_chance(self, sizes: Sizes) -> np.ndarray:
        own = self.word_customers - sizes.parent_discount * self.word_tables
        return (own + sizes.parent_new()) / (STRENGTH + sizes.parent_customers)

    def dish_chance(self, sizes: Sizes) -> np.ndarray:
        """Probability of every word in every class that it is asked for."""
        own = self.dish_customers - sizes.discount * self.dish_tables
        passed_on = sizes.new_table()[self.dish_class] * self.word_chance(sizes)[self.dish_word]
        return (own + passed_on) / (STRENGTH + sizes.customers[self.dish_class])

    def sweep(self, sizes: Sizes, context_tables: np.ndarray, rng: np.random.Generator) -> None:
        word_chance = self.word_chance(sizes)[self.dish_word]
        weight = (STRENGTH + sizes.pair_discount * context_tables[self.context]) * self.dish_chance(sizes)[self.dish]
        self.tables = seat(self.n, weight, sizes.pair_discount, rng)
        self._seat_parents(
            lambda customers: seat(customers, sizes.new_table()[self.dish_class] * word_chance, sizes.discount, rng),
            lambda customers: seat(customers, np.full(len(customers), sizes.parent_new()), sizes.parent_discount, rng),
        )

    def chance(self, sizes: Sizes, context_customers: np.ndarray, context_tables: np.ndarray) -> np.ndarray:
        """Probability of every pair's word after the word before."""
        passed_on = (STRENGTH + sizes.pair_discount * context_tables[self.context]) * self.dish_chance(sizes)[self.dish]
        return (self.n - sizes.pair_discount * self.tables + passed_on) / (STRENGTH + context_customers[self.context])

    def measure(self) -> list[float]:
        few = [np.count_nonzero(x == size) for x in (self.dish_customers, self.word_customers, self.n) for size in (1, 2)]
        known = np.count_nonzero(self.word_customers)
        by_class = [np.bincount(self.dish_class, x, CLASSES) for x in (self.dish_customers, self.dish_tables)]
        return np.concatenate([*by_class, [self.word_customers.sum(), self.word_tables.sum(), known, self.n.sum()], few]).tolist()

    def save(self, sweep: int) -> pa.Table:
        """The seats, what this part adds to the sizes of contexts (by place), and to those of classes."""
        rows = [
            (self.number, f"{name} {sweep}", 0, x.astype(np.int32).tobytes(), None)
            for name, x in (("tables", self.tables), ("dish", self.dish_tables), ("word", self.word_tables))
        ]
        sent = {"contexts": self.contexts, f"held {sweep}": np.bincount(self.context, self.tables).astype(np.float32)}
        if not sweep:
            sent["guests"] = np.bincount(self.context, self.n).astype(np.float32)
        places, cuts = np.unique(self.place[self.by_place], return_index=True)
        for name, values in sent.items():
            cut = _cut(values[self.by_place], np.append(cuts, len(self.contexts))).to_pylist()
            rows += [(place, f"send {name}", self.number, data, None) for place, data in zip(places.tolist(), cut)]
        rows.append((self.number, "sums", 0, None, self.measure()))
        return pa.table([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.string(), pa.int64(), pa.binary(), pa.list_(pa.float64())))],
                        ["part", "name", "number", "data", "sums"])


def _add_up(rows: pa.Table) -> pa.Table:
    """Add up the sizes of the contexts of one place and answer every part in the order in which it asked."""
    place = rows.column("part")[0]
    rows = rows.sort_by("number")
    named = lambda name: rows.filter(pc.equal(rows.column("name"), name))
    asked = named("send contexts")
    _, context = np.unique(_joined(asked.column("data"), np.int64), return_inverse=True)
    cuts = np.append(0, np.cumsum([len(x) // 8 for x in asked.column("data").to_pylist()]))
    answers = []
    for name in set(rows.column("name").to_pylist()) - {"send contexts"}:
        total = np.bincount(context, _joined(named(name).column("data"), np.float32))[context].astype(np.float32)
        number = pa.array([place.as_py()] * asked.num_rows, pa.int64())
        label = pa.array([name.removeprefix("send ")] * asked.num_rows)
        answers.append(pa.table([asked.column("number").cast(pa.int32()), label, number, _cut(total, cuts)], ["part", "name", "number", "data"]))
    return pa.concat_tables(answers)


class Tables:
    """Tables written on the way, to be removed by name once they have been read."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, []

    def save(self, rows: DataFrame, name: str) -> DataFrame:
        path = storage.new_scratch_path(self.spark, name)
        self.paths.append((name, path))
        rows.write.parquet(path, compression="zstd")
        return self.spark.read.parquet(path)

    def release(self, *names: str) -> None:
        for name, path in [saved for saved in self.paths if saved[0] in names]:
            storage.remove_own(self.spark, path)
            self.paths.remove((name, path))


def learn_chances(pairs: DataFrame, parts: int, tables: Tables) -> tuple[DataFrame, Sizes]:
    """``part, piece, word, before, ending, chance, total`` of all pairs, in the order of ``pairs``, and the last sizes."""
    arrays = pairs.where("part >= 0").select("part", F.inline(F.array(*[
        F.struct(F.lit(name).alias("name"), F.col("piece").alias("number"), F.col(name).alias("data")) for name in PAIR_TYPES
    ])))

    def sit(k: int, before: Sizes | None):
        def work(rows: pa.Table) -> pa.Table:
            part = Part(rows, parts)
            if before is None:
                part.share_table()
            else:
                part.recall(k - 1)
                part.sweep(before, part.of_context(f"held {k - 1}"), np.random.default_rng([k, part.number]))
            return part.save(k)

        return work

    seats, contexts, sizes = [], [], []
    for k in range(SWEEPS):
        known = arrays if not k else arrays.unionByName(seats[-1]).unionByName(contexts[-1])
        done = tables.save(known.groupBy("part").applyInArrow(sit(k, sizes[-1] if k else None), f"{ARRAYS}, sums array<double>"), "seated")
        sums = np.zeros(2 * CLASSES + 10)
        for r in done.where("name = 'sums'").select(F.posexplode("sums").alias("at", "x")).groupBy("at").agg(F.sum("x")).collect():
            sums[r[0]] = r[1]
        sizes.append(Sizes.of(sums))
        done = done.drop("sums")
        seats.append(tables.save(done.where("name != 'sums' and name not like 'send %'"), "seats"))
        contexts.append(tables.save(done.where("name like 'send %'").groupBy("part").applyInArrow(_add_up, ARRAYS), "contexts"))
        tables.release("seated")

    kept = range(SWEEPS - KEPT_SWEEPS, SWEEPS)

    def predict(rows: pa.Table) -> pa.Table:
        part = Part(rows, parts)
        guests, chance = part.of_context("guests"), np.zeros(len(part.n))
        for k in kept:
            part.recall(k)
            chance += part.chance(sizes[k], guests, part.of_context(f"held {k}")) / len(kept)
        total = np.bincount(part.word, part.n)[part.word].astype(np.int64)
        pieces = rows.filter(pc.equal(rows.column("name"), "word")).sort_by("number")
        cuts = np.append(0, np.cumsum([len(x) // 8 for x in pieces.column("data").to_pylist()]))
        columns = _cut(chance[part.row].astype(np.float32), cuts), _cut(total[part.row], cuts)
        return pa.table([pieces.column("part"), pieces.column("number"), *columns], ["part", "piece", "chance", "total"])

    known = arrays.unionByName(contexts[0].where("name = 'guests'"))
    for k in kept:
        known = known.unionByName(seats[k]).unionByName(contexts[k].where(F.col("name") == f"held {k}"))
    chances = tables.save(known.groupBy("part").applyInArrow(predict, "part int, piece long, chance binary, total binary"), "chances")
    tables.release("seats", "contexts")
    return chances, sizes[-1]


def _add_texts(pairs: DataFrame, sizes: Sizes) -> DataFrame:
    """``slice`` and the packed arrays ``ADDED_TYPES``: what each row of pairs adds to the texts of a slice."""
    norm = np.log10(sizes.n_tokens + 0.5 * (sizes.words + 1))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                seen, total = np.frombuffer(data["seen"], np.int64), np.frombuffer(data["total"], np.int64)
                slices, number = _slices_of(data["slices"])
                texts, text = np.unique(number << 16 | np.frombuffer(data["texts"], np.uint16), return_inverse=True)
                score = np.log10(np.frombuffer(data["chance"], np.float32).astype(float))
                added = [np.bincount(text, np.repeat(x, seen)) for x in (total > 0, score, np.log10(total + 0.5) - norm)]
                cuts = np.append(np.flatnonzero(np.diff(texts >> 16, prepend=-1)), len(texts))
                columns = [_cut(x.astype(kind), cuts) for x, kind in zip([texts & 0xFFFF, *added], ADDED_TYPES.values())]
                yield pa.RecordBatch.from_arrays([pa.array(slices[texts[cuts[:-1]] >> 16]), *columns], ["slice", *ADDED_TYPES])

    schema = ", ".join(["slice long", *(f"{name} binary" for name in ADDED_TYPES)])
    return pairs.select("seen", "texts", "slices", "chance", "total").mapInArrow(work, schema)


def _sum_up(rows: pa.Table) -> pa.Table:
    """The scores of one slice's texts, from the row that names them and all that is added to them."""
    named = pc.is_valid(rows.column("keys"))
    keys, sizes = (pc.list_flatten(rows.filter(named).column(name)) for name in ("keys", "sizes"))
    rows = rows.filter(pc.invert(named))
    text, known, *scores = (_joined(rows.column(name), kind) for name, kind in ADDED_TYPES.items())
    known, *scores = (np.bincount(text, x, len(keys)) for x in (known, *scores))
    return pa.table([keys, sizes, known.astype(np.int64), *scores], ["key", "n_tokens", "n_known", "score", "base_score"])


def score(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_tokens, n_known, train_tokens, score, base_score`` of every text, learning from the rows where ``learn`` is true.

    ``score`` is the log10 probability of the text's words and its end under
    the model; ``base_score`` is that under add-half smoothed word counts, for
    comparison; ``n_known`` counts the tokens that training texts have, and
    ``train_tokens`` all tokens of those texts. NULL and empty texts are just an
    end. Repeated rows are scored each time; other columns are left out. An empty
    table gives an empty one, and without texts to learn from every word is
    unknown. Tables made on the way are removed, but for the result's own.
    """
    spark = docs.sparkSession
    tables = Tables(spark)
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")  # each step writes its result
    try:
        n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        parts = max(LEAST_PARTS, n_bytes // PART_BYTES)
        pairs = tables.save(count_pairs(docs, parts), "pairs")
        chances, sizes = learn_chances(pairs, parts, tables)
        added = _add_texts(pairs.join(chances, ["part", "piece"]), sizes)
        texts = pairs.where("part < 0").select("slice", "keys", "sizes")
        scores = added.unionByName(texts, allowMissingColumns=True).groupBy("slice").applyInArrow(
            _sum_up, f"key {docs.schema['key'].dataType.simpleString()}, n_tokens long, n_known long, score double, base_score double"
        )
        train_tokens = F.lit(int(sizes.n_tokens)).cast("long").alias("train_tokens")
        return tables.save(scores.select(F.col("key").alias(key), "n_tokens", "n_known", train_tokens, "score", "base_score"), "scores")
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
        tables.release("pairs", "seated", "seats", "contexts", "chances")
