"""Pack documents into fixed-length training sequences with a steady source mix.

Every source is a queue of documents. Deficit round-robin fills one window
after another: on its turn a source earns credit in proportion to its target
share and sends pieces of its next document while its credit covers them; what
it could not send stays as credit for the next window. Documents are cut
freely, so windows are full; each source may be at most one piece ahead of or
behind its share.

A task reads its documents in the order of a hash, which mixes the sources. When
a source still falls behind because its next document hasn't been read, windows
wait for it, up to ``MOST_PENDING`` tokens; beyond that it keeps its credit.

The work is spread by a hash of the document key, which gives every task about
the global mix. A task starts with the credit that its sources have left over
from the tasks before it. That credit follows from byte counts alone, and
travels to its task through the same shuffle as the documents, so nothing is
gathered in one place and nothing is broadcast.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.columns import text_slices
from revlens.llm.tokenizing import word_encoder

WINDOW = 2048
PIECE = 256  # tokens that a source sends at a time
TASK_BYTES = 64 << 20  # text packed by one task
BYTES_PER_TOKEN = 4  # rough; turns byte counts into credit
LEAST_SHARE = 1e-3  # lets sources with a target of 0 follow when the others have run out
PENDING_WINDOWS = 128  # windows' worth of tokens that wait in the queues before windows are filled
MOST_PENDING = 16 << 20  # tokens that wait for a source that has fallen behind: 64 MB

PACKED = "start long, length long, doc_tokens long, sequence_id long, offset long, source string, ids binary"


class _Queues:
    """Deficit round-robin over one task's source queues."""

    def __init__(self, window: int, piece: int, first_sequence: int):
        self.window, self.piece, self.sequence = window, piece, first_sequence
        self.queues: dict[str | None, deque] = {}
        self.credit: dict[str | None, float] = {}
        self.share: dict[str | None, float] = {}
        self.to_come: dict[str | None, int] = {}  # documents not yet added
        self.pending = 0
        self.turns: deque = deque()
        self.turn_begins = True  # a turn may go on in the next sequence

    def source(self, name: str | None, share: float, credit: float, documents: int) -> None:
        self.queues[name], self.share[name], self.to_come[name] = deque(), max(share, LEAST_SHARE), documents
        self.credit[name] = credit
        self.turns.append(name)

    def add(self, name: str | None, key, ids: bytes) -> None:
        self.queues[name].append([key, ids, 0])
        self.to_come[name] -= 1
        self.pending += len(ids) // 4

    def waits(self) -> bool:
        """True while a source could send a piece but its next document is still to come."""
        return self.pending < MOST_PENDING and any(
            n and not self.queues[name] and self.credit[name] >= self.piece for name, n in self.to_come.items()
        )

    def fill(self, size: int) -> Iterator[tuple]:
        """The pieces of the next sequence of ``size`` tokens; ``size`` tokens are pending."""
        used, placed, turns = 0, [], self.turns
        while used < size:
            name = turns[0]
            queue = self.queues[name]
            if (queue or self.to_come[name]) and self.turn_begins:
                self.credit[name] += self.share[name] * self.window
            self.turn_begins = False
            while queue and used < size:
                key, ids, start = document = queue[0]
                total = len(ids) // 4
                length = min(self.piece, total - start)
                if self.credit[name] < length:
                    break
                length = min(length, size - used)
                if placed and placed[-1][0] is document:
                    placed[-1][2] += length
                else:
                    placed.append([document, start, length, used, name])
                document[2] += length
                used += length
                self.credit[name] -= length
                if document[2] == total:
                    queue.popleft()
            if not queue and not self.to_come[name]:
                self.credit[name] = min(self.credit[name], 0)
            if used < size:
                turns.rotate(-1)
                self.turn_begins = True
        self.pending -= size
        for document, start, length, offset, name in placed:
            ids = document[1]
            yield document[0], start, length, len(ids) // 4, self.sequence, offset, name, ids[4 * start : 4 * (start + length)]
        self.sequence += 1

    def full_windows(self, waiting: int) -> Iterator[tuple]:
        while self.pending >= max(waiting, self.window) and not self.waits():
            yield from self.fill(self.window)

    def rest(self) -> Iterator[tuple]:
        """What is left: full windows, then sequences whose lengths are powers of two, without padding."""
        yield from self.full_windows(0)
        while self.pending:
            yield from self.fill(1 << (self.pending.bit_length() - 1))


def _share(targets: dict[str, float] | None) -> Column:
    natural = F.col("source_bytes") / F.col("all_bytes")
    if not targets:
        return natural
    named = F.create_map(*[F.lit(x) for pair in targets.items() for x in pair])
    return F.coalesce(named[F.col("source")].cast("double"), natural)


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    targets: dict[str, float] | None = None,
    window: int = WINDOW,
    piece: int = PIECE,
    task_bytes: int = TASK_BYTES,
    carried: int = PIECE,
) -> DataFrame:
    """Cut every document into pieces of training sequences of ``window`` tokens.

    Returns a row per piece: the document's ``key``; ``start``, the document's
    tokens before the piece; ``length``; ``doc_tokens``, with the closing
    ``end_id``; ``sequence_id`` and ``offset``, its place; ``source``; and
    ``ids``, little-endian unsigned 32-bit. ``targets`` sets sources' shares;
    others have the share they have in the corpus. A task starts with up to
    ``carried`` tokens of what each source was short of, or ahead by, in the
    tasks before; more would fill its first windows from one source. Every token lies in exactly
    one piece, so a source that runs out leaves its share to the rest.

    The last tokens of a task, fewer than a window, become sequences whose
    lengths are powers of two. NULL and empty texts are just ``end_id``. NULL
    is a source of its own. Repeated rows are packed each time; an empty table
    gives no rows; other columns are left out.
    """
    rows = docs.select(
        F.col(key).alias("key"), F.col(source).cast("string").alias("source"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    size = F.octet_length("text") + BYTES_PER_TOKEN
    total = rows.agg(F.sum(size)).first()[0] or 0
    tasks = max(1, -(-total // task_bytes))
    rows = rows.withColumn("task", F.pmod(F.hash("key"), F.lit(tasks)).cast("int"))

    # Credit that each source has before a task: its share of all bytes before, less its own bytes before.
    sizes = rows.groupBy("task", "source").agg(F.sum(size).alias("bytes"), F.count("*").alias("documents"))
    per_source = sizes.groupBy("source").agg(F.sum("bytes").alias("source_bytes"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before_all = sizes.groupBy("task").agg(F.sum("bytes").alias("task_bytes")).select(
        "task", F.coalesce(F.sum("task_bytes").over(before), F.lit(0)).alias("before_all")
    )
    own = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    credits = (
        sizes.withColumn("before", F.coalesce(F.sum("bytes").over(own), F.lit(0)))
        .join(before_all, "task")
        .join(per_source.withColumnRenamed("source", "same"), F.col("source").eqNullSafe(F.col("same")))
        .withColumn("all_bytes", F.lit(total))
        .withColumn("share", _share(targets))
        .select("task", "source", "share", "documents", ((F.col("share") * F.col("before_all") - F.col("before")) / BYTES_PER_TOKEN).alias("credit"))
    )
    dealt = (
        credits.unionByName(rows, allowMissingColumns=True)
        .repartitionById(tasks, F.col("task"))
        .sortWithinPartitions(F.col("share").isNull(), F.xxhash64("key", "text"), "key", "source", "text")
    )

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        end = np.array([end_id], dtype="<u4").tobytes()
        queues = _Queues(window, piece, TaskContext.get().partitionId() << 32)
        schema = None
        for part in text_slices(batches, "text"):
            schema = schema or _packed_schema(part.column("key").type)
            names, keys = part.column("source").to_pylist(), part.column("key").to_pylist()
            shares, credit = part.column("share").to_pylist(), part.column("credit").to_pylist()
            documents = part.column("documents").to_pylist()
            coded = encoder.encode([t or "" for t in part.column("text").to_pylist()])
            for i, share in enumerate(shares):
                if share is None:
                    queues.add(names[i], keys[i], coded[i] + end)
                else:
                    queues.source(names[i], share, min(max(credit[i], -carried), carried), documents[i])
            yield from _batches(queues.full_windows(PENDING_WINDOWS * window), schema)
        yield from _batches(queues.rest(), schema)

    kind = rows.schema["key"].dataType.simpleString()
    return dealt.mapInArrow(fill, f"key {kind}, {PACKED}").withColumnRenamed("key", key)


def _packed_schema(key: pa.DataType) -> pa.Schema:
    numbers = ("start", "length", "doc_tokens", "sequence_id", "offset")
    return pa.schema([("key", key), *((n, pa.int64()) for n in numbers), ("source", pa.string()), ("ids", pa.binary())])


def _batches(pieces: Iterable[tuple], schema: pa.Schema, rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for one in pieces:
        held.append(one)
        if len(held) == rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
