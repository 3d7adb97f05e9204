"""Byte-level BPE: text to token ids and back, losslessly.

The vocabulary is a rank file: one base64 token and its rank a line; a token's
rank is its id, and of all neighbours in a piece the pair whose joined bytes
have the lowest rank is merged first. The ``tokenizers`` library does the
merging. It works on characters, so every byte is stood for by one printable
character; decoding turns ids straight back into bytes, so characters that are
split over several tokens come back whole.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from revlens.llm.columns import text_slices
from revlens.llm.tokenizing import PieceEncoder

# The pattern whose matches are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A single space or line feed between two visible characters always starts a new match.
_PIECE_START = re.compile(r"(?<=\S)(?=[ \n]\S)")


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself where printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two parts that merging by rank joins last to make ``token``."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pairs = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        at = pairs.index(min(pairs))
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


class ByteBpe:
    """Encoder and decoder of one rank file."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        shown = byte_characters()
        def spell(token: bytes) -> str:
            return "".join(shown[b] for b in token)

        ordered = sorted(ranks, key=ranks.get)
        merges = [tuple(map(spell, last_merge(token, ranks))) for token in ordered if len(token) > 1]
        tokenizer = Tokenizer(models.BPE(vocab={spell(t): i for t, i in ranks.items()}, merges=merges))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ])
        self._encoder = PieceEncoder(tokenizer, _PIECE_START.split)
        self._bytes = {i: token for token, i in ranks.items()}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(ids, dtype="<u4") for ids in self._encoder.encode(texts)]

    def decode(self, ids: Iterable[int]) -> bytes:
        """The exact bytes of the ids; decode them as UTF-8 only once joined."""
        return b"".join(map(self._bytes.__getitem__, ids))

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and past-the-end character of each token; tokens that share a character both cover it."""
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1  # of each byte
        ends = np.cumsum([len(self._bytes[i]) for i in ids.tolist()], dtype=np.int64)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        if not len(ids):
            return starts[:0], ends
        return character[starts], character[ends - 1] + 1


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The coder of a rank file, built once per Python worker."""
    return ByteBpe(path)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate(arrays).astype(np.int32) if arrays else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _decoded(bpe: ByteBpe, lists: pa.ListArray) -> pa.Array:
    values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
    return pa.array([bpe.decode(values[s:e].tolist()) for s, e in zip(offsets, offsets[1:])], pa.binary())


def encode(
    docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text", spans: bool = False, decoded: bool = False
) -> DataFrame:
    """Token ids of every text: ``key, ids``.

    ``spans`` adds ``starts, ends``, each token's characters; ``decoded`` adds
    the bytes that the ids decode to, as a check of the round trip. NULL and
    empty texts have no ids. Repeated rows and NULL keys are encoded like any
    other; other columns are left out.
    """

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks_path)
        for rows in text_slices(batches, "text", 1 << 20):
            texts = [t or "" for t in rows.column("text").to_pylist()]
            ids = bpe.encode(texts)
            columns = {"key": rows.column("key"), "ids": _lists(ids)}
            if spans:
                columns["starts"], columns["ends"] = map(_lists, zip(*(bpe.spans(t, i) for t, i in zip(texts, ids))))
            if decoded:
                columns["decoded"] = _decoded(bpe, columns["ids"])
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, ids array<int>"
    schema += ", starts array<int>, ends array<int>" * spans + ", decoded binary" * decoded
    return rows.mapInArrow(code, schema).withColumnRenamed("key", key)


def decode(coded: DataFrame, ranks_path: str, key: str = "doc_id") -> DataFrame:
    """``key, ids, decoded``: the UTF-8 bytes of the ids. NULL ids give no bytes."""

    def restore(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks_path)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _decoded(bpe, batch.column("ids"))], ["key", "ids", "decoded"])

    rows = coded.select(F.col(key).alias("key"), F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(restore, f"key {kind}, ids array<int>, decoded binary").withColumnRenamed("key", key)
