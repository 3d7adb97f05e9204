"""Secrets in texts: passwords, access keys, tokens and private keys.

Every rule is a regular expression. Before any is tried, the text fragments that
a match can't do without are read off the expression, as an AND/OR query over
trigrams. Each slice of texts gets an inverted index of just those trigrams, in
the task that reads it, so that no text is shuffled. Combining its lists leaves
the few texts in which a rule is tried. Rules without such fragments, like a
long run of hex digits, are tried in every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from re import _constants as node
from re import _parser as expressions

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.columns import text_slices

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    A pattern that ignores case must do so for ASCII letters only, as ``(?ai)`` does.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = [
    Rule("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    # Token formats that their issuers document.
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("signed", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("login", r"://[^\s/:@]{1,100}:[^\s/:@]{3,100}@"),
]

# A trigram query: None (any text may match), a trigram, or ("all" | "any", queries).
Query = None | str | tuple[str, tuple]

MOST_TEXTS = 64  # alternatives of a fragment that are written out


def _combine(how: str, queries: Iterable[Query]) -> Query:
    queries = set(queries)
    if how == "all":
        queries.discard(None)
    elif None in queries:
        return None
    if len(queries) < 2:
        return queries.pop() if queries else None
    return how, tuple(sorted(queries, key=repr))


def _containing(texts: set[str]) -> Query:
    """Texts that contain one of ``texts``."""
    return _combine("any", [_combine("all", [t[i : i + 3] for i in range(len(t) - 2)]) for t in texts])


def _texts(item) -> set[str] | None:
    """All texts, in lower case, that a part of an expression matches; None for too many."""
    kind, value = item
    if kind is node.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if kind is node.IN:
        found: set[str] = set()
        for what, chars in value:
            first, last = (chars, chars) if what is node.LITERAL else chars if what is node.RANGE else (0, 128)
            if last > 127:
                return None
            found |= {chr(c).lower() for c in range(first, last + 1)}
        return found if len(found) <= MOST_TEXTS else None
    if kind is node.SUBPATTERN:
        return _joined([_texts(part) for part in value[3]])
    if kind is node.BRANCH:
        parts = [_joined([_texts(part) for part in branch]) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is node.MAX_REPEAT and value[1] <= 3:
        once = _joined([_texts(part) for part in value[2]])
        times = [_joined([once] * n) for n in range(value[0], value[1] + 1)]
        return None if None in times else set().union(*times)
    return {""} if kind in (node.AT, node.ASSERT, node.ASSERT_NOT) else None


def _joined(parts: list[set[str] | None]) -> set[str] | None:
    texts = {""}
    for part in parts:
        if part is None or len(texts) * len(part) > MOST_TEXTS:
            return None
        texts = {a + b for a in texts for b in part}
    return texts


def _needed(parts) -> Query:
    found, texts = [], {""}
    for part in parts:
        longer = _joined([texts, _texts(part)])
        if longer is not None:
            texts = longer
            continue
        kind, value = part
        found.append(_containing(texts))
        if kind is node.SUBPATTERN:
            found.append(_needed(value[3]))
        elif kind is node.BRANCH:
            found.append(_combine("any", [_needed(branch) for branch in value[1]]))
        elif kind in (node.MAX_REPEAT, node.MIN_REPEAT) and value[0]:
            found.append(_needed(value[2]))
        texts = _texts(part) or {""}
    return _combine("all", [*found, _containing(texts)])


def trigram_query(pattern: str) -> Query:
    """The lower-case trigrams that any match of ``pattern`` contains."""
    return _needed(expressions.parse(pattern))


def trigrams(query: Query) -> set[str]:
    if query is None or isinstance(query, str):
        return {query} - {None}
    return set().union(*map(trigrams, query[1]))


def number_trigrams(wanted: list[str]) -> np.ndarray:
    """A table with the place, from 1, of each wanted trigram; 0 for all others."""
    numbers = np.zeros(1 << 24, dtype=np.uint16)
    for place, trigram in enumerate(wanted, 1):
        numbers[int.from_bytes(trigram.encode(), "big")] = place
    return numbers


def index(texts: list[bytes], wanted: list[str], numbers: np.ndarray) -> dict[str, np.ndarray]:
    """For each wanted trigram, the sorted numbers of the texts that contain it in either case."""
    data = np.frombuffer(b"".join(texts).lower(), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return {t: np.zeros(0, dtype=np.int64) for t in wanted}
    found = numbers[data[:-2] << 16 | data[1:-1] << 8 | data[2:]]
    at = np.flatnonzero(found)
    # A trigram across two texts counts for the first; it only adds a text to look at.
    starts = np.cumsum([0, *map(len, texts[:-1])])
    rows = np.searchsorted(starts, at, side="right") - 1
    pairs = np.unique(found[at].astype(np.int64) * len(texts) + rows)
    cuts = np.searchsorted(pairs, np.arange(1, len(wanted) + 2) * len(texts))
    return {t: pairs[a:b] % len(texts) for t, a, b in zip(wanted, cuts, cuts[1:])}


def search(query: Query, lists: dict[str, np.ndarray], n_texts: int) -> np.ndarray:
    """Numbers of the texts that fulfil ``query``."""
    if query is None:
        return np.arange(n_texts)
    if isinstance(query, str):
        return lists[query]
    how, queries = query
    merge = np.intersect1d if how == "all" else np.union1d
    return reduce(merge, [search(q, lists, n_texts) for q in queries])


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """Secrets of every text: ``key, spans``, a row per row of ``docs``.

    A span has the rule's kind and where it starts and ends, in characters. Spans
    are ordered by start, then as the rules are listed; matches of one rule don't
    overlap. NULL and empty texts have none. Other columns are left out.
    """
    rules = RULES if rules is None else rules
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [re.compile(rule.pattern) for rule in rules]
        queries = [trigram_query(rule.pattern) for rule in rules]
        wanted = sorted(set().union(*map(trigrams, queries)))
        numbers = number_trigrams(wanted)
        for batch in text_slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            lists = index([t.encode() for t in texts], wanted, numbers)
            spans: list[list] = [[] for _ in texts]
            for order, (rule, expression, query) in enumerate(zip(rules, compiled, queries)):
                for row in search(query, lists, len(texts)).tolist():
                    for match in expression.finditer(texts[row]):
                        if match.end(rule.group) - match.start(rule.group) >= rule.least:
                            spans[row].append((match.start(), order, match.end()))
            named = [[{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in sorted(found)] for found in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(named, kind)], ["id", "spans"])

    return rows.mapInArrow(find, f"id {rows.schema['id'].dataType.simpleString()}, spans {SPANS}").withColumnRenamed("id", key)
