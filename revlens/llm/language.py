"""Language labels for mixed-language text.

A model holds, per language, how likely its words' three-letter groups are,
and which scripts it is written in. Each word of a text is scored for every
language; its script narrows the candidates first. Viterbi then finds the
sequence of languages that explains the words best when every switch costs a
fixed penalty, so single borrowed words don't break a span but a foreign
sentence does.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.columns import text_slices

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 1500  # about as many labelled documents are learned from
MOST_GROUPS = 100_000  # of each language, the most frequent letter groups are kept; real text has far fewer
SWITCH_PENALTY = 12.0  # in nats: about three clear words
OTHER_SCRIPT = -25.0  # score of a word in a language that isn't written in its script
LEAST_SCRIPT_SHARE = 0.01  # of a language's letters
MOST_WORDS_KEPT = 400_000  # scored words that a worker remembers

LETTERS = re.compile(r"[^\W\d_]+")

# First characters of script ranges and the scripts they begin.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x2E80, "han"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"),
    (0xF900, "han"), (0xFB00, "other"), (0xFF00, "latin"), (0xFF65, "kana"), (0x10000, "other"), (0x20000, "han"),
)
_STARTS = [start for start, _ in SCRIPTS]


def words_of(text: str) -> list[str]:
    """Runs of letters. The pattern also lets number signs such as ½ through, which the slower way removes."""
    runs = LETTERS.findall(text)
    if "".join(runs).isalpha():
        return runs
    return [word for run in runs for word in "".join(c if c.isalpha() else " " for c in run).split()]


def script_of(word: str) -> str:
    return "latin" if word.isascii() else SCRIPTS[bisect_right(_STARTS, ord(word[0])) - 1][1]


def groups_of(word: str) -> list[str]:
    marked = f"<{word}>"
    return [marked[i : i + 3] for i in range(len(marked) - 2)]


@dataclass
class Model:
    """``groups``: log-probabilities by letter group, one per language; ``scripts``: penalties by script."""

    languages: list[str]
    groups: dict[str, np.ndarray]
    unseen: np.ndarray
    scripts: dict[str, np.ndarray]
    _index: dict[str, int] = field(default_factory=dict, repr=False)
    _scores: np.ndarray = field(default_factory=lambda: np.empty(0), repr=False)

    def score_word(self, word: str) -> np.ndarray:
        score = sum((self.groups.get(g, self.unseen) for g in groups_of(word)), np.zeros(len(self.languages)))
        score = score - score.max() + self.scripts.get(script_of(word), 0.0)
        return np.maximum(score, OTHER_SCRIPT)

    def scores(self, words: list[str]) -> np.ndarray:
        """A row of scores per word."""
        index = self._index
        if not len(self._scores) or len(index) + len(words) > len(self._scores):
            index.clear()
            self._scores = np.empty((max(MOST_WORDS_KEPT, len(words)), len(self.languages)), np.float32)
        for word in set(words):
            if word not in index:
                self._scores[len(index)] = self.score_word(word)
                index[word] = len(index)
        return self._scores[np.fromiter(map(index.__getitem__, words), np.int64, len(words))].astype(float)

    def label(self, text: str | None) -> tuple[str, float, list[tuple[str, int]]]:
        """Main language, confidence from 0 to 1, and (language, words) of each span."""
        words = words_of((text or "").lower())
        if not words or not self.languages:
            return UNDETERMINED, 0.0, []
        scores = self.scores(words)
        path = best_path(scores, SWITCH_PENALTY)
        cuts = np.flatnonzero(np.diff(path)) + 1
        starts, ends = [0, *cuts.tolist()], [*cuts.tolist(), len(words)]
        letters = np.fromiter(map(len, words), dtype=np.int64)
        amount = np.bincount(path, weights=letters, minlength=len(self.languages))
        main = int(amount.argmax())
        total = scores[path == main].sum(axis=0)
        certainty = 1 / np.exp(np.minimum(total - total[main], 50)).sum()
        spans = [(self.languages[path[s]], e - s) for s, e in zip(starts, ends)]
        return self.languages[main], float(certainty * amount[main] / amount.sum()), spans


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word for the highest sum of scores, less ``penalty`` per switch.

    If no other language gains more than the penalty over any stretch of the
    text, nor all others together over the whole text, one language is best
    throughout; most texts end there.
    """
    best = int(scores.sum(axis=0).argmax())
    leads = scores - scores[:, [best]]
    gains = np.vstack([np.zeros(scores.shape[1]), np.cumsum(leads, axis=0)])
    others = np.delete(leads, best, axis=1)
    if (gains - np.minimum.accumulate(gains, axis=0)).max() <= penalty and (
        not others.shape[1] or others.max(axis=1).sum() <= penalty
    ):
        return np.full(len(scores), best)
    current, stayed = scores[0].tolist(), []
    languages = range(scores.shape[1])
    for row in scores[1:].tolist():
        top = max(languages, key=current.__getitem__)
        floor = current[top] - penalty
        stayed.append([i if current[i] >= floor else top for i in languages])
        current = [max(current[i], floor) + row[i] for i in languages]
    at = max(languages, key=current.__getitem__)
    path = [at]
    for back in reversed(stayed):
        at = back[at]
        path.append(at)
    return np.array(path[::-1])


def train(docs: DataFrame, language: str = "lang", text: str = "text", key: str = "doc_id",
          per_language: int = SAMPLE_PER_LANGUAGE, most_groups: int = MOST_GROUPS) -> Model:
    """Learn from about ``per_language`` documents of each language, picked by a hash of their key.

    Every language that occurs is learned. Rows without a language or text are
    passed over. What reaches the driver, and every task that labels texts, are
    the counts of at most ``most_groups`` letter groups a language.
    """
    labelled = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(language).count().collect()}
    if not counts:
        return Model([], {}, np.empty(0), {})
    rate = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.where(draw < rate[F.col(language)]).select(F.col(language).alias("lang"), F.col(text).alias("text"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}
        for batch in batches:
            for lang, one in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                words.setdefault(lang, Counter()).update(words_of(one.lower()))
        for lang, seen in words.items():
            groups: Counter = Counter()
            for word, n in seen.items():
                for g in groups_of(word):
                    groups[g] += n
                groups[f"script {script_of(word)}"] += n * len(word)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(groups), "part": list(groups), "n": list(groups.values())})

    totals = sample.mapInArrow(count, "lang string, part string, n long").groupBy("lang", "part").agg(F.sum("n").alias("n"))
    place_in_language = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "part"))
    rows = totals.withColumn("place", place_in_language).where(F.col("place") <= most_groups).collect()
    languages = sorted({r.lang for r in rows})
    place = {lang: i for i, lang in enumerate(languages)}
    groups: dict[str, np.ndarray] = {}
    scripts: dict[str, np.ndarray] = {}
    for r in rows:
        table, name = (scripts, r.part[7:]) if r.part.startswith("script ") else (groups, r.part)
        table.setdefault(name, np.zeros(len(languages)))[place[r.lang]] = r.n
    size = sum(groups.values(), np.zeros(len(languages))) + 0.5 * (len(groups) + 1)
    letters = sum(scripts.values(), np.zeros(len(languages)))
    allowed = {s: np.where(n >= LEAST_SCRIPT_SHARE * letters, 0.0, OTHER_SCRIPT) for s, n in scripts.items()}
    return Model(
        languages,
        {g: np.log((n + 0.5) / size) for g, n in groups.items()},
        np.log(0.5 / size),
        {s: p if p.any() and not p.all() else np.zeros(len(languages)) for s, p in allowed.items()},
    )


def label(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Language of every document: ``key, lang_pred, score, spans``.

    ``score`` is the share of the letters in the main language's spans times
    the certainty of that language there; ``spans`` are ``(lang, words)`` in
    order. NULL texts and texts without letters are ``und`` with score 0.
    Repeated rows are labelled each time; other columns are left out.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())]))
        for part in text_slices(batches, "text"):
            found = [model.label(one) for one in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                part.column("key"),
                pa.array([f[0] for f in found], pa.string()),
                pa.array([f[1] for f in found], pa.float64()),
                pa.array([[{"lang": lang, "words": n} for lang, n in f[2]] for f in found], span),
            ], ["key", "lang_pred", "score", "spans"])

    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, lang_pred string, score double, spans array<struct<lang:string,words:bigint>>"
    return rows.mapInArrow(work, schema).withColumnRenamed("key", key)


def keep_determined(docs: DataFrame, model: Model, text: str = "text", least_score: float = 0.3) -> DataFrame:
    """``docs`` whose main language is certain: no letters, or an even mix of languages, and a row goes.

    A model without languages, learned from texts without labels, can't tell:
    then every text with letters stays.
    """
    schema = docs.schema

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            texts = part.column(text).to_pylist()
            if model.languages:
                kept = [model.label(one)[1] >= least_score for one in texts]
            else:
                kept = [bool(words_of(one or "")) for one in texts]
            yield part.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(work, schema)
