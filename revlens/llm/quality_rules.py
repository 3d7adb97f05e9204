"""Rule-based text cleaning: lines first, then documents.

Every line is judged alone. A line fails as navigation (a row of separated
links), as boilerplate (legal, cookie and login phrases) or by its punctuation
(more signs than prose has). Failing lines are removed; a document that loses
too much of its text with them is rejected, as is one that is too short or
mostly repeats itself. All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.columns import WORD_BREAK, let

LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of the words that may lie in repeated three-word windows
MOST_REMOVED = 0.5  # share of the characters that may go with failing lines
LINK_LENGTH = 30  # characters that a link takes at most, on average, in a row of separated links
MOST_SIGNS = 0.17  # of a line's characters
LEAST_SIGNS = 6  # fewer are always fine: short lines end in punctuation too

SYMBOLS = "[#*$%&|<>]"
SEPARATORS = "[|»›•·→]"
SIGNS = "[!-/:-@\\[-`{-~\u00A1-\u00BF\u2010-\u2BFF]"
VISIBLE = "[^ \\t-\\r]"

# Phrases of page furniture; a line that holds one and little else is not prose.
BOILERPLATE = (
    "\\b(all rights reserved|terms of (use|service)|privacy policy|cookie policy|accept cookies|enable javascript"
    "|sign in|log in|subscribe to our newsletter|click here|read more|skip to content|back to top"
    "|licensed under the|alle rechte vorbehalten|datenschutzerklärung|tous droits réservés"
    "|politique de confidentialité|todos los derechos reservados|política de privacidad)"
)
BOILERPLATE_LENGTH = 120  # a longer line that holds such a phrase is prose about it


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more.

    Windows are sorted by a 64-bit hash, so that equal ones meet: time stays
    near-linear for the longest texts.
    """

    def covered(windows: Column) -> Column:
        def repeats(x: Column, i: Column) -> Column:
            same_before = (i > 0) & (F.get(windows, i - 1)["hash"] == x["hash"])
            return same_before | F.coalesce(F.get(windows, i + 1)["hash"] == x["hash"], F.lit(False))

        starts = F.transform(F.filter(windows, repeats), lambda x: x["start"])
        return let(starts, lambda s: F.size(F.array_distinct(F.concat(
            s, F.transform(s, lambda p: p + 1), F.transform(s, lambda p: p + 2)
        ))))

    def windows(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.alias("start")),
        )

    return F.when(F.size(tokens) < 4, F.lit(0)).otherwise(let(F.sort_array(windows(tokens)), covered))


def line_fails(line: Column) -> Column:
    """True for navigation, boilerplate and lines with more punctuation than prose."""
    signs, separators = F.regexp_count(line, F.lit(SIGNS)), F.regexp_count(line, F.lit(SEPARATORS))
    navigation = (separators >= 3) & (separators * LINK_LENGTH >= F.length(line))
    boilerplate = (F.length(line) < BOILERPLATE_LENGTH) & F.lower(line).rlike(BOILERPLATE)
    punctuation = (signs >= LEAST_SIGNS) & (signs > MOST_SIGNS * F.length(line))
    return navigation | punctuation | boilerplate


def clean_lines(text: Column) -> Column:
    """The text without its failing lines; NULL stays NULL."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line: ~line_fails(line)), "\n")


def judged(text: Column) -> Column:
    """Struct of the text's measures, both verdicts and the cleaned text, each computed once."""
    filled = F.coalesce(text, F.lit(""))
    with_words = F.filter(F.split(filled, "\n"), lambda line: line.rlike(VISIBLE))

    def verdict(m: Column) -> Column:
        failed = (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED * m["n_words"])
        removed = F.length(filled) - F.length(m["cleaned"])
        return F.struct(
            *[m[c].cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            failed.alias("base_failed"),
            (~failed & (removed <= MOST_REMOVED * F.length(filled))).alias("kept"),
            F.when(text.isNotNull(), m["cleaned"]).alias("cleaned"),
        )

    def measures(w: Column) -> Column:
        return F.struct(
            F.size(w).alias("n_words"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            F.regexp_count(filled, F.lit(SYMBOLS)).alias("n_symbols"),
            let(with_words, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            repeated_words(w).alias("n_repeat_words"),
            clean_lines(filled).alias("cleaned"),
        )

    return let(let(words(filled), measures), verdict)


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures and verdict of every document.

    Returns ``key``, the counts ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words``, ``base_failed``, ``kept`` and ``cleaned``, the text
    without its failing lines. NULL and empty texts have no words and fail.
    Repeated rows are judged each time; other columns are left out.
    """
    return docs.select(F.col(key), judged(F.col(text)).alias("judged")).select(key, "judged.*")


def keep_clean(docs: DataFrame, text: str = "text", length: str | None = "n_chars") -> DataFrame:
    """``docs`` without rejected documents and failing lines, all columns kept.

    ``length`` names a column that holds the text's length, if there is one.
    """
    kept = docs.where(judged(F.col(text))["kept"])
    cleaned = kept.withColumn(text, clean_lines(F.col(text)))
    if length in docs.columns:
        cleaned = cleaned.withColumn(length, F.length(text).cast(docs.schema[length].dataType))
    return cleaned
