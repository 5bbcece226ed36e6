"""Token counts over text columns.

Tokens are the pieces of a line split at every single space character and
nothing else: tabs and punctuation stay inside tokens, and doubled, leading
or trailing spaces and empty lines give empty-string tokens, which count.
Matching is exact (case, accents, punctuation; no Unicode normalization).
A null line has no tokens.

Everything is a ``split`` + ``explode`` generator feeding a partial
(map-side) aggregate, so each shuffle moves at most one row per distinct
token per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runnel.sources.tables import materialize


def tokens(text: Column) -> Column:
    """Array of the space-separated tokens of ``text`` (null stays null)."""
    return F.split(text, " ", -1)


def token_counts(text: Column) -> Column:
    """Array of the distinct tokens of ``text`` in descending order, each with its ``count``."""

    def counted(words: Column) -> Column:
        size = F.size(words)
        begins = F.filter(F.sequence(F.lit(1), size), lambda i: (i == 1) | (F.get(words, i - 1) != F.get(words, i - 2)))
        return F.zip_with(
            begins,
            F.concat(F.slice(begins, 2, size), F.array(size + 1)),
            lambda i, end: F.struct(F.get(words, i - 1).alias("word"), (end - i).cast("long").alias("count")),
        )

    return F.flatten(F.transform(F.array(F.sort_array(tokens(text), asc=False)), counted))


def explode_tokens(df: DataFrame, text: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per token occurrence: ``keep`` columns plus ``word``."""
    return df.select(*keep, F.explode(tokens(F.col(text))).alias("word"))


def word_count(df: DataFrame, text: str) -> DataFrame:
    """``word, count`` over all lines, repeated lines included."""
    return explode_tokens(df, text).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_per_row(df: DataFrame, text: str, id_cols: Sequence[str]) -> DataFrame:
    """``id_cols, word, count``: token frequencies within each row."""
    ids = list(id_cols)
    return explode_tokens(df, text, ids).groupBy(*ids, "word").agg(F.count(F.lit(1)).alias("count"))


def word_count_by_content(df: DataFrame, text: str) -> DataFrame:
    """``line, word, count`` with identical line texts merged.

    Lines are first reduced to ``(line, copies)`` so a line repeated across
    many files is tokenized once; counts are multiplied back.
    """
    lines = df.filter(F.col(text).isNotNull()).groupBy(F.col(text).alias("line")).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    per = lines.select("line", "_copies", F.explode(tokens(F.col("line"))).alias("word"))
    return per.groupBy("line", "word").agg(
        (F.count(F.lit(1)) * F.first("_copies")).cast("long").alias("count")
    )


def term_count_per_row(df: DataFrame, text: str, term: str, out: str = "term_count") -> DataFrame:
    """``df`` plus the number of tokens of each row equal to ``term``
    (null for a null row).  A higher-order filter, no Python."""
    hits = F.size(F.filter(tokens(F.col(text)), lambda tok: tok == F.lit(term)))
    return df.withColumn(out, F.when(F.col(text).isNotNull(), hits.cast("long")))


def term_count_total(df: DataFrame, text: str, term: str) -> DataFrame:
    """One row, ``total``: occurrences of ``term`` over all rows; 0 if none."""
    counted = term_count_per_row(df, text, term, "_tc")
    return counted.agg(F.coalesce(F.sum("_tc"), F.lit(0)).cast("long").alias("total"))


def word_file_frequency(df: DataFrame, text: str, file_col: str) -> DataFrame:
    """``word, files, count``: files holding the token and its occurrences.

    Counting per ``(file, word)`` first makes the distinct-file count a
    plain count of pre-aggregated rows.
    """
    per_file = word_count_per_row(df, text, [file_col])
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("count").cast("long").alias("count")
    )


def top_words(counts: DataFrame, n: int) -> DataFrame:
    """``rank, word, count`` of the ``n`` most frequent tokens, ties by token
    in code-point order.  ``orderBy().limit()`` plans as a distributed top-k
    (each partition keeps n rows), so only n rows per partition move."""
    order = [F.col("count").desc(), F.col("word").asc()]
    best = counts.orderBy(*order).limit(n)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "count"
    )


def heavy_hitters(counts: DataFrame, share: float) -> DataFrame:
    """Tokens making up at least ``share`` of all occurrences, exact counts.

    The total is a scalar subquery over the same counts, evaluated once by
    Spark; nothing passes through Python."""
    total = counts.select(F.sum("count")).scalar()
    return counts.filter(F.col("count") >= total * F.lit(share)).select(
        "word", F.col("count").cast("long").alias("count_estimate")
    )


def collocations(df: DataFrame, text: str) -> DataFrame:
    """``word, next_word, count, lift`` for every two tokens that stand side by side in
    a row: how often they do, and how many times as often as if tokens were mixed at
    random among the pairs."""
    every = tokens(F.col(text))
    pairs = F.arrays_zip(F.slice(every, 1, F.size(every) - 1).alias("word"), F.slice(every, 2, F.size(every) - 1).alias("next_word"))
    found = df.filter(F.size(every) > 1).select(F.explode(pairs).alias("p")).select("p.word", "p.next_word")
    counts = materialize(found.groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("count")))
    first, second = (counts.groupBy(c).agg(F.sum("count").alias(f"_{c}")) for c in ("word", "next_word"))
    total = counts.select(F.sum("count").cast("double")).scalar()
    lift = F.col("count") * total / (F.col("_word").cast("double") * F.col("_next_word"))
    return counts.join(first, "word").join(second, "next_word").select("word", "next_word", "count", lift.alias("lift"))
