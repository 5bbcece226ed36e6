"""Language identification with character models.

Each language has an interpolated Kneser-Ney model of its characters (Chen and
Goodman, "An Empirical Study of Smoothing Techniques", 1998).  All models share
one table for each n-gram length: sorted n-gram hashes, and beside each hash its
log probability in every language, so one search serves all languages.  A text
goes to the language with the lowest cross-entropy per character.

A text is rejected if it has no letter, or if its cross-entropy lies above what
labelled texts of the language reach that its model has not learned from, by a margin
that shrinks with length.  With fewer than ``LEAST`` labelled texts, all are learned
from and the language accepts whatever is nearest to it.

Models learn from a bounded number of labelled texts (``SAMPLE`` a language,
picked by a hash of the text), which also bounds their size.  Letters are used
in lower case; each run of other characters counts as one space.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.words import mix
from runnel.sources.tables import materialize, read_table

ORDER = 5
#: Labelled texts a language learns from, at most about.
SAMPLE = 1000
#: From so many labelled texts on, one in ``SPARE`` is kept to set the limit.
LEAST, SPARE = 50, 5
UNKNOWN = "und"
_CHARS = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, other runs than letters as one 32, and where texts begin.
    A space stands before each text."""
    joined = "\n".join(["", *((t or "").lower().replace("\n", " ") for t in texts)])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    begins = codes == 10
    keep = letter | begins
    keep[1:] |= letter[:-1]
    codes = np.where(letter, codes, 32)[keep]
    return codes, np.append(np.flatnonzero(begins[keep]), len(codes))


def grams(codes: np.ndarray) -> list[np.ndarray]:
    """Hashes of the n-grams that end at each character, for n from 1 up."""
    value = mix(codes.astype(np.uint64) + np.uint64(1))
    out = [value]
    scale = np.ones(1, np.uint64)
    for n in range(1, ORDER):
        scale = scale * _BASE
        longer = out[-1].copy()
        longer[n:] += value[:-n] * scale
        out.append(longer)
    return out


def _text_blocks(texts: list[str | None]):
    first, size = 0, 0
    for k, t in enumerate(texts):
        size += len(t or "")
        if size >= _CHARS:
            yield first, k + 1
            first, size = k + 1, 0
    if first < len(texts):
        yield first, len(texts)


def _gram_batches(batches):
    """N-grams with the n-gram without their first character and without their last."""
    for batch in batches:
        langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for lang in sorted(set(langs)):
            own = [t for t, g in zip(texts, langs) if g == lang]
            for a, b in _text_blocks(own):
                codes, begins = characters(own[a:b])
                place = np.arange(len(codes)) - np.repeat(begins[:-1], np.diff(begins))
                found = grams(codes)
                for n in range(ORDER):
                    at = np.flatnonzero(place >= n)
                    gram, first, count = np.unique(found[n][at], return_index=True, return_counts=True)
                    at = at[first]
                    zero = np.zeros(len(at), np.uint64)
                    columns = [gram, found[n - 1][at] if n else zero, found[n - 1][at - 1] if n else zero]
                    arrays = [pa.array([lang] * len(at), pa.string()), pa.array([n] * len(at), pa.int64()), *(pa.array(c.view(np.int64)) for c in columns), pa.array(count)]
                    yield pa.RecordBatch.from_arrays(arrays, ["lang", "n", "gram", "shorter", "context", "times"])


class Models:
    """Log probabilities of n-grams and back-off weights of their contexts, for all languages."""

    def __init__(self, counted: pd.DataFrame):
        self.langs = sorted(counted["lang"].unique())
        self.probability: list[tuple[np.ndarray, np.ndarray]] = []
        self.backoff: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.uint64), np.zeros((0, len(self.langs)), np.float32))]
        self.limits = np.full((len(self.langs), 2), np.inf)
        counted = counted.astype({"gram": np.uint64, "shorter": np.uint64, "context": np.uint64})
        n_chars = counted.loc[counted["n"] == 0, "gram"].nunique() + 1
        lower = None
        for n in range(ORDER):
            own = counted[counted["n"] == n]
            all_grams, first = np.unique(own["gram"].to_numpy(), return_index=True)
            shorter, context = own["shorter"].to_numpy()[first], own["context"].to_numpy()[first]
            contexts = np.unique(context)
            table = np.zeros((len(all_grams), len(self.langs)), np.float32)
            weight = np.zeros((len(contexts), len(self.langs)), np.float32)
            for k, lang in enumerate(self.langs):
                mine = own[own["lang"] == lang]
                if n < ORDER - 1:  # count the characters seen before each n-gram, not its occurrences
                    longer = counted[(counted["n"] == n + 1) & (counted["lang"] == lang)]
                    seen, times = np.unique(longer["shorter"].to_numpy(), return_counts=True)
                else:
                    seen, times = mine["gram"].to_numpy(), mine["times"].to_numpy()
                count = np.zeros(len(all_grams))
                at = np.searchsorted(all_grams, seen)
                count[at] = times
                once, twice = (count == 1).sum(), (count == 2).sum()
                discount = once / (once + 2 * twice) if once else 0.5
                group = np.searchsorted(contexts, context)
                total = np.bincount(group, count, len(contexts))
                kinds = np.bincount(group, count > 0, len(contexts))
                left = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
                below = 1 / n_chars if n == 0 else 10.0 ** lower[k](shorter)
                share = np.maximum(count - discount, 0) / np.maximum(total[group], 1) + left[group] * below
                table[:, k], weight[:, k] = np.log10(share), np.log10(left)
            self.probability.append((all_grams, table))
            if n:
                self.backoff.append((contexts, weight))
            else:
                self.unseen = np.log10(10.0 ** weight[0] / n_chars) if len(weight) else np.zeros(len(self.langs))
            lower = [lambda grams, g=all_grams, t=table[:, k]: t[np.searchsorted(g, grams)] for k in range(len(self.langs))]

    @staticmethod
    def _rows(table: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(table):  # no text is as long as the n-gram
            return np.zeros(len(grams), np.int64), np.zeros(len(grams), bool)
        at = np.minimum(np.searchsorted(table, grams), len(table) - 1)
        return at, table[at] == grams

    def entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character in each language (log10), and the number of letters."""
        codes, begins = characters(texts)
        found = grams(codes)
        place = np.arange(len(codes)) - np.repeat(begins[:-1], np.diff(begins))
        score = np.zeros((len(codes), len(self.langs)), np.float32)
        left = np.flatnonzero(place > 0)
        for n in range(ORDER - 1, -1, -1):
            now = left[place[left] >= n]
            short = left[place[left] < n]
            at, there = self._rows(self.probability[n][0], found[n][now])
            score[now[there]] += self.probability[n][1][at[there]]
            missing = now[~there]
            if n and len(missing):
                at, there = self._rows(self.backoff[n][0], found[n - 1][missing - 1])
                score[missing[there]] += self.backoff[n][1][at[there]]
            elif len(missing):
                score[missing] += self.unseen
            left = np.concatenate([short, missing])
        owner = np.repeat(np.arange(len(texts)), np.diff(begins))
        total = np.stack([np.bincount(owner, -score[:, k], len(texts)) for k in range(len(self.langs))], axis=1)
        size = np.diff(begins) - 1
        return total / np.maximum(size, 1)[:, None], np.bincount(owner[codes != 32], minlength=len(texts))

    def calibrate(self, langs: np.ndarray, entropy: np.ndarray, size: np.ndarray) -> None:
        """Set each language's usual cross-entropy and its spread for one character."""
        for k, lang in enumerate(self.langs):
            own = (langs == lang) & (size > 0)
            if own.any():
                usual = np.average(entropy[own, k], weights=size[own])
                self.limits[k] = usual, np.max((entropy[own, k] - usual) * np.sqrt(size[own]), initial=0.1)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, probability among the languages, and whether the text is accepted."""
        entropy, size = self.entropy(texts)
        best = entropy.argmin(axis=1)
        low = entropy.min(axis=1)
        # texts are taken as far shorter than they are, as neighbouring characters depend on each other
        odds = 10.0 ** (-(entropy - low[:, None]) * np.sqrt(np.maximum(size, 1))[:, None])
        score = np.where(size > 0, 1 / odds.sum(axis=1), 0.0)
        usual, spread = self.limits[best].T
        accepted = (size > 0) & (low <= 1.5 * usual + 2 * spread / np.sqrt(np.maximum(size, 1)))
        return [self.langs[k] if n else UNKNOWN for k, n in zip(best, size)], score, accepted


def learn(labelled: DataFrame, lang: str = "lang", text: str = "text") -> Models | None:
    """Models of all labels of ``labelled``; None if no row has both a label and a text.
    All that reaches the driver comes from the sampled texts."""
    rows = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    chance = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE / n))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < chance[F.col("lang")] * (1 << 30)
    spare = F.col("lang").isin([lang for lang, n in sizes.items() if n >= LEAST]) & (F.pmod(F.hash("text"), F.lit(SPARE)) == 0)
    sample = materialize(rows.filter(drawn).withColumn("spare", spare))
    counted = sample.filter("not spare").drop("spare").mapInArrow(_gram_batches, "lang string, n long, gram long, shorter long, context long, times long")
    counted = counted.groupBy("lang", "n", "gram", "shorter", "context").agg(F.sum("times").alias("times"))
    table = counted.toArrow().to_pandas(strings_to_categorical=True, split_blocks=True, self_destruct=True)  # no Python object for each count
    if table.empty:
        return None
    for c in ("gram", "shorter", "context"):
        table[c] = table[c].to_numpy().view(np.uint64)
    models = Models(table)
    shared = sample.sparkSession.sparkContext.broadcast(models)

    def measure(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in _text_blocks(texts):
                entropy, size = shared.value.entropy(texts[a:b])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(list(entropy), pa.list_(pa.float64())), pa.array(size)], ["lang", "entropy", "size"])

    unseen = sample.filter("spare").drop("spare").mapInArrow(measure, "lang string, entropy array<double>, size long").toPandas()
    if len(unseen):
        models.calibrate(unseen["lang"].to_numpy(), np.stack(unseen["entropy"].to_numpy()), unseen["size"].to_numpy())
    return models


def identify(docs: DataFrame, models: Models | None, text: str = "text") -> DataFrame:
    """``doc`` (the row), ``lang_pred``, ``score`` and ``accepted`` for each row of ``docs``."""
    rows = docs.select(F.struct("*").alias("doc"), F.col(text).alias("text"))
    if models is None:
        return rows.select("doc", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in _text_blocks(texts):
                lang, score, accepted = shared.value.predict(texts[a:b])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(lang, pa.string()), pa.array(score), pa.array(accepted)], ["doc", "lang_pred", "score", "accepted"])

    schema = rows.select("doc", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted")).schema
    return rows.mapInArrow(predict, schema)


def _held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang").withColumn("held_out", _held_out())
    models = learn(docs.filter("not held_out"))
    return identify(docs.select("doc_id", "text", "held_out"), models).select("doc.doc_id", "doc.held_out", "lang_pred", "score", "accepted")


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """``docs`` without texts that are in none of the languages their labels name."""
    models = learn(docs.filter(~_held_out()))
    return identify(docs, models).filter("accepted").select("doc.*")
