"""Language-model scores from a hashed maximum-entropy model.

Words stand in classes within classes: eight, each of eight, and so on.  A
token's probability is the product of those of its classes, each among the eight
of the class around it, and of its share of its innermost class.  The outer
classes follow from a word's last letters, the inner ones from its hash, so every
word has them, seen before or not.

Each choice among eight is a softmax.  It begins with how often the classes occur
and adds the weights of what stands before: the last word, the last two, and the
word two places back.  Such a context has eight weights for each class
that it chooses within, in a hashed table.  The table grows with the square root
of the training text, as vocabularies do.  The share within an innermost class
comes from token counts with one added to each, and one left for words never
seen; so all probabilities add up to one.

The weights are trained in rounds.  In each, every task changes its own copy on
its share of the training text.  A weight's new value is the mean over the tasks
that met it, by how much they learned about it.  Token counts are looked up in
two ways: the most frequent words, a bounded number, are sent to all tasks; the
others are joined.

Words are separated by ASCII white space, with A-Z in lower case.  Each text
ends with one more token.  Null and empty texts are that token alone.  Repeated
rows are all learned from and all scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.words import NON_SPACE, blocks, mix, text_buffer, word_endings, word_hashes
from runnel.sources.tables import materialize, read_table

WAYS = 8
LEVELS = 5
CLASSES = WAYS**LEVELS
#: Contexts in the weight table for each square root of a training token.
GROWTH = 32
ROUNDS = 2
#: At most this many frequent words are sent to all tasks.
FREQUENT = 1 << 18
_RATE = np.float32(0.15)
_BATCH = 1 << 15
_END = np.uint64(0x5851F42D4C957F2D)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_NODE_HASH = mix(np.arange(1, 2 * WAYS ** (LEVELS - 1) + 1, dtype=np.uint64))


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes with an end after each text, their innermost classes, and where texts begin."""
    hashes, counts = word_hashes(data, offsets, NON_SPACE)
    begins = counts + np.arange(len(counts))
    place = np.arange(len(hashes)) + np.repeat(np.arange(len(counts) - 1), np.diff(counts))
    token = np.full(int(begins[-1]), _END, dtype=np.uint64)
    outer = np.zeros(len(token), dtype=np.uint64)
    token[place] = hashes
    outer[place] = mix(word_endings(data, offsets, NON_SPACE).astype(np.uint64))
    inner = np.uint64(CLASSES // WAYS**2)
    return token, (outer % np.uint64(WAYS**2) * inner + token % inner).astype(np.int64), begins


def contexts(token: np.ndarray, begins: np.ndarray) -> list[np.ndarray]:
    """Hashes of what stands before each token, one array for each kind of context."""
    place = np.arange(len(token)) - np.repeat(begins[:-1], np.diff(begins))
    back = [np.where(place >= k, np.roll(token, k), np.uint64(k)) for k in (1, 2)]
    return [mix(x) for x in (back[0], back[0] * np.uint64(3) + back[1], back[1] + np.uint64(7))]


def class_frequencies(n: np.ndarray) -> np.ndarray:
    """Log shares of the classes within each class, from what the innermost ones
    count.  A class on level ``k`` has the row of its number plus ``WAYS**k``."""
    out = np.zeros((2 * WAYS ** (LEVELS - 1), WAYS), dtype=np.float32)
    for level in range(LEVELS):
        inside = n.reshape(WAYS**level, WAYS, -1).sum(axis=2)
        out[WAYS**level : 2 * WAYS**level] = np.log(inside / inside.sum(axis=1, keepdims=True))
    return out


def choices(table: np.ndarray, frequencies: np.ndarray, context: list[np.ndarray], kind: np.ndarray):
    """For each level: the rows of the table that count, the chances of the eight classes, and the token's own."""
    shift = np.uint64(65 - len(table).bit_length())
    for level in range(LEVELS):
        inside = kind // WAYS ** (LEVELS - level) + WAYS**level
        salt = _NODE_HASH[inside]
        rows = [(((c ^ salt) * _ODD) >> shift).astype(np.int64) for c in context]
        chance = frequencies[inside]
        for r in rows:
            chance += table.take(r, axis=0)
        np.exp(np.clip(chance, -40, 40, out=chance), out=chance)
        chance /= np.einsum("ij->i", chance)[:, None]
        yield rows, chance, kind // WAYS ** (LEVELS - 1 - level) % WAYS


def log_chances(table: np.ndarray, frequencies: np.ndarray, context: list[np.ndarray], kind: np.ndarray) -> np.ndarray:
    """Log10 probabilities of the tokens' innermost classes."""
    out, every = np.zeros(len(kind)), np.arange(len(kind))
    for a in range(0, len(kind), _BATCH):
        some = slice(a, a + _BATCH)
        for _, chance, own in choices(table, frequencies, [c[some] for c in context], kind[some]):
            out[some] += np.log10(chance[every[: len(own)], own])
    return out


def improve(table: np.ndarray, squares: np.ndarray, frequencies: np.ndarray, context: list[np.ndarray], kind: np.ndarray) -> None:
    """One gradient step for a batch of tokens, scaled by each weight's past gradients."""
    gradient = np.zeros((WAYS, len(table)), dtype=np.float32)
    for rows, error, own in choices(table, frequencies, context, kind):
        np.negative(error, out=error)
        error[np.arange(len(own)), own] += 1
        for total, part in zip(gradient, np.ascontiguousarray(error.T)):
            for r in rows:
                np.add.at(total, r, part)
    gradient = gradient.T
    squares += gradient**2
    table += _RATE * gradient / np.sqrt(squares + 1)


def _token_blocks(batches, column: int):
    for batch in batches:
        data, offsets = text_buffer(batch.column(column))
        for a, b in blocks(offsets):
            yield batch.slice(a, b - a), *tokens(data, offsets[a : b + 1])


def _count_batches(batches):
    for _, token, kind, _ in _token_blocks(batches, 0):
        word, first, n = np.unique(token, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(kind[first]), pa.array(n)], ["word", "kind", "n"])


def token_counts(texts: DataFrame) -> DataFrame:
    """``word, kind, n``: how often each token occurs in a one-column table of texts."""
    counted = texts.mapInArrow(_count_batches, "word long, kind long, n long")
    return counted.groupBy("word", "kind").agg(F.sum("n").alias("n"))


def train(texts: DataFrame, frequencies: np.ndarray, size: int, rounds: int = ROUNDS) -> np.ndarray:
    """Weights of ``size`` contexts, a power of two, after ``rounds`` rounds, each over its own share of all texts."""
    table = np.zeros((size, WAYS), dtype=np.float32)
    context = texts.sparkSession.sparkContext
    parts = 32
    step = size // 2  # a step goes over the whole table, so it takes as many more tokens as that grows
    schema = "part long, place binary, weight binary, change binary"
    names = ["part", "place", "weight", "change"]

    def pack(part, place, weight, change):
        columns = [place.astype(np.int32), weight.astype(np.float32), change.astype(np.float16)]
        return pa.RecordBatch.from_arrays([pa.array([part]), *(pa.array([x.tobytes()], pa.binary()) for x in columns)], names)

    for k in range(rounds):
        shared = context.broadcast((table, frequencies))

        def learn(batches, shared=shared):
            before, frequencies = shared.value
            own, squares = before.copy(), np.zeros_like(before)
            for _, token, kind, begins in _token_blocks(batches, 0):
                found = contexts(token, begins)
                for a in range(0, len(token), step):
                    improve(own, squares, frequencies, [c[a : a + step] for c in found], kind[a : a + step])
            weight = squares.sum(axis=1)
            for part, place in enumerate(np.array_split(np.arange(size), parts)):
                place = place[weight[place] > 0]
                if len(place):
                    yield pack(part, place, weight[place], own[place] - before[place])

        def add(batches):
            total: dict[int, tuple] = {}
            for batch in batches:
                for part, *raw in zip(*(c.to_pylist() for c in batch.columns)):
                    place, weight, change = (np.frombuffer(x, t) for x, t in zip(raw, (np.int32, np.float32, np.float16)))
                    first = size // parts * part
                    weights, changes = total.setdefault(part, (np.zeros(size // parts), np.zeros((size // parts, WAYS))))
                    weights[place - first] += weight
                    changes[place - first] += weight[:, None] * change.reshape(-1, WAYS)
            for part, (weights, changes) in total.items():
                place = np.flatnonzero(weights)
                yield pack(part, place + size // parts * part, weights[place], changes[place] / weights[place, None])

        share = texts.filter(F.pmod(F.xxhash64(texts.columns[0]), F.lit(rounds)) == k)
        # Each task sends its changes of the whole table, so there are no more tasks than keep all cores busy.
        steps = share.coalesce(4 * context.defaultParallelism).mapInArrow(learn, schema).repartition(parts, "part").mapInArrow(add, schema)
        table = table.copy()
        for r in steps.collect():  # as large as the model
            table[np.frombuffer(r.place, np.int32)] += np.frombuffer(r.change, np.float16).reshape(-1, WAYS)
    return table


def score_documents(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the rows for which ``held_out`` is false and score all rows:
    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    ``base_score`` is that of single token counts, ``score`` that of the model;
    both are log10 probabilities of the whole text."""
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), held_out.alias("held_out"), F.col(text).alias("text"))
    known = rows.filter("not held_out").select("text")
    counts = materialize(token_counts(known))
    by_class = counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("n").alias("v")).toArrow()
    seen = np.ones(CLASSES)
    seen[np.asarray(by_class.column("kind"))] += np.asarray(by_class.column("n")) + np.asarray(by_class.column("v"))
    total, words = (int(np.asarray(by_class.column(c)).sum()) for c in ("n", "v"))
    head = counts.select("word", "n").filter(F.col("n") > _least_count(counts)).toArrow()
    frequencies = class_frequencies(seen)
    table = train(known, frequencies, 1 << max(10, round(np.log2(GROWTH * np.sqrt(total + 1)))))
    shared = spark.sparkContext.broadcast((table, frequencies, np.log10(seen), np.asarray(head.column("word")).copy(), np.asarray(head.column("n")).copy()))

    def score(batches):
        table, frequencies, within, frequent, often = shared.value
        order = np.argsort(frequent)
        frequent, often = frequent[order], np.log10(often[order] + 1.0)
        for batch, token, kind, begins in _token_blocks(batches, 2):
            docs = len(begins) - 1
            owner = np.repeat(np.arange(docs), np.diff(begins))
            chance = log_chances(table, frequencies, contexts(token, begins), kind)
            model = np.bincount(owner, chance - within[kind], docs)
            token = token.view(np.int64)
            at = np.minimum(np.searchsorted(frequent, token), max(len(frequent) - 1, 0))
            there = frequent[at] == token if len(frequent) else np.zeros(len(token), bool)
            share = np.bincount(owner[there], often[at[there]], docs)
            rest = [pa.array(x, pa.int32()) for x in (np.append(0, np.cumsum(np.bincount(owner[~there], minlength=docs))),)]
            columns = [batch.column(0), batch.column(1), pa.array(np.diff(begins)), pa.array(np.bincount(owner[there], minlength=docs)), pa.array(share), pa.array(model), pa.ListArray.from_arrays(rest[0], pa.array(token[~there]))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "share", "model", "rare"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, share double, model double, rare array<long>"
    scored = materialize(rows.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.count("n").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_share"))
    known_share = F.col("share") + F.coalesce("more_share", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (known_share - F.col("n_tokens") * float(np.log10(total + words + 1))).alias("base_score"),
        (known_share + F.col("model")).alias("score"),
    )


def _least_count(counts: DataFrame) -> int:
    """The smallest count that at most ``FREQUENT`` words exceed."""
    by_size = F.floor(F.log2("n") * 8).alias("size")
    sizes = counts.groupBy(by_size).agg(F.count("n").alias("words"), F.max("n").alias("most")).orderBy(F.desc("size")).collect()
    seen = 0
    for r in sizes:
        seen += r.words
        if seen > FREQUENT:
            return r.most
    return 0


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is under a model of six sevenths of them."""
    docs = read_table(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_documents(docs, held_out)
