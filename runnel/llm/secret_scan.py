"""Secrets in documents, told apart by how many owners share them.

Patterns find candidates: assigned passwords and keys, access keys, long
hexadecimal strings, private key blocks, signed web tokens and service tokens.
A value that stands in documents of many owners has been copied from a manual or
an example; one that stands with a single owner looks live.  So the hashes of all
values are counted over the whole corpus, by distinct repository and owner.

Each kind is matched from left to right without overlaps.  Null and empty texts
have no secrets.  Rows without an owner count as owned by the same unknown one.
Repeated rows are reported each, and count once for their repository.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.sources.tables import materialize, read_table

#: Name, pattern, group with the value, least length of the value.
KINDS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
    ("private", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+(?:-----END [A-Z ]*PRIVATE KEY-----)?"), 0, 64),
    ("web", re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"), 0, 30),
    ("service", re.compile(r"(?:gh[pousr]_|xox[abprs]-|glpat-|sk_live_)[A-Za-z0-9_-]{16,}"), 0, 20),
)
#: Texts in which no pattern can match are passed over.
_HINT = r"(?i)passw|secret|token|api_?key|AKIA|[0-9a-f]{16}|PRIVATE KEY|eyJ|gh[pousr]_|xox|glpat|sk_live"
BASE = ("assign", "access", "hex")
#: A value with this many owners or more is an example.
OWNERS = 3
MARK = "<secret>"
_SPANS = "array<struct<first: long, end: long, kind: string, rank: int, cut_first: long, cut_end: long, value: string>>"


def find_spans(text: str) -> list[dict]:
    """All spans of ``text`` in order.  ``cut_first`` and ``cut_end`` bound the
    value, joined with those it overlaps."""
    spans = []
    for rank, (kind, pattern, group, least) in enumerate(KINDS):
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                spans.append({"first": m.start(), "end": m.end(), "kind": kind, "rank": rank, "cut_first": m.start(group), "cut_end": m.end(group), "value": m[group]})
    spans.sort(key=lambda s: (s["first"], s["rank"]))
    joined: list[dict] = []
    for s in sorted(spans, key=lambda s: s["cut_first"]):
        if joined and s["cut_first"] < joined[-1]["cut_end"]:
            end = max(s["cut_end"], joined[-1]["cut_end"])
            joined = [x for x in joined if x["cut_first"] == joined[-1]["cut_first"]] + [s]
            for x in joined:
                x["cut_first"], x["cut_end"] = joined[0]["cut_first"], end
        else:
            joined = [s]
    return spans


def _scan_batches(batches):
    for batch in batches:
        texts = pc.fill_null(batch.column("text"), "")
        hinted = np.flatnonzero(np.asarray(pc.match_substring_regex(texts, _HINT)))
        spans: list[list[dict]] = [[]] * len(texts)
        for k in hinted:
            spans[k] = find_spans(texts[int(k)].as_py())
        kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("rank", pa.int32()), ("cut_first", pa.int64()), ("cut_end", pa.int64()), ("value", pa.string())]))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("repository"), batch.column("owner"), batch.column("text_key"), pa.array(spans, kind)], ["id", "repository", "owner", "text_key", "spans"])


def scan(docs: DataFrame, repository: Column, owner: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, text_key, spans`` for each row of ``docs``.  Each span tells how
    many repositories and owners have its value, and whether it looks live."""
    rows = docs.select(
        F.col(doc_id).alias("id"), repository.cast("string").alias("repository"), owner.cast("string").alias("owner"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text")
    )
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(_scan_batches, f"id {kind}, repository string, owner string, text_key long, spans {_SPANS}")
    hashed = F.transform("spans", lambda s: s.withField("value", F.sha2(s["value"], 256)))
    found = materialize(found.withColumn("spans", hashed).withColumn("row", F.monotonically_increasing_id()))
    each = found.select("row", "repository", "owner", F.explode("spans").alias("span")).withColumn("value", F.col("span.value"))
    held = each.select("value", "repository", "owner").distinct()
    by_owner = held.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("n"))
    spread = materialize(by_owner.groupBy("value").agg(F.sum("n").alias("repositories"), F.count(F.lit(1)).alias("owners")))
    judged = F.struct("span.first", "span.rank", "span.end", "span.kind", "span.cut_first", "span.cut_end", "repositories", "owners", (F.col("owners") < OWNERS).alias("live"))
    spans = each.join(spread, "value").groupBy("row").agg(F.array_sort(F.collect_list(judged)).alias("judged"))
    return found.join(spans, "row", "left").select("id", "text_key", F.coalesce("judged", F.array()).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["end"])), ",")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of each document; sources are the owners, their documents the places."""
    spans = F.col("spans")
    known = F.filter(spans, lambda s: s["kind"].isin(*BASE))
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan(read_table(spark, base, "documents"), F.col("doc_id"), F.col("source")).select(
        F.col("id").alias("doc_id"),
        *(count(kind) for kind in BASE),
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
        _listed(F.filter(spans, lambda s: s["live"])).alias("live_spans"),
    )


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with :data:`MARK` in place of every value that looks live.
    Every document stays; ``n_chars`` follows the text."""
    found = scan(docs, F.col("doc_id"), F.col("source"))
    live = F.array_distinct(F.transform(F.filter("spans", lambda s: s["live"]), lambda s: F.struct(s["cut_first"].alias("first"), s["cut_end"].alias("end"))))
    cuts = materialize(found.select("id", "text_key", F.reverse(F.array_sort(live)).alias("cuts")).filter(F.size("cuts") > 0).distinct())
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"))
    joined = rows.join(cuts, rows["id"].eqNullSafe(cuts["id"]) & (rows["text_key"] == cuts["text_key"]), "left")
    cut = F.expr(f"aggregate(cuts, doc.text, (t, c) -> concat(substring(t, 1, int(c.first)), '{MARK}', substring(t, int(c.end) + 1)))")
    text = F.when(F.col("cuts").isNull(), F.col("doc.text")).otherwise(cut)
    changed = {"text": text} | ({"n_chars": F.when(F.col("cuts").isNull(), F.col("doc.n_chars")).otherwise(F.length(cut))} if "n_chars" in docs.columns else {})
    return joined.select(*(changed.get(c, F.col("doc")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))
