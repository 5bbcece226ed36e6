"""Token ids in flat binary files for training jobs.

A file holds unsigned integers, two or four bytes each, least byte first, as
small as the vocabulary allows: the ids of document after document, in order of
their ids, each closed by the end token.  Behind them, as 64-bit integers, stand
the documents' ids, the offsets at which they end, and the number of documents.
Files can be memory-mapped (:func:`open_file`); where a file begins in the whole
corpus is the sum of the files before it.

Spark's text writer writes the files, to any store that Spark reaches and with
its guarantees after lost executors.  A row is a document without its end
token, which takes the part of the line break.

Null and empty texts are the end token alone.  Repeated rows are all written.
Rows without an id come first.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.llm.encoding import encoded_blocks, encoder
from runnel.sources.tables import materialize, read_table, scratch_path

END = 2
#: Text that goes to one file, about.
FILE_BYTES = 24 << 20
_NO_ID = np.iinfo(np.int64).min


def _width(tokenizer: str) -> np.dtype:
    return np.dtype("<u2" if encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else "<u4")


def write_files(docs: DataFrame, path: str, tokenizer: str, end: int = END, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the token files of ``docs`` to the new folder ``path``."""
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width = _width(tokenizer)
    close = np.array([end], width).tobytes()

    def write(batches):
        names, sizes = [], []
        for part, ids, begins in encoded_blocks(batches, tokenizer, end):
            raw = ids.astype(width).tobytes()
            at = (begins * width.itemsize).tolist()
            names.append(np.asarray(part.column("doc_id").fill_null(_NO_ID)))
            sizes.append(np.diff(begins))
            yield pa.RecordBatch.from_arrays([pa.array([raw[a : b - len(close)] for a, b in zip(at, at[1:])], pa.binary())], ["value"])
        if names:
            tail = np.concatenate([*names, np.cumsum(np.concatenate(sizes)), [sum(map(len, sizes))]]).astype("<i8")
            yield pa.RecordBatch.from_arrays([pa.array([tail.tobytes()], pa.binary())], ["value"])

    ordered = rows.repartitionByRange(int(size // FILE_BYTES) + 1, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    values = ordered.mapInArrow(write, "value binary").select(F.col("value").cast("string"))
    values.write.option("encoding", "ISO-8859-1").option("lineSep", close.decode("latin-1")).text(path)


def read_file(content, width: np.dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, the documents' ids and where each ends, as views of a file's bytes."""
    last = len(content) - width.itemsize
    n = int(np.frombuffer(content, "<i8", 1, last - 8)[0])
    doc_ids, ends = np.frombuffer(content, "<i8", 2 * n, last - 8 - 16 * n).reshape(2, n)
    return np.frombuffer(content, width, int(ends[-1])), doc_ids, ends


def open_file(path: str, width: np.dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`read_file`, of a local file that is mapped, not read."""
    return read_file(np.memmap(path, np.uint8, "r"), width)


def read_files(spark: SparkSession, path: str, tokenizer: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document in the files at
    ``path``; ``start`` counts the ids of all documents before it."""
    width = _width(tokenizer)

    def read(batches):
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                ids, doc_ids, ends = read_file(content.as_buffer(), width)
                starts = np.append(0, ends[:-1])
                crc = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [pa.array([name.as_py()] * len(ends)), pa.array(doc_ids, mask=doc_ids == _NO_ID), pa.array(starts), pa.array(ends - starts), pa.array(crc, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["file", "doc_id", "start", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").load(path).filter("length > 0")
    part = F.regexp_extract("path", r"part-(\d+)", 1).alias("file")
    found = materialize(files.select(part, "content").mapInArrow(read, "file string, doc_id long, start long, n_tokens long, ids_crc32 long"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    bases = found.groupBy("file").agg(F.sum("n_tokens").alias("n")).select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return found.join(bases, "file").select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write the token files of all documents and list what they hold."""
    path = scratch_path(spark, "token-files")
    write_files(read_table(spark, base, "documents"), path, tokenizer_file())
    return read_files(spark, path, tokenizer_file())
