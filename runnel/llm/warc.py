"""Web archives with one Zstandard frame for each record.

An archive begins with a skippable frame that holds a dictionary trained on the
records' own kind of text; each record follows in a frame of its own, so a reader
can start at any record.  Of pages with equal content only that with the largest
id is stored whole; the others are ``revisit`` records that refer to it.

Spark's text writer writes the archives, to any store that Spark reaches and with
its guarantees after lost executors.  An empty skippable frame stands where it
would put line breaks; readers pass over it.

Null pages have empty content.  Repeated rows are written each; if they have the
largest id, each is stored whole.  The reader checks versions, lengths and
digests and reports a broken record in its ``problem`` column.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.sources.tables import materialize, read_table, scratch_path

#: Pages and bytes of each page that the dictionary is trained on, at most.
SAMPLE, SAMPLE_BYTES = 500, 20_000
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
_DICTIONARY_FRAME = 0x184D2A5D
_SKIPPABLE = range(0x184D2A50, 0x184D2A60)
_GAP = struct.pack("<II", _SKIPPABLE[0], 0)
_VERSION = b"WARC/1.1"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FEED = 1 << 14


def train_dictionary(pages: DataFrame, html: str = "html") -> bytes:
    """A dictionary for such pages; empty if there are too few to learn from."""
    sample = pages.select(F.substring(html, 1, SAMPLE_BYTES // 4)).filter(F.length(html) > 0).limit(SAMPLE).collect()
    texts = [r[0].encode() for r in sample]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:
        return b""


def record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """A response record, or a revisit record where ``refers_to`` names a page."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": None if url is None else "".join(c if c.isprintable() and c != " " else "%%%02X" % ord(c) for c in url),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return _VERSION + b"\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, date: str, least_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) to archives in the new folder ``path``.
    Pages with less content than ``least_bytes`` are all stored whole."""
    trained = train_dictionary(pages)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    size = F.octet_length("html")
    whole = materialize(rows.filter(size >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("whole")))
    refers = F.when((size >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("whole")), F.col("whole")).alias("refers_to")
    rows = rows.join(whole, "digest", "left").select("page_id", "url", "html", "digest", refers)

    def write(batches):
        packer = zstandard.ZstdCompressor(LEVEL, dict_data=zstandard.ZstdCompressionDict(trained) if trained else None, write_checksum=True)
        opened = not trained
        for batch in batches:
            frames = [] if opened else [struct.pack("<II", _DICTIONARY_FRAME, len(trained)) + trained]
            opened = True
            for page_id, url, html, digest, refers_to in zip(*batch.columns):
                name = base64.b32encode(bytes.fromhex(digest.as_py())).decode()
                frames.append(packer.compress(record(page_id.as_py(), url.as_py(), html.as_buffer().to_pybytes(), name, refers_to.as_py(), date)))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["value"])

    values = rows.mapInArrow(write, "value binary").select(F.col("value").cast("string"))
    values.write.option("encoding", "ISO-8859-1").option("lineSep", _GAP.decode("latin-1")).text(path)


def frames(content: memoryview) -> Iterator[bytes]:
    """The records of an archive, one for each frame."""
    reader, at = zstandard.ZstdDecompressor(), 0
    while at < len(content):
        if len(content) - at < 8:
            raise ValueError("the archive ends within a frame")
        magic, size = struct.unpack_from("<II", content, at)
        if magic in _SKIPPABLE:
            if magic == _DICTIONARY_FRAME and at == 0:
                held = bytes(content[8 : 8 + size])
                if held[:4] == b"\x28\xb5\x2f\xfd":  # the dictionary may be compressed itself
                    held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
            at += 8 + size
            continue
        one, parts = reader.decompressobj(), []
        while not one.eof:
            if at >= len(content):
                raise ValueError("the archive ends within a frame")
            fed = content[at : at + _FEED]
            parts.append(one.decompress(fed))
            at += len(fed)
        at -= len(one.unused_data)
        yield b"".join(parts)


def parse(raw: bytes) -> dict:
    """Fields of a record; ``problem`` names what is wrong with it, if anything."""
    out = dict.fromkeys(("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload", "problem"))
    head, _, rest = raw.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    fields = {k.decode().lower(): v.strip().decode() for k, _, v in (line.partition(b":") for line in lines)}
    missing = [k for k in ("warc-type", "warc-record-id", "warc-date", "content-length") if k not in fields]
    if not version.startswith(b"WARC/1.") or missing:
        return out | {"problem": f"no record of version 1 or no {', '.join(missing)}"}
    number = lambda name: fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
    page, refers = number("warc-record-id"), number("warc-refers-to")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    sizes = [int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    out |= {"page_id": int(page) if page.lstrip("-").isdigit() else None, "refers_to": int(refers) if refers.lstrip("-").isdigit() else None}
    out |= {"record_type": fields["warc-type"], "payload_digest": digest, "payload_bytes": sizes[0] if sizes else None, "url": fields.get("warc-target-uri"), "payload": payload}
    if rest[-4:] != b"\r\n\r\n" or int(fields["content-length"]) != len(rest) - 4:
        out["problem"] = "the content is not as long as its header says"
    elif fields["warc-type"] == "response" and (sizes != [len(payload)] or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        out["problem"] = "the payload does not match its length or digest"
    return out


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record: ``page_id, payload_bytes, payload_digest,
    record_type, refers_to, url, payload, problem``.  Where a frame is broken,
    the rest of its archive is reported as one row with the problem alone."""
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary, problem string"
    kinds = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t]) for n, t in (x.split() for x in schema.split(", "))])

    def read(batches):
        for batch in batches:
            for content in batch.column(0):
                rows, found = [], frames(memoryview(content.as_buffer()))
                while True:
                    try:
                        rows.append(parse(next(found)))
                    except StopIteration:
                        break
                    except (ValueError, zstandard.ZstdError) as e:
                        rows.append({"problem": str(e)})
                        break
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, kinds)

    return spark.read.format("binaryFile").load(path).filter("length > 0").select("content").mapInArrow(read, schema)


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages and list the records read back."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, base, "pages"), path, "2000-01-01T00:00:00Z")
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")
