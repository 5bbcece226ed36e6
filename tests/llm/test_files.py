"""Everything written is read back and compared."""

import base64
import hashlib
import os
import zlib

import numpy as np
import pytest
from rows import documents, odd_texts
from tokenizers import Tokenizer

from runnel.llm import packing, token_files, warc

SPACED = ["a  b", "\n\nx\n", " lead", "trail ", "x \ny", "a\tb c", "it's  \n\n go", "a\x00b", "#1 ## ", "日本語 x 12", "Été, ÉTÉ! \x1c"]


def ids(path, text, end):
    return np.array(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [end], "<u4")


def test_packed_pieces_hold_every_token_once(spark):
    texts = odd_texts() + SPACED
    rows = packing.pack(documents(spark, texts), packing.tokenizer_file()).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [a for a, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= packing.LENGTH
    for k, text in enumerate(texts):
        own, at = ids(packing.tokenizer_file(), text, packing.END), 0
        for r in sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(own), zlib.crc32(own[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(own)


def test_best_fit_takes_the_tightest_room():
    where, offset = packing.best_fit(np.array([7, 6, 3, 3, 1]), 10)
    assert where.tolist() == [0, 1, 0, 1, 1] and offset.tolist() == [0, 0, 7, 6, 9]


def test_token_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 50_000)
    texts, path, name = odd_texts() + SPACED, str(tmp_path / "ids"), token_files.tokenizer_file()
    token_files.write_files(documents(spark, texts).repartition(5), path, name)
    found, at = {r.doc_id: r for r in token_files.read_files(spark, path, name).collect()}, 0
    for k, text in enumerate(texts):
        own = ids(name, text, token_files.END)
        assert (found[k].start, found[k].n_tokens, found[k].ids_crc32) == (at, len(own), zlib.crc32(own.tobytes()))
        at += len(own)
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-") and os.path.getsize(f"{path}/{f}"))
    assert len(parts) > 1
    mapped, doc_ids, ends = token_files.open_file(f"{path}/{parts[0]}", np.dtype("<u2"))
    assert doc_ids[0] == 0 and mapped[: ends[0]].tolist() == ids(name, texts[0], token_files.END).tolist()


def test_archives(spark, tmp_path):
    html = ["<p>a</p>" * 50, None, "", "é" * 9000, "<p>a</p>" * 50, *(f"<html><p>page {k} of many</p></html>" * 9 for k in range(60))]
    pages = spark.createDataFrame([(k, None if k == 3 else f"http://x/{k} y\r\n", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"), "2020-01-01T00:00:00Z")
    found = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(found) == len(html)
    for k, text in enumerate(html):
        raw = (text or "").encode()
        last = max(i for i, h in enumerate(html) if (h or "") == (text or ""))
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        expected = (len(raw), digest, "response", None) if k == last else (len(raw), digest, "revisit", last)
        assert tuple(found[k][1:5]) == expected and found[k].problem is None
        assert k != last or bytes(found[k].payload) == raw


def test_broken_archives_are_reported():
    good = warc.record(1, "u", b"abc", base64.b32encode(hashlib.sha1(b"abc").digest()).decode(), None, "d")
    assert warc.parse(good)["problem"] is None
    assert "length" in warc.parse(good.replace(b"abc", b"abd"))["problem"]
    assert "long" in warc.parse(good[:-5] + b"\r\n\r\n")["problem"]
    with pytest.raises(ValueError):
        list(warc.frames(memoryview(b"\x28\xb5\x2f\xfd")))
