"""Repeated passages against a search through all strings."""

from __future__ import annotations

import hashlib
import random

from rainfare.llm import repeats


def brute(texts):
    seen, out = set(), set()
    for d, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            piece = data[i : i + 100]
            if piece in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(piece)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and not before for before, g in zip(b"\0" + gone, gone))
        out.add((d, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def test_stored_documents(spark, corpora):
    for folder in corpora:
        texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
        actual = {tuple(r) for r in repeats.repeated_passages_from_tables(spark, folder).collect()}
        assert actual == brute(texts)


def test_edges_and_periodic_texts(spark, documents, tmp_path):
    """Made-up texts: a passage with changes at odd places, periods, and lengths around the limit."""
    rng = random.Random(4)
    base = "".join(rng.choice("abcdé ") for _ in range(600))
    texts = [base, base[:99], base[:100], base[50:149] + "x" + base[150:400], "ab" * 200, "z" * 101, None, "", base[300:] + base]
    texts += [base[: (p := rng.randrange(600))] + "?" + base[p:] for _ in range(30)]
    documents(list(enumerate(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    actual = {tuple(r) for r in repeats.repeated_passages_from_tables(spark, str(tmp_path)).collect()}
    assert actual == brute(dict(enumerate(texts)))


def test_any_split_of_the_order_is_right(spark, documents, tmp_path):
    """Made-up texts that mostly share one passage, over so many tasks that it spans several."""
    rng = random.Random(6)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(220))
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randrange(60))) + passage[rng.randrange(3) :] for _ in range(300)]
    documents(list(enumerate(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    for name, value in (("spark.sql.shuffle.partitions", "40"), ("spark.sql.adaptive.enabled", "false")):
        spark.conf.set(name, value)
    try:
        actual = {tuple(r) for r in repeats.repeated_passages_from_tables(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert actual == brute(dict(enumerate(texts)))


def test_odd_rows(documents):
    text = "".join(map(str, range(100)))
    docs = documents([(1, text), (1, text), (None, text), (2, text)], {"low": 1, "ranges": 2, "at": 3})
    found = {r.doc_id for r in repeats.repeated_ranges(docs).collect()}
    assert found == {1, 2}
    assert repeats.repeated_ranges(docs.limit(0)).count() == 0
