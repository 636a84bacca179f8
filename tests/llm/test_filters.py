"""Quality, repeated lines, benchmark passages and the mixture, against plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rainfare.llm import contamination, lines, mixture, quality

#: Names that the operations use inside; documents may have such columns of their own.
CLASHES = {"doc": 1, "text_hash": "x", "keep": 2, "words": "w", "size": 3, "times": 4, "place": 5, "score": 6, "n_lines": 7}


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def texts_of(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


# Repeated lines


def brute_lines(texts):
    keyed = {d: [re.sub(r"^[ \t-\r]+|[ \t-\r]+$", "", x) for x in t.split("\n")] for d, t in texts.items()}
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    keyed = {d: [k.translate(upper) for k in ks] for d, ks in keyed.items()}
    holders = defaultdict(set)
    for d, ks in keyed.items():
        for k in ks:
            if len(k) >= 20:
                holders[k].add(d)
    out = set()
    for d, t in texts.items():
        split = t.split("\n")
        kept = [x for x, k in zip(split, keyed[d]) if len(holders[k]) < 3 or d == max(holders[k])]
        digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
        out.add((d, len(split), len(split) - len(kept), digest))
    return out


def test_lines_match_brute_force(spark, corpora):
    for folder in corpora:
        expected = brute_lines(texts_of(spark, folder))
        actual = lines.repeated_lines_from_tables(spark, folder).select("doc_id", "n_lines", "n_dropped", "kept_sha256")
        assert set(rows_of(actual)) == expected


def test_line_shared_by_most_documents_spans_partitions(spark, documents):
    common = "This line is in nearly every document"
    rows = [(i, f"own line number {i} of this text\n{common}\n  {common.upper()} ") for i in range(400)]
    # A few rows to a partition, so that the shared line fills many of them.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        kept = dict(lines.without_repeated_lines(documents(rows)).select("doc_id", "text").collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert kept.pop(399) == rows[399][1]
    assert all(text == f"own line number {i} of this text" for i, text in kept.items())


def test_lines_keep_rows_columns_and_odd_texts(documents):
    shared = "a line of more than twenty characters"
    docs = documents([(1, None), (2, ""), (3, shared), (3, shared), (4, shared), (5, f"{shared}\nx"), (None, shared)], CLASHES)
    out = lines.without_repeated_lines(docs)
    assert out.columns == docs.columns
    got = sorted(((r.doc_id, r.text, r.n_chars) for r in out.collect()), key=str)
    assert got == sorted(
        [(1, None, None), (2, "", 0), (3, "", 0), (3, "", 0), (4, "", 0), (5, f"{shared}\nx", 39), (None, "", 0)], key=str
    )
    assert lines.without_repeated_lines(docs.limit(0)).count() == 0


# Benchmark passages


def brute_hits(texts, items):
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    def words(t):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").translate(upper))

    windows = defaultdict(set)
    for item, t in items:
        w = words(t)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[i : i + n])].add(str(item))
    out = set()
    for d, t in texts.items():
        w, hit, found = words(t), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.add((d, len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w)))
    return out


def test_contamination_matches_brute_force(spark, corpora):
    for folder in corpora:
        items = rows_of(spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text"))
        expected = brute_hits(texts_of(spark, folder), items)
        assert any(row[5] for row in expected)
        assert set(rows_of(contamination.benchmark_contamination_from_tables(spark, folder))) == expected


def test_short_items_and_odd_texts(spark, documents):
    benchmark = spark.createDataFrame(
        [(7, "Red green"), (8, None), (9, "--"), (10, "Été is here")], "item_id bigint, text string"
    )
    docs = documents([None, "", "a RED, green b red", "été is here", "red\ngreen", (None, "red green")], CLASHES)
    hits = {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in contamination.benchmark_hits(docs, benchmark).collect()}
    assert hits == {
        (0, 0, 0, ()), (1, 0, 0, ()), (2, 5, 2, ("7",)), (3, 3, 0, ()), (4, 2, 2, ("7",)), (None, 2, 2, ("7",)),
    }
    clean = contamination.without_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {0, 1, 3}
    assert contamination.without_contaminated(docs, benchmark.limit(0)).count() == 6
    assert contamination.without_contaminated(docs.limit(0), benchmark).count() == 0


# Mixture


def brute_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > 3 * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in open_}
        target |= {s: 3.0 * sizes[s] for s in over}
        left -= sum(target[s] for s in over)
        open_ -= over
    return target


@pytest.mark.parametrize(
    "sizes",
    [{"a": 10, "b": 1000, "c": 5000, None: 20}, {"a": 100}, {"a": 0, "b": 7, "c": 0}, {"a": 5, "b": 4, "c": 900, "d": 1, "e": 3}],
)
def test_targets_match_repeated_sharing(spark, sizes):
    table = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, source_size bigint")
    got = {r.source: r.target for r in mixture.source_targets(table).collect()}
    assert got == pytest.approx(brute_targets(sizes))


def test_mixture_reaches_targets(spark, corpora):
    folder = corpora[1]
    out = mixture.source_mixture_from_tables(spark, folder)
    again = mixture.source_mixture_from_tables(spark, folder)
    assert set(rows_of(out)) == set(rows_of(again))
    source = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    rows = out.join(source, "doc_id").collect()
    assert len(rows) == source.count()
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len(re.findall("[^\x20\x09-\x0d]+", r.text))
        assert 0 <= r.taken <= 3 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r["size"])
    targets = brute_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
    assert all(abs(taken[s] - targets[s]) <= largest[s] / 2 + 1e-6 for s in sizes)


def test_mixture_interleaves_and_keeps_columns(documents):
    rows = [(i, "one two three four", "a" if i < 100 else "b") for i in range(300)] + [(None, None, None), (5, "", "a")]
    docs = documents(rows, CLASHES)
    out = mixture.mixture(docs)
    assert out.columns == docs.columns
    order = [r.source for r in out.collect()]
    assert None not in order
    # The weights are 5 to 2, at every point of the mixture.
    for n in (70, 140, 280):
        assert order[:n].count("a") / n == pytest.approx(5 / 7, abs=0.03)
    assert mixture.mixture(docs.limit(0)).count() == 0


# Quality


def test_quality_finds_held_out_labels(spark, corpora):
    folder = corpora[1]
    scores = quality.quality_scores_from_tables(spark, folder)
    assert scores.count() == len(texts_of(spark, folder))
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    tested = scores.where("held_out").join(labels, "doc_id").collect()
    right = sum(r.predicted == r.quality for r in tested)
    assert len(tested) > 50 and right / len(tested) > 0.97
    assert all(0 <= r.score <= 1 for r in tested)


def test_quality_of_odd_texts_and_without_labels(spark, documents):
    docs = documents([None, "", "word " * 100_000, (None, "A plain sentence."), (4, "x"), (4, "x")], CLASHES)
    labels = spark.createDataFrame([(4, None), (None, 1), (99, 0)], "doc_id bigint, quality int")
    kept = quality.without_low_quality(docs, labels)
    assert kept.columns == docs.columns
    assert kept.count() == 6
    good, junk = "A plain sentence, as people write it. ", "!!! ### "
    training = documents([(i, (good if i % 2 else junk) * (i + 1)) for i in range(60)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id bigint, quality int")
    model = quality.learn_quality(training, labels)
    assert model.rules
    kept = quality.without_low_quality(training, labels).select(F.col("doc_id") % 2).distinct().collect()
    assert [tuple(r) for r in kept] == [(1,)]
