"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from rainfare.llm import near_duplicates
from rainfare.llm.components import connected_components


def shingles(text, width):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1)))


def brute_groups(texts, width):
    sets = {d: shingles(t, width) for d, t in texts.items()}
    group = {d: d for d in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if group[a] != group[b] and sets[a] and sets[b]:
                common = len(sets[a] & sets[b])
                if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                    low, high = sorted((group[a], group[b]))
                    group = {d: low if g == high else g for d, g in group.items()}
    return {(d, len(sets[d]), group[d], group[d] == d) for d in ids}


def test_groups_match_all_pairs(spark, corpora):
    folder = corpora[0]
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    actual = {tuple(r) for r in near_duplicates.near_duplicates_from_tables(spark, folder).collect()}
    assert actual == brute_groups(texts, 2)
    assert any(not kept for *_, kept in actual)


def test_large_family_is_compared_in_blocks(spark, documents, monkeypatch):
    """Texts are made up: one text with a growing number of words changed."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 25)
    rng = random.Random(3)
    base = [f"w{rng.randrange(10**6)}" for _ in range(120)]
    texts = {}
    for d in range(150):
        words = list(base)
        for _ in range(rng.randrange(16)):
            words[rng.randrange(120)] = f"x{rng.randrange(10**6)}"
        texts[d] = " ".join(words)
    groups = near_duplicates.near_duplicate_groups(documents(list(texts.items())), width=2)
    actual = {(r.doc_id, r.n_shingles, r.component_id, r.doc_id == r.component_id) for r in groups.collect()}
    assert actual == brute_groups(texts, 2)


def test_odd_rows(documents):
    text = "one two three four five six seven"
    rows = [(1, None), (2, ""), (3, text), (3, text), (4, text.upper()), (5, "one"), (6, " One\n"), (None, text)]
    docs = documents(rows, {"signature": 1, "id": 2, "family": "x", "bucket": 3})
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 2, 3, 3, 5, None]
    assert near_duplicates.without_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (200, 200)]
    random.Random(1).shuffle(chain)
    found = dict(connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect())
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}
