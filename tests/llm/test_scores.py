"""Token counts, toxicity, embeddings and the language model on small rows, odd ones included."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from rainfare.llm import language_model, token_counts, toxicity, vectors
from rainfare.llm.common import text_bytes


def test_spliced_chunks_count_like_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    processor, _ = token_counts.load_model(model)
    rng = random.Random(0)
    for _ in range(300):
        text = "".join(rng.choice("ab  c\n▁é\t.漢") for _ in range(rng.randrange(1, 400)))
        assert token_counts.count_long(model, text, chunk=40, overlap=4) == len(processor.encode(text))


def test_insults_weigh_by_clause():
    lexer = toxicity.Lexer(toxicity.Lexicon(frozenset([b"idiot"])))
    plain, aimed, negated = (toxicity.evidence(t, lexer)[0] for t in (b"an idiot.", b"you idiot.", b"not an idiot."))
    assert aimed > plain > negated > 0
    assert toxicity.evidence(b"what an idiot you are.", lexer)[0] == aimed
    assert toxicity.evidence(b"", lexer) == (0.0, 0.0)


def test_vectors_with_odd_rows(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 2), (4, [0.0, 0.0], 1), (5, None, 1), (6, [1.0, None], 1)]
    rows += [(7, [1.0, 0.0], None), (8, [float("nan"), 1.0], 1), (9, [1.0, 0.0], 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.vector_groups(table).collect()}
    assert found == {i: (0, i) for i in (3, 4, 5, 6, 7, 8)} | {i: (2, 1) for i in (1, 2, 9)}


def test_dense_group_with_many_pivots_keeps_its_links(spark, monkeypatch):
    monkeypatch.setattr(vectors, "MIN_PIVOTS", 1200)
    rng = np.random.default_rng(3)
    centre = rng.normal(size=64)
    x = np.concatenate([centre + rng.normal(0, 0.14, (600, 64)), rng.normal(size=(600, 64))])
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum(1) - 1
    found = {r.vec_id: r.n_links for r in vectors.vector_groups(table).collect()}
    assert links.sum() > 50_000 and [found[i] for i in range(len(x))] == links.tolist()


def test_near_copies_of_a_length_with_one_pivot_link(spark, monkeypatch):
    monkeypatch.setattr(vectors, "MIN_PIVOTS", 1)
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.01], 1), (3, [0.0, 1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    assert {r.vec_id: r.n_links for r in vectors.vector_groups(table).collect()} == {1: 1, 2: 1, 3: 0}


def test_language_model_learns_from_every_training_token(documents, monkeypatch, tmp_path):
    folder = str(tmp_path)

    class Counting(language_model.Trainer):
        def __init__(self, network, share, seed, **settings):
            language_model_trainer.__init__(self, network, share, seed, **settings)
            self.is_refining = seed == 2

        def step(self, joined, at):
            if self.is_refining:
                with open(os.path.join(folder, "learnt"), "a") as file:
                    file.write(f"{len(at)}\n")
            language_model_trainer.step(self, joined, at)

    language_model_trainer = language_model.Trainer
    monkeypatch.setattr(language_model, "Trainer", Counting)
    docs = documents([(i, f"the cat sat on mat {i}") for i in range(40)])
    rows = language_model.score_texts(docs, F.col("doc_id") < 4).collect()
    learnt = sum(int(line) for line in (tmp_path / "learnt").read_text().split())
    assert learnt == rows[0].train_tokens == 36 * 7


def test_language_model_base_scores(documents):
    docs = documents([(1, "a b a"), (2, "A c"), (3, None)], {"score": 1, "rare": 2})
    rows = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") == 2).collect()}
    # Training words: a twice, b once, and two ends.
    assert rows[2].train_tokens == 5 and rows[2].n_known == 2 and rows[2].n_tokens == 3
    assert np.isclose(rows[2].base_score, np.log10(3 / 9) + np.log10(1 / 9) + np.log10(3 / 9))
    assert rows[3].n_tokens == 1 and all(r.score < 0 for r in rows.values())


def test_language_model_without_training_texts(documents):
    docs = documents([(1, "a b"), (2, None)])
    rows = {r.doc_id: r for r in language_model.score_texts(docs, F.lit(True)).collect()}
    assert rows[1].n_known == 0 and rows[1].train_tokens == 0 and rows[1].base_score == 0
    assert language_model.score_texts(docs.limit(0), F.lit(False)).collect() == []


def test_repeated_documents_have_equal_scores(documents, monkeypatch):
    monkeypatch.setattr(language_model, "KNOWN_WORDS", 2)
    text = "one two two three three three"
    docs = documents([(1, text), (1, text), (1, "other words"), (None, text), (2, text * 5000)])
    rows = language_model.score_texts(docs, F.lit(False)).collect()
    assert len(rows) == 5
    same = {(r.n_tokens, r.n_known, r.base_score) for r in rows if r.n_tokens == 7}
    assert len(same) == 1 and same.pop()[1] == 7


def test_network_gives_normalised_probabilities():
    words = [b" ", *(b"w%d" % i for i in range(200))]
    place = np.arange(len(words), dtype=np.int32)
    output = np.minimum(place, language_model.OUTPUTS - 1)
    context = np.where(place >= language_model.WORDS, place, output)
    none = np.zeros(language_model.OUTPUTS)
    vocabulary = language_model.Vocabulary(dict(zip(words, place)), place + 1.0, output, context, {}, none, none)
    texts = language_model.encode([b"w1 w150 w3 W199 w2 unseen", b"", b"w5 w5"], vocabulary)
    network = language_model.Network.fresh(np.full(language_model.OUTPUTS, 1 / language_model.OUTPUTS))
    network.inputs = np.random.default_rng(1).normal(size=(len(words), language_model.SIZE)).astype(np.float32)
    got = iter(network.log_probabilities(texts))
    for text in (["w1", "w150", "w3", "w199", "w2", None, " "], [" "], ["w5", "w5", " "]):
        before = [0] * language_model.CONTEXT
        for word in text:
            at = language_model.OUTPUTS - 1 if word is None else vocabulary.places[word.encode()]
            predicted = sum(network.inputs[c] * p for c, p in zip(reversed(before), network.positions))
            scores = np.exp(network.outputs @ predicted + network.bias)
            assert np.isclose(next(got), np.log(scores[output[min(at, len(words) - 1)]] / scores.sum()), atol=1e-4)
            before = [*before[1:], at if word is None else context[at]]


def test_insults_of_any_length_are_learnt_from_labels(spark, documents):
    # Texts made up for the test: "zog" and "flimwit" stand for insults.
    rng = random.Random(4)
    neutral = [f"word{i}" for i in range(60)]
    rows, labels = [], []
    for i in range(240):
        words = rng.choices(neutral, k=30)
        if i % 4 == 0:
            words[rng.randrange(1, 30)] = "zog" if i % 8 else "Flimwit!"
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0), "x"))
    rows += [(0, rows[0][1]), (None, "zog"), (900, None), (901, ""), (902, "word1 " * 50_000 + "zog")]
    docs = documents(rows, {"toxic": 1, "label": 0, "score": 2.0})
    known = spark.createDataFrame([*labels, (900, None, "x"), (None, 1, "x")], "doc_id long, toxic int, text string")
    model = toxicity.learn_toxicity(docs, known)
    got = docs.select("doc_id", model.score(text_bytes()).alias("p")).collect()
    assert len(got) == len(rows)
    for row in got:
        is_toxic = row.doc_id in (None, 902) or (row.doc_id < 900 and row.doc_id % 4 == 0)
        assert (row.p >= 0.5) == is_toxic, row
    for some_docs, some_labels in ((docs, known.limit(0)), (docs.limit(0), known)):
        model = toxicity.learn_toxicity(some_docs, some_labels)
        assert all(0 <= r[0] < 0.5 for r in docs.select(model.score(text_bytes())).collect())
