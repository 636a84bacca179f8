"""Toxicity by a weighted finite-state grammar over clauses.

A lexical transducer turns every word into a symbol: insult, threat, target,
negation, reported speech, or anything else. Four small transducers read the
symbols of a clause in step and each contributes a factor: an insult aimed at
someone weighs more, one that is negated or quoted weighs less, and a threat
counts only if it has a target. A document's evidence is the sum over its clauses.

Threats, targets, negations and verbs of speech are word lists. Insults are
learnt from labelled documents: words and word beginnings that toxic documents
share and clean ones lack. They must follow many different words, so that a rare
phrase in copies of one toxic document teaches nothing.

Defined results: null and empty texts hold no evidence. Null labels are not
learnt from; without any labels only threats count. Every row is scored on its
own, whatever its other columns hold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.llm.common import prepare_workers, read, text_bytes
from rainfare.llm.quality import is_held_out

#: Labelled documents to learn from at most, for each of the two labels: the first by hash of ``doc_id``.
MAX_LABELLED = 5_000
#: Chance, for a word that has nothing to do with toxicity, of being taken for an insult.
CHANCE = 1e-4
#: Lengths in bytes of the word beginnings that may stand for all words which start so.
STEMS = (4, 5, 6)

OTHER, INSULT, THREAT, TARGET, NEGATION, SPEECH = range(6)
CLAUSE_END = 8
PUNCTUATION = b".,;:!?\"'()[]{}<>*#%&$|-_/"

WORDS = {
    THREAT: "kill murder strangle umbringen ermorden töten tuer assassiner égorger matar asesinar degollar",
    TARGET: "you your yours yourself they them he she him her du dich dir ihr euch sie tu toi te vous usted ustedes vosotros",
    NEGATION: "not no never without isn't aren't nicht kein keine nie ne pas jamais sans nunca jamás sin ni",
    SPEECH: "said says wrote called quoted sagte sagt schrieb nannte dit disait écrit dijo dice escribió llamó",
}


@dataclass
class Lexicon:
    """Insults: whole words, and beginnings of words."""

    words: frozenset[bytes] = frozenset()
    stems: frozenset[bytes] = frozenset()


class Lexer(dict):
    """Lexical transducer from lower-case words to symbols, remembered up to a bounded number."""

    def __init__(self, lexicon: Lexicon):
        super().__init__()
        self.lexicon = lexicon
        self.listed = {w.encode(): symbol for symbol, words in WORDS.items() for w in words.split()}

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 200_000:
            self.clear()
        core = word.strip(PUNCTUATION)
        symbol = self.listed.get(core, OTHER)
        if core in self.lexicon.words or any(core[:n] in self.lexicon.stems for n in STEMS):
            symbol = INSULT
        if word[-1:] in (b".", b",", b";", b":", b"!", b"?"):
            symbol += CLAUSE_END
        self[word] = symbol
        return symbol


@dataclass(frozen=True)
class Near:
    """Transducer that is active for ``reach`` words after ``trigger`` and then weighs ``on`` by ``factor``."""

    trigger: int
    on: int
    factor: float
    reach: int
    otherwise: float = 1.0

    def step(self, state: int, symbol: int) -> tuple[int, float]:
        weight = (self.factor if state else self.otherwise) if symbol == self.on else 1.0
        return (self.reach if symbol == self.trigger else max(0, state - 1)), weight


#: Read in step over the symbols of a clause; their factors multiply.
INSULTS = (Near(TARGET, INSULT, 1.5, 5), Near(NEGATION, INSULT, 0.6, 3), Near(SPEECH, INSULT, 0.6, 12))
#: Read from the clause's end, for targets that follow the insult.
INSULTS_BEFORE = (Near(TARGET, INSULT, 1.5, 5),)
#: A threat is complete at its target.
THREATS = (Near(THREAT, TARGET, 1.0, 3, otherwise=0.0), Near(NEGATION, TARGET, 0.3, 6), Near(SPEECH, TARGET, 0.6, 12))


def _composed(symbols: list[int], machines: tuple[Near, ...]) -> list[float]:
    """Product of the machines' factors at each symbol."""
    states, weights = [0] * len(machines), []
    for symbol in symbols:
        weight = 1.0
        for i, machine in enumerate(machines):
            states[i], factor = machine.step(states[i], symbol)
            weight *= factor
        weights.append(weight)
    return weights


def _accepted(clause: list[int], final: int, machines: tuple[Near, ...], backwards: tuple[Near, ...] = ()) -> float:
    """Sum of the composed weights over the clause's ``final`` symbols."""
    onwards, back = _composed(clause, machines), reversed(_composed(clause[::-1], backwards))
    return sum(x * y for symbol, x, y in zip(clause, onwards, back) if symbol == final)


def evidence(text: bytes, lexer: Lexer) -> tuple[float, float]:
    """Weight of the text's insulting and of its threatening clauses."""
    symbols = bytes(map(lexer.__getitem__, text.lower().split()))
    found = {symbol & 7 for symbol in set(symbols)}
    if INSULT not in found and THREAT not in found:
        return 0.0, 0.0
    insults = threats = 0.0
    clause: list[int] = []
    for symbol in (*symbols, CLAUSE_END):
        clause.append(symbol & 7)
        if symbol & CLAUSE_END:
            if INSULT in clause:
                insults += _accepted(clause, INSULT, INSULTS, INSULTS_BEFORE)
            if THREAT in clause:
                threats += _accepted(clause, TARGET, THREATS)
            clause = []
    return insults, threats


@dataclass
class ToxicityModel:
    lexicon: Lexicon = field(default_factory=Lexicon)
    #: Intercept, and weights of the logarithms of insults and threats.
    weights: tuple[float, float, float] = (-3.0, 8.0, 8.0)

    def score(self, text: Column) -> Column:
        """Probability that each text, given as bytes, is toxic."""
        lexicon, (intercept, *weights) = self.lexicon, self.weights

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            lexer = Lexer(lexicon)
            found = np.array([evidence(t.as_py(), lexer) for t in texts]).reshape(-1, 2)
            return pa.array(1 / (1 + np.exp(-(intercept + np.log1p(found) @ np.array(weights)))))

        return scored(text)


def _patterns(text: bytes) -> set[bytes]:
    """Words of the text, and their beginnings marked by a star."""
    words = {word.strip(PUNCTUATION) for word in text.lower().split()}
    words.discard(b"")
    return words | {word[:n] + b"*" for word in words for n in STEMS if len(word) > n}


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn insults and weights from documents with a ``toxic`` label.

    The sample is bounded, so its ids can be broadcast, and so is what the driver receives.
    """
    prepare_workers(docs.sparkSession)
    known = labels.where(F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").alias("label"))
    samples = [
        known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
        for value in (0, 1)
    ]
    chosen = F.broadcast(samples[0].unionByName(samples[1]))
    sample = docs.select("doc_id", text_bytes().alias("text")).join(chosen, "doc_id").select("doc_id", "label", "text")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text")):
                patterns = list(_patterns(text.as_py()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(patterns, pa.binary()), pa.array([label] * len(patterns), pa.int32())], ["pattern", "label"]
                )

    counted = sample.mapInArrow(listed, "pattern binary, label int").groupBy("pattern")
    sizes = dict(chosen.groupBy("label").count().collect())
    if len(sizes) < 2:
        return ToxicityModel()
    # Enough toxic documents that all of a neutral word's documents are hardly ever toxic.
    support = math.ceil(math.log(CHANCE) / math.log(sizes[1] / (sizes[0] + sizes[1])))
    toxic, clean = F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    telling = counted.agg(toxic.alias("toxic"), clean.alias("clean"))
    telling = telling.where((F.col("toxic") >= support) & (F.col("clean") * 50 <= F.col("toxic")))
    # Each pattern needs several of a bounded number of documents.
    candidates = frozenset(bytes(row.pattern) for row in telling.select("pattern").collect())

    @F.arrow_udf("array<struct<pattern: binary, after: binary>>")
    def contexts(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("pattern", pa.binary()), ("after", pa.binary())]))
        out = []
        for text in texts:
            words = text.as_py().lower().split()
            pairs = zip([b"", *words], words)
            found = {(p, before) for before, word in pairs for p in _patterns(word) & candidates}
            out.append([{"pattern": p, "after": before} for p, before in found])
        return pa.array(out, kind)

    used = sample.where(F.col("label") == 1).select(F.explode(contexts("text")).alias("c"))
    varied = used.groupBy("c.pattern").agg(F.count_distinct("c.after").alias("n")).where(F.col("n") >= support)
    insults = [bytes(row.pattern) for row in varied.select("pattern").collect()]
    lexicon = Lexicon(
        frozenset(p for p in insults if not p.endswith(b"*")), frozenset(p[:-1] for p in insults if p.endswith(b"*"))
    )

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        lexer = Lexer(lexicon)
        return pa.array([list(evidence(t.as_py(), lexer)) for t in texts], pa.list_(pa.float64()))

    rows = sorted((label, *found) for label, found in sample.select("label", measured("text")).collect())
    return ToxicityModel(lexicon, _weigh(np.array(rows).reshape(-1, 3)))


def _weigh(rows: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, both labels counting alike; threats never count less than insults."""
    y = rows[:, 0]
    if len(np.unique(y)) < 2:
        return ToxicityModel().weights
    x = np.column_stack([np.ones(len(rows)), np.log1p(rows[:, 1])])
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    fitted = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(x @ fitted)))
        slope = x.T @ (weight * (p - y)) + ridge * fitted
        fitted -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(2), slope)
    return float(fitted[0]), float(fitted[1]), max(float(fitted[1]), 8.0)


def toxicity_scores_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learnt from labelled documents that are not held out."""
    docs = read(spark, folder, "documents")
    model = learn_toxicity(docs, read(spark, folder, "labels").where(~is_held_out(5, 0)))
    scored = docs.select("doc_id", is_held_out(5, 0).alias("held_out"), model.score(text_bytes()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
