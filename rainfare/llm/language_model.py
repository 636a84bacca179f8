"""Scoring texts with a log-bilinear language model trained by noise-contrastive estimation.

The vocabulary is open: the most frequent words are outputs of their own, all
others belong to a class by their last letters. The model predicts the next
output from the words before it: each context position scales the embedding of
its word, their sum is the predicted embedding, and its product with all output
embeddings gives, after normalising, the probability of each output. A word of a
class then has its share of the class's words, counted over the training corpus,
with one count set aside for unseen words. As context, every word seen often has an
embedding of its own, so that the model grows with the corpus; other words have
that of their class.

Counts cover every training document. For the network, a start is learnt on a
few documents; then every partition goes once through all its training text and
the partitions' parameters are averaged by the number of words that taught them.

Words are runs of anything but white space with A-Z in lower case. Each text
ends with an end token. Defined results: null and empty texts have only that
token. Every row is scored, also one that repeats another. Without training texts
all words are unseen. Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.llm.common import drawn, identified, prepare_workers, read, stored, text_bytes
from rainfare.llm.quality import is_held_out

#: The token that ends a text. No word holds a space.
END = b" "
#: Frequent words and word endings that are outputs of the network.
WORDS, ENDINGS = 72, 55
OUTPUTS = WORDS + ENDINGS + 1
SIZE, CONTEXT, NOISE, BATCH = 16, 4, 24, 2048
SCORE_BATCH = 512
#: Frequent words that every task holds, at most; the counts of all others are joined.
KNOWN_WORDS = 50_000
#: How often a word must be seen to have an embedding of its own as context.
OFTEN = 100
#: About how many documents to learn a start from, and how long they may be.
FIRST_DOCUMENTS, FIRST_BYTES = 300, 20_000


def tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


@dataclass
class Vocabulary:
    """Frequent words with their counts, and the network's outputs.

    ``places`` numbers the frequent words; ``counts`` and ``output_of`` follow
    that numbering. ``endings`` gives the outputs of all other words.
    """

    places: dict[bytes, int]
    counts: np.ndarray
    output_of: np.ndarray
    #: Embeddings that the frequent words have as context.
    context_of: np.ndarray
    endings: dict[bytes, int]
    #: Training words and distinct words of each output.
    totals: np.ndarray
    distinct: np.ndarray


@dataclass
class Encoded:
    """Joined texts as outputs of the network, each text after ``CONTEXT`` end tokens."""

    outputs: np.ndarray
    #: Their embeddings as context.
    contexts: np.ndarray
    #: Where in ``outputs`` the texts' own tokens are.
    at: np.ndarray
    #: Frequent words by number, -1 for others, for the texts' own tokens.
    places: np.ndarray
    #: Words that are not frequent, text by text.
    rare: list[list[bytes]]
    lengths: np.ndarray

    def before(self, at: np.ndarray) -> np.ndarray:
        """Context embeddings by number: a row for each distance, a column for each place."""
        return self.contexts[at - np.arange(1, CONTEXT + 1)[:, None]]


def encode(texts: list[bytes], vocabulary: Vocabulary) -> Encoded:
    known, endings, last = vocabulary.places.get, vocabulary.endings.get, OUTPUTS - 1
    pieces, rare, classes, lengths = [], [], [], []
    for text in texts:
        words = tokens(text)
        places = list(map(known, words, repeat(-1)))
        others = [w for w, place in zip(words, places) if place < 0] if -1 in places else []
        pieces.append(np.array(places, np.int32))
        rare.append(others)
        classes += [endings(w[-2:], last) for w in others]
        lengths.append(len(words))
    places, sizes = np.concatenate(pieces), np.array(lengths)
    own, context = vocabulary.output_of[places], vocabulary.context_of[places]
    own[places < 0] = context[places < 0] = classes
    at = np.arange(len(places)) + CONTEXT * np.repeat(np.arange(1, len(texts) + 1), sizes)
    outputs, contexts = np.zeros((2, len(places) + CONTEXT * len(texts)), np.int32)
    outputs[at], contexts[at] = own, context
    return Encoded(outputs, contexts, at, places, rare, sizes)


@dataclass
class Network:
    """Embeddings of context words, position weights, output embeddings and biases."""

    inputs: np.ndarray
    positions: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, share: np.ndarray) -> Network:
        rng = np.random.default_rng(5)

        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        positions = np.tile(np.linspace(1, 0.5, CONTEXT, dtype=np.float32)[:, None], (1, SIZE))
        return cls(draw(OUTPUTS, SIZE), positions, draw(OUTPUTS, SIZE), np.log(share).astype(np.float32))

    def arrays(self) -> list[np.ndarray]:
        return [self.inputs, self.positions, self.outputs, self.bias]

    def rows(self) -> np.ndarray:
        """All parameters in rows of ``SIZE``, the embeddings of context words first."""
        return np.concatenate([a.reshape(-1, SIZE) for a in self.arrays()])

    def filled(self, rows: np.ndarray) -> Network:
        ends = np.cumsum([a.size // SIZE for a in self.arrays()])[:-1]
        parts = np.split(rows.astype(np.float32), ends)
        return Network(*(p.reshape(a.shape) for p, a in zip(parts, self.arrays())))

    def predicted(self, before: np.ndarray) -> np.ndarray:
        """Predicted embedding at each place, from the embeddings of the words before it, nearest first."""
        total = before[0] * self.positions[0]
        for embeddings, weights in zip(before[1:], self.positions[1:]):
            total += embeddings * weights
        return total

    def log_probabilities(self, texts: Encoded) -> np.ndarray:
        """Natural logarithm of the normalised probability of each of the texts' own tokens."""
        out = np.empty(len(texts.at))
        for start in range(0, len(out), SCORE_BATCH):
            places = texts.at[start : start + SCORE_BATCH]
            scores = self.predicted(self.inputs.take(texts.before(places), axis=0)) @ self.outputs.T
            scores += self.bias
            chosen = scores[np.arange(len(places)), texts.outputs[places]]
            # Far from the limits of single precision, as embeddings are small.
            np.exp(scores, out=scores)
            out[start : start + SCORE_BATCH] = chosen - np.log(scores.sum(axis=1))
        return out


def _summed(columns: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """``n`` rows: each is the sum of the values that ``at`` assigns to it, for every column."""
    return np.stack([np.bincount(at, column, n) for column in columns], axis=1).astype(np.float32)


class Trainer:
    """Noise-contrastive estimation: tell each true output from outputs drawn by frequency.

    All positions of a batch share their noise outputs, so scores and gradients
    are products of matrices. Steps are scaled by past gradients (Adagrad).
    """

    def __init__(self, network: Network, share: np.ndarray, seed: int, rate: float = 0.05, past: float = 1e-3):
        self.network, self.rate = network, rate
        self.rng = np.random.default_rng(seed)
        self.past = [np.full_like(a, past) for a in network.arrays()]
        self.expected = np.log(NOISE * share).astype(np.float32)
        #: Where the words of a batch have their sums.
        self.place = np.zeros(len(network.inputs), np.int64)
        self.up_to = np.cumsum(share) / share.sum()

    def step(self, texts: Encoded, at: np.ndarray) -> None:
        net, n, following = self.network, len(at), texts.outputs[at]
        noise = np.searchsorted(self.up_to, self.rng.random(NOISE), side="right")
        before = texts.before(at)
        embeddings = net.inputs.take(before, axis=0)
        predicted = net.predicted(embeddings)
        truth = (predicted * net.outputs[following]).sum(1) + net.bias[following] - self.expected[following]
        drawn = predicted @ net.outputs[noise].T + (net.bias - self.expected)[noise]
        off = 1 / (1 + np.exp(truth)) / n
        wrong = -1 / (1 + np.exp(-drawn)) / n
        pull = off[:, None] * net.outputs[following] + wrong @ net.outputs[noise]
        outputs = _summed(predicted.T * off, following, OUTPUTS)
        np.add.at(outputs, noise, wrong.T @ predicted)
        bias = np.bincount(following, off, OUTPUTS)
        np.add.at(bias, noise, wrong.sum(0))
        positions = np.ones(n, np.float32) @ (embeddings * pull)
        # Only embeddings of words that occur are changed.
        used = np.flatnonzero(np.bincount(before.ravel(), minlength=len(self.place)))
        self.place[used] = np.arange(len(used))
        pulls = net.positions.T[:, :, None] * pull.T[:, None].astype(float)
        inputs = _summed(pulls.reshape(SIZE, -1), self.place[before].ravel(), len(used))
        past = self.past[0].take(used, axis=0) + inputs**2
        self.past[0][used] = past
        net.inputs[used] = net.inputs.take(used, axis=0) + self.rate * inputs / np.sqrt(past)
        for value, past, gradient in zip(net.arrays()[1:], self.past[1:], (positions, outputs, bias)):
            past += gradient**2
            value += self.rate * gradient / np.sqrt(past)

    def learn(self, texts: Encoded) -> None:
        """Go through all places of the texts once, in random order."""
        places = self.rng.permutation(texts.at)
        for part in np.array_split(places, max(1, len(places) // BATCH)):
            self.step(texts, part)


def _slices(texts: pa.Array, most: int = 2_000_000) -> Iterator[list[bytes]]:
    """Texts in groups of limited length together; a longer text comes alone."""
    group, size = [], 0
    for text in texts:
        text = text.as_py()
        if group and size + len(text) > most:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def count_words(training: DataFrame) -> DataFrame:
    """``word, n`` over all texts; tasks add up their words before the shuffle."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flushed() -> pa.RecordBatch:
            columns = [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                counts.update(tokens(text.as_py()))
                if len(counts) > 300_000:
                    yield flushed()
        yield flushed()

    return training.select("text").mapInArrow(counted, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _ending(word: Column) -> Column:
    return F.when(F.octet_length(word) > 2, F.expr("substring(word, -2, 2)")).otherwise(word)


def frequent_words(counts: DataFrame) -> DataFrame:
    """The end token and all words above the lowest count that leaves at most ``KNOWN_WORDS``."""
    level = F.floor(F.log2("n") * 16)  # at most 1,008 levels
    room, lowest = KNOWN_WORDS, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        room -= row["count"]
        if room < 0:
            break
        lowest = row.level
    return counts.where((F.col("word") == END) | (level >= F.lit(lowest)))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Choose outputs and collect what tasks need to know: bounded by ``KNOWN_WORDS``."""
    top = sorted(frequent_words(counts).collect(), key=lambda row: (row.word != END, -row.n, row.word))
    words = [bytes(row.word) for row in top] or [END]
    frequent = words[:WORDS]
    rest = counts.where(~F.col("word").isin(*map(bytearray, frequent)))
    by_ending = rest.groupBy(_ending(F.col("word")).alias("ending")).agg(F.sum("n").alias("n"), F.count("n").alias("v"))
    chosen = by_ending.orderBy(F.desc("n"), "ending").limit(ENDINGS).collect()
    whole = by_ending.agg(F.sum("n"), F.sum("v")).first()
    totals, distinct = np.zeros(OUTPUTS), np.zeros(OUTPUTS)
    numbers = np.array([row.n for row in top] or [0], float)
    totals[: len(frequent)], distinct[: len(frequent)] = numbers[:WORDS], 1
    endings = {bytes(row.ending): WORDS + i for i, row in enumerate(chosen)}
    for row, i in zip(chosen, endings.values()):
        totals[i], distinct[i] = row.n, row.v
    totals[-1] = (whole[0] or 0) - sum(row.n for row in chosen)
    distinct[-1] = (whole[1] or 0) - sum(row.v for row in chosen)
    output_of = np.array([i if i < WORDS else endings.get(w[-2:], OUTPUTS - 1) for i, w in enumerate(words)], np.int32)
    # The outputs' own embeddings come first, then those of other words seen often.
    place = np.arange(len(words), dtype=np.int32)
    context_of = np.where((place >= WORDS) & (numbers >= OFTEN), place + OUTPUTS - WORDS, output_of)
    return Vocabulary({w: i for i, w in enumerate(words)}, numbers, output_of, context_of, endings, totals, distinct)


def train(training: DataFrame, vocabulary: Vocabulary) -> Network:
    """Learn a start on a few documents, then refine it on all of them in parallel."""
    share = (vocabulary.totals + 1) / (vocabulary.totals + 1).sum()
    network = Network.fresh(share)
    first = drawn(training, FIRST_DOCUMENTS, "doc_id", "text_hash").where(F.octet_length("text") <= FIRST_BYTES)
    texts = sorted(bytes(row.text) for row in first.select("text").collect())
    trainer = Trainer(network, share, seed=1, rate=0.1)
    by_output = replace(vocabulary, context_of=vocabulary.output_of)
    for _ in range(6 if texts else 0):
        trainer.learn(encode(texts, by_output))
    # Words with an embedding of their own start from that of their class.
    own_class = vocabulary.output_of[vocabulary.context_of >= OUTPUTS]
    network.inputs = np.concatenate([network.inputs, network.inputs[own_class]])
    start = network.rows()

    def refined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Trainer(network.filled(start), share, seed=2, rate=0.02, past=1e-2)
        n, seen = 0, np.zeros(len(network.inputs))
        for batch in batches:
            for group in _slices(batch.column("text")):
                texts = encode(group, vocabulary)
                own.learn(texts)
                n += len(texts.at)
                seen += np.bincount(texts.contexts, minlength=len(seen))
        weight = np.concatenate([seen, np.full(len(start) - len(seen), float(n))])
        taught = np.flatnonzero(weight)
        values = own.network.rows()[taught] * weight[taught, None]
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (taught, weight[taught], *values.T)], names)

    names = ["at", "weight", *(f"v{i}" for i in range(SIZE))]
    parts = training.select("text").mapInArrow(refined, "at bigint" + "".join(f", {name} double" for name in names[1:]))
    mean = parts.groupBy("at").agg(*[(F.sum(name) / F.sum("weight")).alias(name) for name in names[2:]])
    for row in mean.collect():
        start[row.at] = row[1:]
    return network.filled(start)


SCORED = (
    "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_model double, "
    "rare array<struct<word: binary, n: bigint>>"
)


def _scored(docs: DataFrame, vocabulary: Vocabulary, network: Network) -> DataFrame:
    """Each text's logarithms without the counts of its rare words, which are listed."""
    share = np.log10(vocabulary.totals + vocabulary.distinct + 1)
    log_counts = np.log10(vocabulary.counts + 1)
    # A frequent word is alone in its output, so the network alone gives its probability.
    share[:WORDS] = 0
    in_class = np.where(np.arange(len(log_counts)) < WORDS, 0, log_counts)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare_kind = pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))
        for batch in batches:
            rows: list[list] = [[], [], [], [], []]
            for group in _slices(batch.column("text")):
                texts = encode(group, vocabulary)
                is_known = (texts.places >= 0) & (vocabulary.counts[texts.places] > 0)
                logs = network.log_probabilities(texts) / np.log(10) - share[texts.outputs[texts.at]]
                logs += np.where(is_known, in_class[texts.places], 0)
                starts = np.cumsum(texts.lengths) - texts.lengths
                rows[0] += texts.lengths.tolist()
                rows[1] += np.add.reduceat(is_known.astype(np.int64), starts).tolist()
                rows[2] += np.add.reduceat(np.where(is_known, log_counts[texts.places], 0), starts).tolist()
                rows[3] += np.add.reduceat(logs, starts).tolist()
                rows[4] += [list(Counter(words).items()) for words in texts.rare]
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), rare_kind]
            columns = [batch.column("doc_id"), *map(pa.array, rows, kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "log_counts", "log_model", "rare"])

    return docs.mapInArrow(scored, SCORED)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every document with a model of those that are not held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``:
    ``base_score`` is the log10 probability under word frequencies alone, ``score``
    that under the model.
    """
    prepare_workers(docs.sparkSession)
    texts = identified(docs, text_bytes().alias("text"))
    training = texts.where(~held_out)
    counts = stored(count_words(training), "word-counts")
    n_words, n_distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("n")).first())
    vocabulary = build_vocabulary(counts)
    network = train(training, vocabulary)
    # Numbered, so that rows which repeat a document stay apart.
    scored = stored(_scored(texts, vocabulary, network).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = scored.select("row", F.inline("rare"))
    sums = (
        rare.join(counts.withColumnRenamed("n", "c"), "word")
        .groupBy("row")
        .agg(F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("rare_counts"), F.sum("n").alias("rare_known"))
    )
    joined = scored.drop("rare").join(sums, "row", "left")
    more = F.coalesce("rare_counts", F.lit(0.0))
    return joined.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n_words).cast("long").alias("train_tokens"),
        (F.col("log_counts") + more - F.col("n_tokens") * F.log10(F.lit(float(n_words + n_distinct + 1)))).alias("base_score"),
        (F.col("log_model") + more).alias("score"),
    )


def language_model_scores_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model learnt from six in seven of them."""
    return score_texts(read(spark, folder, "documents"), is_held_out(7, 2))
