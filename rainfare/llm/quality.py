"""Quality classifier: an ensemble of sparse rules over text statistics.

Small trees are grown on labelled documents; every path in them becomes a rule,
a conjunction of thresholds such as "few distinct words and no full stops".
Lasso logistic regression then keeps the few rules that matter and weighs them.
The rules compile to one Spark column expression over the statistics.

Defined results: null and empty texts are scored by statistics of an empty text.
A null label is not learnt from. Without any labels, or with one kind only, every
document scores that kind's share (1 without labels, so nothing is rejected).
Other columns never influence the score.
"""

from __future__ import annotations

import operator
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.llm.common import prepare_workers, read, text_bytes

#: Labelled documents to learn from at most: the first by hash of ``doc_id``.
MAX_LABELLED = 20_000

STATISTICS = (
    "log_bytes",
    "log_words",
    "mean_word_bytes",
    "distinct_words",
    "repeated_neighbours",
    "distinct_lines",
    "bytes_per_line",
    "capitals",
    "digits",
    "sentence_ends",
    "exclamations",
    "bars",
    "symbols",
    "other_punctuation",
)

_SYMBOLS = b"#$%&*+<=>@\\^_`~{}[]"
_OTHER = b",;:'\"()/-"


def text_statistics(text: bytes) -> tuple[float, ...]:
    """The values of ``STATISTICS``; shares are of bytes, words or lines."""
    size = len(text) or 1
    words = text.split()
    n_words = len(words) or 1
    lines = [line for line in text.split(b"\n") if line.strip()]

    def share(characters: bytes) -> float:
        return 1 - len(text.translate(None, characters)) / size if text else 0.0

    return (
        float(np.log1p(len(text))),
        float(np.log1p(len(words))),
        sum(map(len, words)) / n_words,
        len(set(words)) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        len(set(lines)) / (len(lines) or 1),
        len(text) / (len(lines) or 1),
        share(string.ascii_uppercase.encode()),
        share(string.digits.encode()),
        text.count(b".") / n_words,
        text.count(b"!") / n_words,
        text.count(b"|") / n_words,
        share(_SYMBOLS),
        share(_OTHER),
    )


def statistics_column(text: Column) -> Column:
    """A struct of ``STATISTICS`` for each text given as bytes."""

    @F.arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def computed(texts: pa.Array) -> pa.Array:
        values = np.array([text_statistics(t.as_py()) for t in texts], float).reshape(-1, len(STATISTICS))
        return pa.StructArray.from_arrays([pa.array(column) for column in values.T], list(STATISTICS))

    return computed(text)


@dataclass(frozen=True)
class Rule:
    """Thresholds on statistics that must all hold: (statistic, above or not, threshold)."""

    terms: tuple[tuple[int, bool, float], ...]

    def holds(self, values: np.ndarray) -> np.ndarray:
        out = np.ones(len(values), bool)
        for column, above, threshold in self.terms:
            out &= (values[:, column] > threshold) == above
        return out

    def condition(self) -> str:
        """The rule as SQL over a struct ``s`` of statistics."""
        return " AND ".join(
            f"s.{STATISTICS[column]} {'>' if above else '<='} {threshold!r}D" for column, above, threshold in self.terms
        )


def _best_split(values: np.ndarray, target: np.ndarray, columns: np.ndarray) -> tuple[float, int, float]:
    """The threshold that lowers squared error most: (gain, column, threshold)."""
    best = (0.0, -1, 0.0)
    n, total = len(target), target.sum()
    for column in columns:
        order = np.argsort(values[:, column], kind="stable")
        x, sums = values[order, column], np.cumsum(target[order])[:-1]
        left = np.arange(1, n)
        gain = sums**2 / left + (total - sums) ** 2 / (n - left) - total**2 / n
        gain[(x[1:] <= x[:-1]) | (left < 5) | (n - left < 5)] = -1
        at = int(np.argmax(gain)) if len(gain) else 0
        if len(gain) and gain[at] > best[0] + 1e-9:
            best = (float(gain[at]), int(column), float((x[at] + x[at + 1]) / 2))
    return best


def _paths(values: np.ndarray, target: np.ndarray, depth: int, rng: np.random.Generator, terms: tuple = ()) -> list[Rule]:
    """Grow a tree on ``target``; every node but the root is a rule."""
    rules = [Rule(terms)] if terms else []
    if depth == 0 or len(target) < 10 or np.ptp(target) == 0:
        return rules
    columns = rng.choice(values.shape[1], size=max(3, values.shape[1] // 2), replace=False)
    gain, column, threshold = _best_split(values, target, np.sort(columns))
    if column < 0:
        return rules
    above = values[:, column] > threshold
    for side in (False, True):
        part = above == side
        rules += _paths(values[part], target[part], depth - 1, rng, (*terms, (column, side, threshold)))
    return rules


@dataclass
class RuleEnsemble:
    """Weighted rules and an intercept; the score is the logistic function of their sum."""

    intercept: float
    rules: list[tuple[Rule, float]]

    def score(self, statistics: str) -> Column:
        """The score from the struct column of that name.

        Hundreds of rules make more generated code than a Java method may hold.
        Functions over arrays are evaluated without generating code, so the
        rules stand in one, over an array of one struct.
        """
        weighed = [f"IF({rule.condition()}, {weight!r}D, 0D)" for rule, weight in self.rules]
        total = " + ".join([f"{self.intercept!r}D", *weighed])
        return F.expr(f"transform(array({statistics}), s -> 1 / (1 + exp(-({total}))))[0]")


def _lasso_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float, steps: int = 600) -> np.ndarray:
    """Proximal gradient with momentum; the first column is the unpenalised intercept."""
    products = np.zeros((x.shape[1], x.shape[1]))
    for start in range(0, len(x), 1000):
        part = x[start : start + 1000]
        products += (part * weight[start : start + 1000, None]).T @ part
    step = 4 / np.linalg.eigvalsh(products)[-1]
    now = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        gradient = x.T @ (weight * (1 / (1 + np.exp(-(x @ ahead))) - y))
        new = (ahead - step * gradient).astype(np.float32)
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - step * penalty, 0)
        ahead = (new + k / (k + 3) * (new - now)).astype(np.float32)
        now = new
    return now


def fit_rules(
    values: np.ndarray, labels: np.ndarray, trees: int = 30, depth: int = 3, penalty: float = 2e-4, seed: int = 7
) -> RuleEnsemble:
    """Grow trees on what the earlier ones leave unexplained, then select and weigh their paths."""
    kinds = np.unique(labels)
    if len(kinds) < 2:
        share = float(labels.mean()) if len(labels) else 1.0
        return RuleEnsemble(20.0 if share > 0.5 else -20.0, [])
    rng = np.random.default_rng(seed)
    left = labels - labels.mean()
    rules: dict[Rule, None] = {}
    for _ in range(trees):
        sample = rng.choice(len(labels), size=min(len(labels), 4000), replace=False)
        grown = _paths(values[sample], left[sample], depth, rng)
        if not grown:
            break
        rules.update(dict.fromkeys(grown))
        x = np.column_stack([np.ones(len(labels)), *(rule.holds(values) for rule in grown)]).astype(float)
        fitted, *_ = np.linalg.lstsq(x, left, rcond=None)
        left = left - 0.3 * (x @ fitted)
    chosen = list(rules)
    # The largest array: 4 bytes for each labelled document and rule.
    x = np.ones((len(labels), len(chosen) + 1), np.float32)
    for column, rule in enumerate(chosen, 1):
        x[:, column] = rule.holds(values)
    # Both kinds count alike, however rare one is.
    weight = np.where(labels == 1, 0.5 / (labels == 1).sum(), 0.5 / (labels == 0).sum()).astype(np.float32)
    fitted = _lasso_logistic(x, labels.astype(np.float32), weight, penalty)
    kept = [(rule, float(w)) for rule, w in zip(chosen, fitted[1:]) if abs(w) > 1e-6]
    return RuleEnsemble(float(fitted[0]), kept)


#: A fitted rule; the intercept is the first one, without terms.
FITTED = "place int, weight double, terms array<struct<statistic int, above boolean, threshold double>>"
_TERM = pa.struct([("statistic", pa.int32()), ("above", pa.bool_()), ("threshold", pa.float64())])
_FITTED = pa.schema([("place", pa.int32()), ("weight", pa.float64()), ("terms", pa.list_(_TERM))])


def learn_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> RuleEnsemble:
    """Fit the ensemble to documents with a ``quality`` label.

    The sample is bounded, so its ids can be broadcast, and one task fits the
    rules to its statistics: about 100 bytes for each labelled document. Only
    the rules come to the driver.
    """
    prepare_workers(docs.sparkSession)
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_labelled)
    )
    sample = docs.select("doc_id", text_bytes().alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = sample.select("doc_id", "label", statistics_column(F.col("text")).alias("s")).select("doc_id", "label", "s.*")

    def fitted(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in ("doc_id", "label", *STATISTICS)])
        values = np.column_stack([table[name].to_numpy() for name in STATISTICS]).astype(float)
        model = fit_rules(values, table["label"].to_numpy().astype(float))
        terms = [[], *([dict(zip(("statistic", "above", "threshold"), term)) for term in rule.terms] for rule, _ in model.rules)]
        weights = [model.intercept, *(weight for _, weight in model.rules)]
        return pa.Table.from_pylist(
            [{"place": i, "weight": w, "terms": t} for i, (w, t) in enumerate(zip(weights, terms))], _FITTED
        )

    found = sorted(rows.groupBy().applyInArrow(fitted, FITTED).collect())
    if not found:
        return fit_rules(np.empty((0, len(STATISTICS))), np.empty(0))
    intercept, *rules = found
    return RuleEnsemble(intercept.weight, [(Rule(tuple(map(tuple, row.terms))), row.weight) for row in rules])


def is_held_out(divisor: int, remainder: int) -> Column:
    """Whether a document is kept for testing, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor == remainder, F.lit(False))


def without_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least one half, all columns kept."""
    model = learn_quality(docs, labels)
    scored = docs.select(F.struct("*").alias("doc"), statistics_column(text_bytes()).alias("statistics"))
    return scored.where(model.score("statistics") >= 0.5).select("doc.*")


def quality_scores_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt from labelled documents that are not held out."""
    docs = read(spark, folder, "documents")
    model = learn_quality(docs, read(spark, folder, "labels").where(~is_held_out(3, 1)))
    scored = docs.select("doc_id", is_held_out(3, 1).alias("held_out"), statistics_column(text_bytes()).alias("s"))
    return scored.select("doc_id", "held_out", model.score("s").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
