"""URL filter: a list of rules first, gradient-boosted trees on lexical features for the rest.

A rule names a host and the beginning of a path (``example.org/es/``). It fits
its host and all subdomains; the longest rule that fits decides. The trees learn
from labelled URLs how wanted and unwanted addresses look: lengths, depth, share
of digits, entropy, parameters, and how often the labelled URLs of the same host
suffix are unwanted.

Defined results: a null URL, or one without ``://``, has an empty host and path,
so no rule fits it and the trees judge it. Without labelled URLs everything is
allowed; with one kind only, every URL gets that kind. Rows that repeat an id or
a URL are judged alike. Other columns are ignored.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.llm.common import read, stored

ALLOW, BLOCK = "allow", "block"

#: Rules of the stored pages: host and path, and what becomes of the URLs they fit.
RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

#: Different labelled URLs to learn from, about: chosen by hash, so repeats count once.
MAX_LABELLED = 20_000
TREES, DEPTH = 20, 4
#: A suffix counts as if it had this many more labelled URLs of average kind.
PRIOR = 5

FEATURES = (
    "url_length",
    "host_length",
    "host_labels",
    "depth",
    "path_length",
    "digits",
    "hyphens",
    "entropy",
    "parameters",
    "query_length",
    "top_suffix",
    "site_suffix",
)


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """The host in lower case and the path; both empty without ``://``."""

    def part(number: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", number), F.lit(""))

    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, else null; of equally long ones the first given."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, path = rule.partition("/")
        host = (F.col("host") == name) | F.endswith("host", F.lit(f".{name}"))
        fits.append(F.when(host & F.startswith("path", F.lit(slash + path)), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text)
    letters = F.array_distinct(F.split(text, ""))

    def bits(letter: Column) -> Column:
        n = size - F.length(F.replace(text, letter, F.lit("")))
        return F.when(n > 0, n / size * F.log2(size / n)).otherwise(0.0)

    return F.aggregate(F.transform(letters, bits), F.lit(0.0), lambda total, x: total + x)


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, the host's suffixes and the features that the URL alone gives."""
    host, path = host_and_path()
    text = F.coalesce("url", F.lit(""))
    query = F.regexp_extract(text, r"(?s)\?([^#]*)", 1)
    labels = F.split("host", r"\.")

    def kept(column: Column, others: str) -> Column:
        return F.length(F.regexp_replace(column, others, "")).cast("double")

    return urls.withColumns({"host": host, "path": path}).withColumns(
        {
            "top": F.element_at(labels, -1),
            "site": F.array_join(F.slice(labels, -F.least(F.lit(2), F.size(labels)), 2), "."),
            "url_length": F.length(text).cast("double"),
            "host_length": F.length("host").cast("double"),
            "host_labels": F.size(labels).cast("double"),
            "depth": kept(F.col("path"), "[^/]"),
            "path_length": F.length("path").cast("double"),
            "digits": kept(text, "[^0-9]") / F.greatest(F.length(text), F.lit(1)),
            "hyphens": kept(F.col("host"), "[^-]"),
            "entropy": _entropy(text),
            "parameters": F.when(query == "", 0.0).otherwise(kept(query, "[^&]") + 1),
            "query_length": F.length(query).cast("double"),
        }
    )


@dataclass
class UrlModel:
    """Trees with the suffix statistics they read, or only a share when there was one kind of label."""

    share: float
    suffixes: DataFrame | None = None
    trees: GBTClassificationModel | None = None

    def _described(self, urls: DataFrame) -> DataFrame:
        """Add the suffix statistics and ``features``."""
        out = lexical_features(urls)
        for name in ("top", "site"):
            known = self.suffixes.where(F.col("level") == name).select(F.col("suffix").alias(name), F.col("share").alias(f"{name}_suffix"))
            # One row at most for each URL learnt from.
            out = out.join(F.broadcast(known), name, "left").fillna(self.share, [f"{name}_suffix"])
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(out)

    def judge(self, urls: DataFrame) -> DataFrame:
        """Add ``host``, ``path`` and ``unwanted`` to rows with a ``url``."""
        columns = [*urls.columns, "host", "path", "unwanted"]
        if self.trees is None:
            host, path = host_and_path()
            return urls.withColumns({"host": host, "path": path, "unwanted": F.lit(self.share >= 0.5)})
        judged = self.trees.transform(self._described(urls))
        return judged.withColumn("unwanted", F.col("prediction") == 1).select(*columns)


def learn_urls(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> UrlModel:
    """Fit the trees to rows of ``url`` and ``unwanted``; null labels are not learnt from.

    Half of the chosen URLs gives the suffix statistics and the other half the
    trees, so that the trees see statistics as they are for new URLs.
    """
    known = labelled.where(F.col("unwanted").isNotNull()).select("url", F.col("unwanted").cast("double").alias("unwanted"))
    different = known.agg(F.approx_count_distinct("url", 0.02)).first()[0]
    parts = 1 << 30
    chosen = F.pmod(F.xxhash64("url"), parts) < int(parts * min(1.0, max_labelled / max(different, 1)))
    sample = stored(known.where(chosen).groupBy("url").agg(F.max("unwanted").alias("unwanted")).coalesce(4), "labelled-urls")
    n, share = sample.agg(F.count("unwanted"), F.coalesce(F.avg("unwanted"), F.lit(0.0))).first()
    for_suffixes = F.pmod(F.xxhash64("url", F.lit("half")), 2) == 0
    half = lexical_features(sample.where(for_suffixes))
    rest = sample.where(~for_suffixes)
    if n == 0 or rest.agg(F.count_distinct("unwanted")).first()[0] < 2:
        return UrlModel(share)
    levels = F.explode(F.array(*[F.struct(F.lit(name).alias("level"), F.col(name).alias("suffix")) for name in ("top", "site")]))
    shares = half.select(levels.alias("at"), "unwanted").groupBy("at.level", "at.suffix").agg(
        ((F.sum("unwanted") + PRIOR * share) / (F.count("unwanted") + PRIOR)).alias("share")
    )
    model = UrlModel(share, stored(shares.coalesce(1), "url-suffixes"))
    boosted = GBTClassifier(labelCol="unwanted", maxIter=TREES, maxDepth=DEPTH, seed=1)
    model.trees = boosted.fit(model._described(rest).select("features", "unwanted"))
    return model


def filtered_urls(pages: DataFrame, rules: dict[str, str], model: UrlModel) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page: the rule's verdict, else the trees'."""
    judged = model.judge(pages.select("page_id", "url")).withColumn("rule", fitting_rule(rules))
    return judged.select("page_id", "host", "path", "rule", rule_verdict(rules, F.when(F.col("unwanted"), BLOCK).otherwise(ALLOW)).alias("verdict"))


def rule_verdict(rules: dict[str, str], otherwise: Column) -> Column:
    """What ``rule`` says, or ``otherwise`` where there is none."""
    verdict = otherwise
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, decision).otherwise(verdict)
    return verdict


def labelled_by_rules(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``url, unwanted`` for the URLs that a rule decides."""
    host, path = host_and_path()
    ruled = pages.select("url", host.alias("host"), path.alias("path")).withColumn("rule", fitting_rule(rules))
    return ruled.where(F.col("rule").isNotNull()).select("url", (rule_verdict(rules, F.lit(None)) == BLOCK).alias("unwanted"))


def url_verdicts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every stored page's URL; the trees learn from the URLs that the rules decide."""
    pages = read(spark, folder, "pages")
    return filtered_urls(pages, RULES, learn_urls(labelled_by_rules(pages, RULES)))
