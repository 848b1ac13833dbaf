"""URL verdicts: a short rule list, and gradient-boosted trees where no rule fits.

The trees learn from the URLs that the rules decide. They see lexical features
only: lengths, path depth, digit ratio, character entropy, number of parameters,
and how often URLs with the same host or file suffix occur and are blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.text import lower_ascii
from ordermart.sources.storage import work_path


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)
FEATURES = ("length", "host_length", "depth", "digits", "entropy", "parameters", "host_seen", "host_blocked", "file_seen", "file_blocked")


def host_of(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: str, path: str, rules: Sequence[Rule]) -> Column:
    """The longest rule (struct of name and verdict) for the host or a domain above it whose path begins the path."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = (F.col(host) == rule.host) | F.col(host).endswith("." + rule.host)
        named = F.struct(F.lit(rule.host + rule.path).alias("name"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits & F.col(path).startswith(rule.path), named).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.char_length(text)
    each = F.transform(
        F.array_distinct(F.split(text, "")), lambda c: (size - F.char_length(F.replace(text, c, F.lit("")))) / size
    )
    bits = F.aggregate(each, F.lit(0.0), lambda total, share: total - F.when(share > 0, share * F.log2(share)).otherwise(0.0))
    return F.when(size > 0, bits).otherwise(0.0)


def _with_suffix_statistics(urls: DataFrame, suffix: str, run: str) -> DataFrame:
    """Adds how many URLs share the suffix (log) and the smoothed share of blocked ones among those with a rule."""
    blocked = F.sum((F.col("rule.verdict") == "block").cast("int"))
    urls.groupBy(suffix).agg(
        F.log1p(F.count("*")).alias(f"{suffix}_seen"),
        ((F.coalesce(blocked, F.lit(0)) + 1) / (F.count("rule.verdict") + 2)).alias(f"{suffix}_blocked"),
    ).write.parquet(f"{run}/{suffix}")
    return urls.join(urls.sparkSession.read.parquet(f"{run}/{suffix}"), suffix)


def judge(pages: DataFrame, rules: Sequence[Rule] = RULES, most_examples: int = 50_000, seed: int = 3) -> DataFrame:
    """A verdict for every URL: page_id, host, path, rule (its name or null), verdict (allow or block).

    The trees are fitted on about ``most_examples`` URLs that have a rule, drawn
    by a hash. Without examples of both verdicts, URLs without a rule are
    allowed. A null URL has an empty host and path. Other columns are ignored.
    """
    run = work_path(pages.sparkSession, "url_filter")
    url = F.coalesce("url", F.lit(""))
    urls = pages.select("page_id", url.alias("url"), host_of("url").alias("host"), path_of("url").alias("path"))
    urls = urls.withColumn("rule", rule_for("host", "path", rules)).select(
        "*",
        F.char_length("url").cast("double").alias("length"),
        F.char_length("host").cast("double").alias("host_length"),
        F.regexp_count("path", F.lit("/")).cast("double").alias("depth"),
        (F.regexp_count("url", F.lit("[0-9]")) / F.greatest(F.char_length("url"), F.lit(1))).alias("digits"),
        _entropy(F.col("url")).alias("entropy"),
        F.regexp_count("url", F.lit("[?&][^=&#]+=")).cast("double").alias("parameters"),
        F.regexp_extract("host", r"([^.]*)$", 1).alias("host_end"),
        F.regexp_extract("path", r"(\.[^./]*)?/?$", 1).alias("file_end"),
    )
    urls = urls.withColumnsRenamed({"host_end": "host_suffix", "file_end": "file_suffix"})
    for suffix in ("host_suffix", "file_suffix"):
        urls = _with_suffix_statistics(urls, suffix, run)
    names = [f.replace("_seen", "_suffix_seen").replace("_blocked", "_suffix_blocked") for f in FEATURES]
    urls = VectorAssembler(inputCols=names, outputCol="features").transform(urls)

    labelled = urls.where("rule IS NOT NULL").select("page_id", "features", (F.col("rule.verdict") == "block").cast("double").alias("label"))
    count, kinds = labelled.agg(F.count("*"), F.count_distinct("label")).first()
    if kinds == 2:
        draw = F.pmod(F.xxhash64("page_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
        examples = labelled.where(draw < most_examples / count) if count > most_examples else labelled
        model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.2, seed=seed).fit(examples)
        urls = model.transform(urls)
        guess = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    else:
        guess = F.lit("allow")
    return urls.select(
        "page_id", "host", "path", F.col("rule.name").alias("rule"), F.coalesce("rule.verdict", guess).alias("verdict")
    )
