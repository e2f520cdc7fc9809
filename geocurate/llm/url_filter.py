"""Allowing and blocking of URLs by rules, and by a model learnt from what the rules decide."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocurate.llm.storage import stored

ALLOW, BLOCK = "allow", "block"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FEATURES = (
    "url_length", "host_length", "path_length", "depth", "host_labels", "digit_share", "hyphens",
    "entropy", "parameters", "suffix_blocked", "suffix_rows",
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path; both empty without ``://``."""
    at = F.position(F.lit("://"), url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _CAPITALS, _CAPITALS.lower())
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits the columns host and path, or null.

    A rule is a host and the start of a path, as in ``example.org/en/``. It fits the host and its
    subdomains. The rules are written by people and become one expression, so keep them to hundreds.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character."""
    letters = F.array_distinct(F.split(text, ""))
    share = F.transform(letters, lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / F.length(text))
    return F.aggregate(F.filter(share, lambda p: p > 0), F.lit(0.0), lambda total, p: total - p * F.log2(p))


def _lexical(rows: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))

    def count(pattern: str) -> Column:
        return F.regexp_count(url, F.lit(pattern)).cast("double")

    return rows.select(
        "*",
        F.length(url).cast("double").alias("url_length"),
        F.length("host").cast("double").alias("host_length"),
        F.length("path").cast("double").alias("path_length"),
        F.regexp_count("path", F.lit("/")).cast("double").alias("depth"),
        F.size(F.split("host", r"\.")).cast("double").alias("host_labels"),
        (count("[0-9]") / F.greatest(F.length(url), F.lit(1))).alias("digit_share"),
        count("-").alias("hyphens"),
        F.coalesce(F.when(url != "", _entropy(url)), F.lit(0.0)).alias("entropy"),
        count("[?&][^&#]").alias("parameters"),
    )


def judge_urls(
    pages: DataFrame, rules: dict[str, str], id_column: str = "page_id", url_column: str = "url", training_rows: int = 100_000
) -> DataFrame:
    """Judges every URL by the longest rule that fits it, and the others by a model.

    ``rules`` maps rules (see :func:`longest_rule`) to "allow" or "block". Gradient-boosted trees
    learn from about ``training_rows`` of the URLs that a rule decides, chosen by a hash of the URL,
    and see only lexical features and how the rules judge the URL's suffix (the last label of its
    host). If the rules decide all of those URLs alike, or none, the others get that verdict, or
    "allow".

    Returns one row per input row: the id column, host, path, rule, verdict and blocked_chance (null
    where a rule decides). A URL that is null or has no ``://`` has an empty host and path.
    """
    host, path = host_and_path(F.col(url_column))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", longest_rule(rules)).withColumn("suffix", F.substring_index("host", ".", -1))
    ruled = reduce(lambda other, r: F.when(F.col("rule") == r, F.lit(rules[r])).otherwise(other), rules, F.lit(None).cast("string"))
    rows = rows.withColumn("ruled", ruled)

    blocked = F.count_if(F.col("ruled") == BLOCK)
    suffixes = stored(
        rows.where("ruled is not null")
        .groupBy("suffix")
        .agg(F.count("*").alias("n"), blocked.alias("n_blocked"))
        .select("suffix", "n", "n_blocked", ((F.col("n_blocked") + 1) / (F.col("n") + 2)).alias("suffix_blocked"), F.log1p("n").alias("suffix_rows")),
        "url-suffixes",
    )
    total, total_blocked = suffixes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("n_blocked"), F.lit(0))).first()
    columns = [F.col("id").alias(id_column), "host", "path", "rule"]
    if total_blocked in (0, total):
        verdict = F.coalesce("ruled", F.lit(BLOCK if total_blocked else ALLOW)).alias("verdict")
        return rows.select(*columns, verdict, F.lit(None).cast("double").alias("blocked_chance"))

    known = _lexical(rows).join(suffixes.drop("n", "n_blocked"), "suffix", "left").fillna({"suffix_blocked": 0.5, "suffix_rows": 0.0})
    known = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)
    chosen = F.pmod(F.xxhash64("url", "id"), F.lit(1 << 30)) < int(min(1.0, training_rows / total) * (1 << 30))
    examples = known.where(F.col("ruled").isNotNull() & chosen).select("features", (F.col("ruled") == BLOCK).cast("double").alias("label"))
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=1).fit(stored(examples, "url-examples"))
    judged = trees.transform(known)
    chance = F.when(F.col("ruled").isNull(), vector_to_array("probability")[1])
    verdict = F.coalesce("ruled", F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW))
    return judged.select(*columns, verdict.alias("verdict"), chance.alias("blocked_chance"))
