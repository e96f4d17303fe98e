"""URL filter: listed rules first, then a model of character n-grams for all other addresses."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import stage_table

ALLOW, BLOCK = "allow", "block"
#: (verdict, host and path): a rule fits its host and all subdomains, where the path starts with its path.
RULES = ((ALLOW, "org/"), (BLOCK, "example.org/es/"), (BLOCK, "example.org/en/1"), (ALLOW, "com/fr/"), (BLOCK, "com/de/"))
#: Labelled addresses that the model is fitted on at most.
TRAINING_ROWS = 20_000
FEATURES = 1 << 16


def url_host(url: Column) -> Column:
    """Host of an address: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of an address: what follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _ngrams(value: Column, mark: str, n: int) -> Column:
    """Runs of ``n`` characters; the ends of the value count as characters."""
    whole = F.concat(F.lit("^"), value, F.lit("$"))
    found = F.regexp_extract_all(whole, F.lit(f"(?s)(?=(.{{{n}}}))."), F.lit(1))
    return F.transform(F.when(F.length(whole) < n, F.array(whole)).otherwise(found), lambda gram: F.concat(F.lit(mark), gram))


def _with_features(urls: DataFrame) -> DataFrame:
    grams = F.concat(*[_ngrams(F.col(part), part[0], n) for part in ("host", "path") for n in (3, 4)])
    return HashingTF(numFeatures=FEATURES, inputCol="_grams", outputCol="_features", binary=True).transform(
        urls.withColumn("_grams", grams)).drop("_grams")


def fit_url_model(labelled: DataFrame, most: int = TRAINING_ROWS):
    """Fit a logistic regression on ``host``, ``path`` and ``verdict`` of labelled addresses.

    At most ``most`` different addresses are used, those with the smallest hashes.
    Returns a function that adds ``_judged`` to addresses.  If all labels agree,
    so does every judgement; without labels everything is allowed.
    """
    rows = labelled.where(F.col("verdict").isin(ALLOW, BLOCK)).select("host", "path", "verdict").distinct()
    rows = stage_table(rows.orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(most), "labelled_urls")
    verdicts = [r.verdict for r in rows.select("verdict").distinct().collect()]
    if len(verdicts) < 2:
        return lambda urls: urls.withColumn("_judged", F.lit(verdicts[0] if verdicts else ALLOW))
    training = _with_features(rows).select("_features", (F.col("verdict") == BLOCK).cast("double").alias("_label"))
    model = LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_prediction", probabilityCol="",
                               rawPredictionCol="", regParam=1e-4, maxIter=50).fit(training)
    return lambda urls: model.transform(_with_features(urls)).withColumn(
        "_judged", F.when(F.col("_prediction") == 1, BLOCK).otherwise(ALLOW)).drop("_features", "_prediction")


def filter_urls(pages: DataFrame, url: str = "url", labelled: DataFrame | None = None, rules: tuple = RULES,
                most: int = TRAINING_ROWS) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` ("allow" or "block") to every page; columns of these names are replaced.

    The longest fitting rule decides; ``rules`` is a short list.  Where none fits,
    ``rule`` is NULL and the model decides.  It learns from ``labelled`` (columns
    ``url`` and ``verdict``) or, if that is not given, from the addresses that rules decide.
    A NULL address, or one without ``://``, has an empty host and path.
    """
    def fits(rule: str) -> Column:
        host, path = rule.split("/", 1)
        return ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")

    ordered = sorted(rules, key=lambda r: -len(r[1]))
    split = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    ruled = split.withColumn("rule", F.coalesce(*[F.when(fits(text), text) for _, text in ordered], F.lit(None).cast("string")))
    listed = F.coalesce(*[F.when(F.col("rule") == text, verdict) for verdict, text in ordered], F.lit(None).cast("string"))
    if labelled is None:
        known = ruled.select("host", "path", listed.alias("verdict"))
    else:
        known = labelled.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "verdict")
    judged = fit_url_model(known, most)(ruled)
    return judged.withColumn("verdict", F.coalesce(listed, "_judged")).drop("_judged")
