"""Quality rules whose cutoffs are chosen so that few good documents are rejected.

Everything here is built from Spark's own expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import stage_table

SPACE = r" \t-\r"
#: Score of each rule: a share of the characters in words. High scores speak against a text.
RULES = {"symbol_share": r"#*$%&|<>", "capital_share": "A-Z", "exclamation_share": "!"}
#: Cutoffs that a rule may take.
CUTOFFS = (0.02, 0.03, 0.05, 0.08, 0.12, 0.2, 0.3, 0.5, 0.8)
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _count(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]++", ""))


def add_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts of words, characters and repetition to each text (NULL counts as empty).

    Words are runs without ASCII white space.  ``word_chars`` counts code points
    in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` lines
    with a word that equal an earlier line, and ``n_repeat_words`` the words
    inside 5-word windows that occur twice or more in the text.  Windows are
    compared by 64-bit hashes.  ``scores`` maps each rule of ``RULES`` to its share.
    Columns of the same names are replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    trimmed = F.btrim(value, F.lit(" \t\n\x0b\x0c\r"))
    split = docs.withColumns({
        "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]++")),
        "_lines": lines})
    size = F.size("_words")
    hashed = split.withColumns({
        "n_words": size.cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "_windows": F.when(size >= 5, F.transform(F.sequence(F.lit(0), size - 5), lambda i: F.xxhash64(
            *[F.get("_words", i + k) for k in range(5)]))).otherwise(F.array().cast("array<bigint>"))})
    # Windows sorted by hash stand beside their equals; the places of those, in order, cover the repeated words.
    repeated = F.expr("""
        aggregate(
          array_sort(flatten(transform(
            array(array_sort(transform(_windows, (h, i) -> named_struct('h', h, 'i', i)))),
            s -> transform(filter(s, (x, k) -> x.h <=> get(s, k - 1).h or x.h <=> get(s, k + 1).h), x -> x.i)))),
          named_struct('words', 0, 'end', 0),
          (a, i) -> named_struct('words', a.words + i + 5 - greatest(i, a.end), 'end', i + 5),
          a -> a.words)""")
    counted = hashed.withColumns({
        "word_chars": (F.length(value) - _count(value, SPACE)).cast("bigint"),
        "n_symbols": _count(value, RULES["symbol_share"]).cast("bigint"),
        "n_repeat_words": F.when(F.size("_windows") == F.size(F.array_distinct("_windows")), 0)
                           .otherwise(repeated).cast("bigint"),
        "_others": F.array(*[_count(value, c) for rule, c in RULES.items() if rule != "symbol_share"])})
    counts = [F.col("n_symbols"), *[F.get("_others", F.lit(i)) for i in range(len(RULES) - 1)]]
    share = lambda n: F.when(F.col("word_chars") > 0, n / F.col("word_chars")).otherwise(0.0)
    return counted.withColumn("scores", F.create_map(*[x for rule, n in zip(RULES, counts) for x in (F.lit(rule), share(n))])) \
        .drop("_words", "_lines", "_windows", "_others")


def _log_factorial(n: Column) -> Column:
    """Logarithm of n!, by Stirling's series after eight steps up; exact to about 14 digits."""
    x = n + 9.0
    steps = n + 1.0
    for k in range(2, 9):
        steps = steps * (n + float(k))
    return ((x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x)
            + 1 / (1260 * x * x * x * x * x)) - F.log(steps)


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """Chance of at most ``k`` hits in ``n`` trials of chance ``p``, for ``k`` up to about ``n * p``.

    Terms so far below ``k`` that a double cannot hold their share are not summed,
    which keeps the work at the square root of ``n``; larger ``k`` give a value that is too small.
    """
    reach = F.ceil(F.sqrt(n * (1500 * p))).cast("bigint") + 1500
    term = lambda j: F.exp(_log_factorial(n) - _log_factorial(j) - _log_factorial(n - j)
                           + j * math.log(p) + (n - j) * math.log1p(-p))
    return F.aggregate(F.sequence(F.greatest(F.lit(0), k - reach), k), F.lit(0.0), lambda total, j: total + term(j))


def choose_cutoffs(scored: DataFrame, labels: DataFrame, id: str = "doc_id", stratum: str = "lang",
                   quality: str = "quality", max_rejected: float = 0.05, error: float = 0.05) -> DataFrame:
    """The lowest safe cutoff of each rule in each stratum: columns ``stratum`` and ``cutoffs`` (a map).

    A rule rejects scores above its cutoff.  With probability 1 - ``error``, no
    stratum loses more than ``max_rejected`` of its good documents to all rules
    together.  Every rule gets an equal part of that allowance.  A cutoff is safe
    if so few labelled good documents exceed it that a rule rejecting more than
    its part would do this well with a chance of at most ``error`` divided by the
    number of rules and strata.  Each rule's cutoffs are tested from the highest
    down until one fails, so they need no further correction.

    Labelled documents serve only this choice.  Rules without a safe cutoff, for
    want of labels, are absent from the map and reject nothing.
    """
    part = max_rejected / len(RULES)
    good = labels.where(F.col(quality) == 1).select(id).distinct()
    cutoffs = F.array(*map(F.lit, CUTOFFS))
    # Each score falls between two cutoffs; counts of these bins are all that the choice needs.
    bins = stage_table(scored.select(id, F.col(stratum).alias("stratum"), "scores").join(good, id).select(
        "stratum", F.explode("scores").alias("rule", "score")).groupBy(
        "stratum", "rule", F.size(F.filter(cutoffs, lambda c: c < F.col("score"))).alias("passed")).agg(
        F.count("*").alias("n")), "score_bins")
    totals = bins.groupBy("stratum", "rule").agg(F.sum("n").alias("good"), F.collect_list(F.struct("passed", "n")).alias("bins"))
    above = lambda i: F.aggregate("bins", F.lit(0).cast("bigint"), lambda total, b: total + F.when(b["passed"] > i, b["n"]).otherwise(0))
    tests = totals.select("stratum", "rule", "good", F.posexplode(cutoffs).alias("i", "cutoff"), "bins") \
        .select("stratum", "rule", "good", "cutoff", above(F.col("i")).alias("rejected"))
    allowed = error / max(1, totals.select("stratum").distinct().count() * len(RULES))
    likely = F.when(F.col("rejected") < F.col("good") * part, binomial_cdf(F.col("rejected"), F.col("good"), part)).otherwise(1.0)
    safe = tests.where(likely <= allowed)
    return safe.groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff")).groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def judge_quality(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", stratum: str = "lang",
                  max_rejected: float = 0.05, error: float = 0.05) -> DataFrame:
    """Judge every document: statistics, ``base_failed``, ``broken_rules`` and ``kept``.

    ``base_failed`` marks texts of fewer than ten words or with more than a fifth
    of their words in repeated windows.  Others are kept unless they exceed a
    cutoff of :func:`choose_cutoffs` for their stratum.  ``labels`` holds ids with
    ``quality`` 1 for good documents.  Returns one row per row of ``docs``: the id,
    the stratum and the results.  A NULL stratum is a stratum of its own.
    """
    scored = stage_table(add_text_statistics(docs.select(id, F.col(stratum).alias("stratum"), F.col(text).alias("text")),
                                             "text").drop("text"), "statistics")
    chosen = choose_cutoffs(scored, labels, id, "stratum", max_rejected=max_rejected, error=error)
    return _judged(scored, chosen).select(id, *STATISTICS, "base_failed", "broken_rules", F.col("stratum").alias(stratum), "kept")


def _judged(scored: DataFrame, chosen: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``broken_rules`` and ``kept`` to rows with statistics and a ``stratum``.

    The cutoffs are written first: Spark then knows their size, and rows need not move to meet a small table.
    """
    chosen = stage_table(chosen.withColumnRenamed("stratum", "_stratum"), "cutoffs")
    broken = F.filter(F.array(*map(F.lit, RULES)), lambda rule: F.coalesce(
        F.element_at("scores", rule) > F.try_element_at("cutoffs", rule), F.lit(False)))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return scored.join(chosen, F.col("stratum").eqNullSafe(F.col("_stratum")), "left") \
        .withColumns({"base_failed": failed, "broken_rules": broken}) \
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))


def drop_low_quality(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
                     stratum: str = "lang") -> DataFrame:
    """``docs`` without the rows that :func:`judge_quality` rejects; rows without id stay.

    Each row is judged by its own text, also where several share an id.  Texts are read twice, once to
    choose the cutoffs and once to judge, and stay where they are.
    """
    columns = {c: f"_column{i}" for i, c in enumerate(docs.columns)}
    rows = docs.withColumnsRenamed(columns).withColumn("stratum", F.col(columns[stratum]))
    scored = add_text_statistics(rows, columns[text])
    chosen = choose_cutoffs(scored, labels.withColumnRenamed(id, columns[id]), columns[id], "stratum")
    return _judged(scored, chosen).where(F.col("kept") | F.col(columns[id]).isNull()).select(
        *[F.col(new).alias(c) for c, new in columns.items()])
