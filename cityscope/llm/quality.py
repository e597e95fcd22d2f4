"""Quality rules whose cutoffs are certified on labelled documents.

Every rule measures one share of a text (symbols, capitals, repeated words,
repeated lines, separators) and rejects documents above a cutoff. Cutoffs are
not guessed: a cutoff is allowed only if the labelled good documents prove, by
an exact binomial test, that it rejects at most a stated share of good
documents. Proof is asked for separately in every stratum (language).

* Cutoffs of a rule are tested from the most lenient to the strictest and
  testing stops at the first failure, which needs no correction within a rule;
  across rules and strata the error level is divided (Bonferroni).
* Among the allowed cutoffs, the one that rejects the most bad documents net of
  good ones is used, the most lenient at a tie. Without an allowed cutoff, or
  without any gain, the rule rejects nothing in that stratum.

Everything is DataFrame expressions; text measures are computed within the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityscope.llm.tables import SPACES, WORD, read_table, stored

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
LANGUAGES = ("en", "de", "fr", "es")
OTHER = "other"
CUTOFFS = (0.01, 0.02, 0.03, 0.05, 0.07, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
MAX_FALSE_REJECTION = 0.02
ERROR_LEVEL = 0.05


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with these measures of every whole text:
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_capitals and
    n_separators (words without a letter or digit). A null text has no words."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    step = (
        docs.withColumns({
            "_hashes": F.transform(
                F.regexp_extract_all(body, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)
            ),
            "_lines": lines,
            "word_chars": F.length(F.translate(body, SPACES, "")).cast("long"),
            "n_symbols": F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long"),
            "n_capitals": F.regexp_count(body, F.lit(r"\p{Lu}")).cast("long"),
            "n_separators": F.regexp_count(
                body, F.lit(r"(?<![^\x20\x09-\x0D])[^\p{L}\p{N}\x20\x09-\x0D]++(?![^\x20\x09-\x0D])")
            ).cast("long"),
        })
        .withColumns({
            "n_words": F.size("_hashes").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": _window_hashes(F.col("_hashes")),
        })
        .drop("_hashes", "_lines")
    )
    # Most texts repeat no window; only the others sort theirs.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    step = step.withColumn(
        "_sorted",
        F.when(repeats, F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    ).drop("_windows")
    again = F.filter("_sorted", lambda w, k: _same_hash(w, k - 1) | _same_hash(w, k + 1))
    step = step.withColumn("_starts", F.array_sort(F.transform(again, lambda w: w["i"]))).drop("_sorted")
    covered = F.aggregate(
        "_starts",
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
        lambda a: a["n"],
    )
    return step.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_starts")


def _window_hashes(hashes: Column) -> Column:
    starts = F.when(F.size(hashes) >= WINDOW, F.sequence(F.lit(0), F.size(hashes) - WINDOW))
    return F.coalesce(
        F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])),
        F.array().cast("array<bigint>"),
    )


def _same_hash(window: Column, k: Column) -> Column:
    return F.coalesce(F.get(F.col("_sorted"), k)["h"] == window["h"], F.lit(False))


def base_failed() -> Column:
    """Too short, or too much of the text in repeated word windows."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def rule_shares() -> dict[str, Column]:
    """What each rule measures, as a share between 0 and about 1."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "symbols": F.col("n_symbols") / chars,
        "capitals": F.col("n_capitals") / chars,
        "separators": F.col("n_separators") / words,
        "repeated_words": F.col("n_repeat_words") / words,
        "repeated_lines": F.col("n_dup_lines") / words,
    }


def log_gamma(x: Column) -> Column:
    """ln gamma(x) for x >= 1: Stirling's series, shifted up by eight."""
    y = x + 8
    product = x
    for k in range(1, 8):
        product = product * (x + k)
    series = 1 / (12 * y) - 1 / (360 * F.pow(y, 3)) + 1 / (1260 * F.pow(y, 5))
    return (y - 0.5) * F.ln(y) - y + 0.9189385332046727 + series - F.ln(product)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) of a binomial(n, p) where k is below the mean, else 1.

    Sums the terms from k downwards, each from the one above it. Terms over 40
    standard deviations below k are less than the smallest double and left
    out, so the work grows with the root of n."""
    k, n = k.cast("double"), n.cast("double")
    first = F.exp(
        log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1)
        + k * F.ln(F.lit(p)) + (n - k) * F.ln(F.lit(1 - p))
    )
    reach = F.least(k, 40 * F.ceil(F.sqrt(n * p * (1 - p))) + 50).cast("int")
    terms = F.aggregate(
        F.sequence(F.lit(0), reach),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total")),
        lambda a, j: F.struct(
            (a["term"] * (k - j) * (1 - p) / ((n - k + j + 1) * p)).alias("term"),
            (a["total"] + a["term"]).alias("total"),
        ),
        lambda a: a["total"],
    )
    return F.when(k < n * p, first * terms).otherwise(1.0)


def stratum(lang: Column, languages: Sequence[str] = LANGUAGES) -> Column:
    """The language if listed, else one common stratum, also for null: so the
    number of strata is fixed whatever the column holds."""
    return F.when(lang.isin(*languages), lang).otherwise(OTHER)


def certified_cutoffs(
    labelled: DataFrame,
    strata: int = len(LANGUAGES) + 1,
    max_false_rejection: float = MAX_FALSE_REJECTION,
    error_level: float = ERROR_LEVEL,
) -> DataFrame:
    """One row per stratum with a cutoff column per rule (null: reject nothing).

    ``labelled`` holds text measures, ``stratum`` and ``good`` (boolean) of the
    labelled documents; all of them count. With probability 1 - error_level, no
    cutoff of any rule and stratum rejects more than ``max_false_rejection`` of
    the good documents."""
    rules = rule_shares()
    above = F.array(*[F.lit(c) for c in CUTOFFS])
    level = error_level / (strata * len(rules))
    # How many cutoffs each value exceeds, counted: at most strata x rules x
    # 2 x (cutoffs + 1) rows, whatever the number of labels.
    counts = (
        labelled.select("stratum", "good", F.explode(F.create_map(
            *[part for name, share in rules.items() for part in (F.lit(name), share)]
        )).alias("rule", "share"))
        .withColumn("exceeds", F.size(F.filter(above, lambda c: F.col("share") > c)))
        .groupBy("stratum", "rule", "good", "exceeds")
        .agg(F.count("*").alias("n"))
    )
    good, bad = F.col("good"), ~F.col("good")
    hit = F.col("exceeds") > F.col("place")
    tested = (
        counts.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(len(CUTOFFS) - 1))))
        .groupBy("stratum", "rule", "place")
        .agg(
            F.coalesce(F.sum(F.when(good, F.col("n"))), F.lit(0)).alias("n_good"),
            F.coalesce(F.sum(F.when(good & hit, F.col("n"))), F.lit(0)).alias("lost_good"),
            F.coalesce(F.sum(F.when(bad & hit, F.col("n"))), F.lit(0)).alias("caught_bad"),
        )
        .withColumn("passes", binomial_tail(F.col("lost_good"), F.col("n_good"), max_false_rejection) <= level)
    )
    # A failure at a more lenient cutoff ends the tests of this rule.
    failed = F.max(F.struct(~F.col("passes"), "place")).over(Window.partitionBy("stratum", "rule"))
    best = F.max_by(
        "place", F.when(F.col("gain") > 0, F.struct("gain", "place"))
    )
    return (
        tested.withColumn("failed", failed)
        .where("NOT failed.col1 OR place > failed.place")
        .withColumn("gain", F.col("caught_bad") - F.col("lost_good"))
        .groupBy("stratum")
        .pivot("rule", list(rules))
        .agg(F.get(above, best))
        .withColumnsRenamed({name: f"max_{name}" for name in rules})
    )


def judge(measures: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measures`` (with ``stratum``) plus base_failed and kept. ``cutoffs``
    has a row per stratum, a fixed number, and is sent to every task."""
    rejected = F.lit(False)
    for name, share in rule_shares().items():
        rejected = rejected | F.coalesce(share > F.col(f"max_{name}"), F.lit(False))
    return (
        measures.join(F.broadcast(cutoffs), "stratum", "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & ~rejected)
    )


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and verdict of every row of ``docs`` (doc_id, text, lang).

    ``labels`` (doc_id, quality: 1 good, 0 bad, null ignored) certify the
    cutoffs. A null or empty text has no words and fails as too short; repeated
    rows are judged alike; without labels only the base rules reject; columns
    other than the three are ignored."""
    measures = stored(
        text_measures(docs.select("doc_id", "text", stratum(F.col("lang")).alias("stratum"))).drop("text")
    )
    return judge(measures, labelled_cutoffs(measures, labels))


def labelled_cutoffs(measures: DataFrame, labels: DataFrame) -> DataFrame:
    known = labels.where("quality IS NOT NULL").select("doc_id", (F.col("quality") == 1).alias("good"))
    return certified_cutoffs(measures.join(known, "doc_id"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with their columns.

    The verdicts are stored before they are used: a filter on measures that are
    still to be computed would compute them again for every word."""
    measures = stored(text_measures(docs.select(
        "doc_id", "text", stratum(F.col("lang")).alias("stratum"), F.xxhash64("text").alias("_hash")
    )).drop("text"))
    good = judge(measures, labelled_cutoffs(measures, labels)).where("kept")
    good = good.select(F.col("doc_id").alias("_doc"), "_hash")
    return docs.join(good, (docs.doc_id == good["_doc"]) & (F.xxhash64(docs.text) == good["_hash"]), "left_semi")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's word counts, repetition and quality verdict."""
    judged = judge_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_capitals", "n_separators", "stratum",
    )
