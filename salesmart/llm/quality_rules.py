"""Rule-based quality filter whose cutoffs carry a statistical guarantee.

Every document gets a few statistics, each higher for worse text. A cutoff per
statistic and stratum is chosen on labelled documents: it is the lowest value
that provably rejects few good ones. With n good labelled documents in a stratum,
a cutoff that rejects k of them is accepted when

    P(Binomial(n, risk) <= k) <= error / tests

which is the exact one-sided binomial bound: if the true rate of false rejection
were above ``risk``, so few rejections would be that unlikely. ``tests`` is the
number of statistics times strata (Bonferroni), so all cutoffs hold together with
probability 1 - ``error``. A stratum with too few good labels gets no cutoff for
any statistic and rejects nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import split_words, text_of, window_hashes

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Statistics that a cutoff is chosen for; higher is worse.
STATISTICS = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "long_words": "word_chars / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
}


def _repeat_words() -> Column:
    """Words inside an eight-word window that occurs at least twice in the text.

    Windows are compared by 64-bit hash. Their (hash, position) pairs are sorted,
    equal neighbours give the repeated positions, and the words those windows
    cover are counted from the sorted positions, each word once.
    """
    w = REPEAT_WINDOW
    return F.expr(f"""
        IF(size(array_distinct(windows)) = size(windows), 0L,
          element_at(transform(array(array_sort(transform(windows, (h, i) -> struct(h AS h, i AS i)))), s ->
            element_at(transform(array(array_sort(filter(transform(s, (x, k) ->
                IF((k > 0 AND s[greatest(k - 1, 0)].h = x.h) OR (k < size(s) - 1 AND s[least(k + 1, size(s) - 1)].h = x.h), x.i, NULL)
              ), p -> p IS NOT NULL))), at ->
              aggregate(transform(at, (p, k) -> IF(k = size(at) - 1, {w}, least({w}, at[least(k + 1, size(at) - 1)] - p))), 0L, (a, b) -> a + b)
            ), 1)
          ), 1))
    """)


def text_statistics(docs: DataFrame, text: str, keep: dict[str, str]) -> DataFrame:
    """The columns ``keep`` (new name: column) and the counts that the rules use, for whole texts."""
    raw = docs.select(*[F.col(f"`{c}`").alias(n) for n, c in keep.items()], text_of(text).alias("body"))
    words = raw.withColumn("words", split_words(F.col("body")))
    lines = words.withColumn("lines", F.expr(r"filter(split(body, '\n'), l -> length(btrim(l, ' \t\n\u000b\u000c\r')) > 0)"))
    hashed = lines.select(
        *keep,
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace("body", r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        F.length(F.regexp_replace("body", r"[^\p{Lu}]+", "")).cast("bigint").alias("n_capitals"),
        F.length(F.regexp_replace("body", r"[^!?:;=/{}\[\]_~^]+", "")).cast("bigint").alias("n_marks"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("words", lambda x: F.xxhash64(x)).alias("hashes"),
    )
    counts = [c for c in hashed.columns if c != "hashes"]
    windows = hashed.select(*counts, window_hashes("hashes", REPEAT_WINDOW).alias("windows"))
    return windows.select(*counts, _repeat_words().cast("bigint").alias("n_repeat_words"))


def allowed_rejections(n: str, risk: float, error: str) -> Column:
    """The largest k with P(Binomial(n, risk) <= k) <= error, or -1 if there is none.

    Terms follow from each other by their ratio, in logarithms, so that large n
    does not underflow. The loop runs over k up to the mean, where the sum is past
    any sensible error.
    """
    return F.expr(f"""
        aggregate(sequence(0, CAST(ceil({n} * {risk}D) AS INT)),
          named_struct('term', CAST({n} * ln(1 - {risk}D) AS DOUBLE), 'total', 0D, 'k', -1),
          (a, k) -> named_struct(
            'term', a.term + IF(k < {n}, ln(({n} - k) / (k + 1D)) + ln({risk}D / (1 - {risk}D)), -1e9D),
            'total', a.total + exp(a.term),
            'k', IF(a.total + exp(a.term) <= {error}, k, a.k)),
          a -> a.k)
    """)


def choose_cutoffs(stats: DataFrame, labels: DataFrame, risk: float = 0.03, error: float = 0.05) -> DataFrame:
    """Cutoffs per stratum and statistic: stratum, statistic, cutoff. Values above the cutoff are rejected.

    ``stats`` has doc_id, stratum and the statistics; ``labels`` has doc_id and
    good (boolean). The good documents' values are counted per distinct value, so
    that what is ranked is small, and ranked downwards: the cutoff is the lowest
    value with at most the allowed number of good documents above it. ``risk`` is
    shared out among the statistics, so it bounds what all of them reject together.
    """
    good = stats.join(labels.where("good").select("doc_id").distinct(), "doc_id", "left_semi")
    named = ", ".join(f"'{name}', round({value}, 4)" for name, value in STATISTICS.items())
    long = good.select("stratum", F.expr(f"stack({len(STATISTICS)}, {named}) AS (statistic, value)"))
    counted = long.groupBy("stratum", "statistic", "value").agg(F.count("*").alias("n"))
    sizes = counted.groupBy("stratum", "statistic").agg(F.sum("n").alias("n_good")).withColumn("tests", F.expr("count(*) OVER ()"))
    limits = sizes.withColumn("allowed", allowed_rejections("n_good", risk / len(STATISTICS), f"({error}D / tests)"))
    above = counted.withColumn("above", F.expr(
        "coalesce(sum(n) OVER (PARTITION BY stratum, statistic ORDER BY value DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"))
    return (
        above.join(limits.select(F.col("stratum").alias("of"), F.col("statistic").alias("by"), "allowed"),
                   F.col("stratum").eqNullSafe(F.col("of")) & (F.col("statistic") == F.col("by")))
        .where(F.col("above") <= F.col("allowed"))
        .groupBy("stratum", "statistic").agg(F.min("value").alias("cutoff"))
    )


def apply_rules(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    stratum: str = "lang",
    label: str = "quality",
    risk: float = 0.03,
    error: float = 0.05,
) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``failed_rules`` and ``kept``.

    Fixed rules come first: fewer than 20 words, or more than 30 % of the words in
    repeated windows. Others are held against their stratum's cutoffs. Null texts
    count as empty and fail the fixed rules. Null strata form a stratum. Documents
    without labels are judged alike. Without labels only the fixed rules apply.
    """
    stats = text_statistics(docs, text, {"doc_id": doc_id, "stratum": stratum}).checkpoint()
    judged = labels.select(F.col(doc_id).alias("doc_id"), (F.col(label) == 1).alias("good"))
    cutoffs = choose_cutoffs(stats, judged, risk, error)
    #: one row per stratum; strata are few (languages), and adaptive execution picks the join
    limits = cutoffs.groupBy(F.col("stratum").alias("of")).agg(F.map_from_entries(F.collect_list(F.struct("statistic", "cutoff"))).alias("cutoffs"))
    broken = [F.when(F.expr(f"round({value}, 4) > cutoffs['{name}']"), F.lit(name)) for name, value in STATISTICS.items()]
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        stats.join(F.broadcast(limits), F.col("stratum").eqNullSafe(F.col("of")), "left")
        .withColumn("base_failed", base_failed)
        .withColumn("failed_rules", F.array_compact(F.array(*broken)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .select("doc_id", "stratum", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")
    )
