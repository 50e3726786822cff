"""Reject documents whose statistics are outliers among texts of their kind.

Fixed rules come first: too few words, or too many words in repeated passages.
The remaining judgement is relative.  For every language and source the usual
mix of a few transformed statistics is estimated by its minimum covariance
determinant: the mean and covariance of the tightest three quarters of the
documents, which outliers cannot distort.  A document is rejected when its
Mahalanobis distance from that mix is too large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.common import broadcast_if_small, let, read_table, saved, words

WINDOW = 8
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

FEATURES = ("length", "word_length", "symbols", "repeats", "lines")
CORE = 0.75
# smallest spread that counts as usual variation, per feature; most texts have
# no symbols at all, and 0.03 is the root of one symbol in a thousand characters
LEAST_SPREAD = (0.3, 0.3, 0.03, 0.1, 0.1)
# makes the covariance of the central 75 % match that of all rows, for five normal features
CONSISTENCY = 1.41
MAX_DISTANCE = 60.0
MIN_GROUP = 200


def repeated_words(tokens: Column) -> Column:
    """Number of words that lie in a window of :data:`WINDOW` words occurring twice or more."""
    def covered(hashes: Column) -> Column:
        marked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(s: Column) -> Column:
            twice = F.filter(s, lambda x, j: (F.get(s, j - 1).h.eqNullSafe(x.h)) | (F.get(s, j + 1).h.eqNullSafe(x.h)))
            return F.sort_array(F.transform(twice, lambda x: x.i))

        def total(p: Column) -> Column:
            steps = F.transform(p, lambda at, j: F.least(F.lit(WINDOW), F.coalesce(F.get(p, j + 1) - at, F.lit(WINDOW))))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(let(marked, positions), total))

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - WINDOW + 1), lambda i: F.xxhash64(F.slice(w, i, WINDOW)))

    return let(tokens, lambda w: F.when(F.size(w) <= WINDOW, F.lit(0).cast("long")).otherwise(let(windows(w), covered)))


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts behind the rules, one row per input row."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    counts = docs.select("doc_id", "lang", "source", text.alias("text"), words(text).alias("tokens"))
    return counts.select(
        "doc_id", "lang", "source", F.size("tokens").cast("long").alias("n_words"),
        F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda rows: F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"),
        F.size(lines).alias("n_lines"), repeated_words(F.col("tokens")).alias("n_repeat_words"))


def _distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from the row's group, by forward substitution."""
    rows = rows.join(broadcast_if_small(estimates), "kind")
    for i, f in enumerate(FEATURES):
        left = F.col(f) - F.col(f"m{i}") - sum((F.col(f"l{i}{j}") * F.col(f"z{j}") for j in range(i)), F.lit(0.0))
        rows = rows.withColumn(f"z{i}", left / F.col(f"l{i}{i}"))
    squares = sum((F.col(f"z{i}") ** 2 for i in range(1, len(FEATURES))), F.col("z0") ** 2)
    return rows.withColumn("distance", squares)


def _factors(moments: DataFrame) -> DataFrame:
    """Means and the Cholesky factor of each group's covariance, one row per group."""
    d = range(len(FEATURES))
    table = moments
    for i in d:
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            least = F.lit(LEAST_SPREAD[i] ** 2)
            table = table.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, least)) if i == j else rest / F.col(f"l{j}{j}"))
    spread = sum((F.log(f"l{i}{i}") for i in d), F.lit(0.0))
    return saved(table.select("kind", *[f"m{i}" for i in d], *[f"l{i}{j}" for i in d for j in range(i + 1)],
                              spread.alias("spread")))


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates of :data:`FEATURES` per ``kind``.

    Starts from medians and median deviations.  Then each step keeps the three
    quarters of a group nearest to the current estimate and estimates again,
    which never widens the covariance; it ends when the determinants stop
    falling.  Nearness is counted in narrow bins of the distance, so no group
    is sorted or gathered.
    """
    d = range(len(FEATURES))
    middle = rows.groupBy("kind").agg(*[F.percentile_approx(f, 0.5, 100_000).alias(f"m{i}") for i, f in enumerate(FEATURES)])
    apart = (rows.join(broadcast_if_small(saved(middle)), "kind").groupBy("kind", *[f"m{i}" for i in d])
             .agg(*[(1.4826 * F.percentile_approx(F.abs(F.col(f) - F.col(f"m{i}")), 0.5, 100_000)).alias(f"s{i}")
                    for i, f in enumerate(FEATURES)]))
    start = apart.select("*", *[(F.col(f"s{i}") ** 2 if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i in d for j in range(i + 1)])
    estimates, spread = _factors(start), None
    while True:
        placed = _distance(rows, estimates).withColumn("bin", F.floor(32 * F.log1p("distance")))
        counts = placed.groupBy("kind", "bin").agg(F.count("*").alias("n"))
        upto = F.sum("n").over(Window.partitionBy("kind").orderBy("bin"))
        core = (counts.withColumn("upto", upto).withColumn("all", F.sum("n").over(Window.partitionBy("kind")))
                .where(F.col("upto") >= CORE * F.col("all")).groupBy("kind").agg(F.min("bin").alias("last")))
        near = placed.join(broadcast_if_small(saved(core)), "kind").where("bin <= last")
        moments = near.groupBy("kind").agg(
            *[F.avg(f).alias(f"m{i}") for i, f in enumerate(FEATURES)],
            *[(CONSISTENCY * F.covar_pop(FEATURES[i], FEATURES[j])).alias(f"c{i}{j}") for i in d for j in range(i + 1)])
        found = _factors(moments)
        total = found.agg(F.sum("spread")).first()[0]
        if total is None or spread is not None and total > spread - 1e-3:
            return estimates if spread is not None else found
        estimates, spread = found, total


def judge(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Judge every document by the fixed rules and as an outlier of its language and source.

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under
    20 words, or over 30 % of words in repeated windows), ``kept`` and
    ``distance`` (null where the fixed rules decide).  A null text counts as
    empty.  Null languages and sources are groups of their own; groups with
    under :data:`MIN_GROUP` documents to judge are estimated together.  Other
    columns are ignored; an empty table gives an empty result.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = saved(text_counts(docs).withColumn("base_failed", failed))
    n = F.greatest("n_words", F.lit(1))
    open_rows = rows.where("not base_failed").withColumns({
        "length": F.log1p("n_words"), "word_length": F.col("word_chars") / n,
        "symbols": F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        "repeats": F.sqrt(F.col("n_repeat_words") / n), "lines": F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)))})
    kind = F.to_json(F.struct("lang", "source"))
    large = open_rows.groupBy(kind.alias("known")).count().where(F.col("count") >= MIN_GROUP).select("known")
    open_rows = (open_rows.join(broadcast_if_small(saved(large)), kind == F.col("known"), "left")
                 .withColumn("kind", F.coalesce("known", F.lit("rest"))))
    judged = _distance(open_rows, robust_estimates(open_rows))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return (judged.select(*columns, (F.col("distance") <= max_distance).alias("kept"), "distance")
            .unionByName(rows.where("base_failed").select(*columns, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance"))))


def judged_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    return judge(read_table(spark, table_dir, "documents"))
