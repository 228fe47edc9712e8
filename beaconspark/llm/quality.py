"""Quality rules: documents whose text statistics are outliers for their language and source.

The centre and spread of the statistics are minimum-covariance-determinant
estimates: they are fitted to the three quarters of a group's documents that
lie closest together, refined by concentration steps, so junk does not widen
the bounds that should reject it.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconspark.llm.tables import WORD, documents, settled, words

SYMBOLS = "#*$%&|<>"        # both stand inside [] of a pattern
MARKS = ".,;:!?"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Transformed statistics and the least standard deviation each is given, so that a
# statistic that is constant in most of a group does not reject every other value.
VECTOR = {"v_length": 0.05, "v_symbols": 0.05, "v_lines": 0.15, "v_repeats": 0.12, "v_upper": 0.08, "v_marks": 0.08}
CORE = 0.75             # share of a group that the estimates are fitted to
STEPS = 3               # concentration steps
MIN_GROUP = 200         # smaller groups share the estimates of their language, then of all documents
MEDIAN = 5.348          # median of a chi-squared variable with six degrees of freedom
CUTOFF = 60.0           # squared distance beyond which a document is rejected


def _repeated_words(found: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in three-word windows that the text of ``_words`` holds more than once.

    Each window becomes one number, the upper 40 bits of its hash above the 24
    bits of its position, so a plain sort brings equal windows together;
    neighbours with equal hashes are then compared word by word.
    """
    word, packed = (lambda i: F.get("_words", i)), F.col("_packed")
    place = lambda x: x.bitwiseAND(F.lit((1 << 24) - 1)).cast("int")
    equal = lambda x, y: (F.shiftright(x, 24) == F.shiftright(y, 24)) & (
        word(place(x)) == word(place(y))) & (word(place(x) + 1) == word(place(y) + 1)) & (word(place(x) + 2) == word(place(y) + 2))
    found = found.withColumn("_packed", F.sort_array(F.transform(
        F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda first, i: F.shiftleft(F.xxhash64(first, word(i + 1), word(i + 2)), 24).bitwiseOR(i.cast("long")))))
    twice = F.filter(packed, lambda x, j: F.coalesce(equal(x, F.get(packed, j + 1)), F.lit(False))
                     | F.coalesce(equal(x, F.get(packed, j - 1)), F.lit(False)))
    found = found.withColumn("_starts", F.sort_array(F.transform(twice, place))).drop("_packed", "_words")
    covered = F.aggregate(
        F.transform("_starts", lambda s, j: F.least(F.lit(3), F.coalesce(F.get("_starts", j + 1) - s, F.lit(3)))),
        F.lit(0), lambda total, x: total + x)
    return found.withColumn("n_repeat_words", covered.cast("long")).drop("_starts")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by word, line, symbol and repetition counts of the whole text.

    A null or empty text has no words and zero counts.
    """
    text = F.coalesce("text", F.lit(""))
    others = [c for c in docs.columns if c != "text"]
    base = docs.select(
        *others, words(F.col("text")).alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("_lines"),
        # What is left is short, so counting in it is cheap.
        F.regexp_replace(text, f"[^A-Z{MARKS}{SYMBOLS}]+", "").alias("_signs"))
    counted = lambda kind: (F.length("_signs") - F.length(F.regexp_replace("_signs", f"[{kind}]+", ""))).cast("long")
    return _repeated_words(base.select(
        *others, "_words", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        counted(SYMBOLS).alias("n_symbols"), counted("A-Z").alias("n_upper"), counted(MARKS).alias("n_marks"),
        F.size("_lines").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines")))


def _vector() -> dict[str, Column]:
    n = F.greatest("n_words", F.lit(1))
    return {
        "v_length": F.log1p(F.col("word_chars") / n),
        "v_symbols": F.sqrt(F.col("n_symbols") / n),
        "v_lines": F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
        "v_repeats": F.sqrt(F.col("n_repeat_words") / n),
        "v_upper": F.sqrt(F.col("n_upper") / F.greatest("word_chars", F.lit(1))),
        "v_marks": F.sqrt(F.col("n_marks") / F.greatest("word_chars", F.lit(1))),
    }


def _factored(estimates: DataFrame) -> DataFrame:
    """Replace each group's covariances by their Cholesky factor, column by column."""
    names = list(VECTOR)
    for i, a in enumerate(names):
        for j, b in enumerate(names[:i + 1]):
            rest = reduce(add, (F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            value = F.coalesce(f"c{i}{j}", F.lit(0.0)) - rest
            # The floor keeps the factor real when rounding eats a tiny variance.
            estimates = estimates.withColumn(f"l{i}{j}", F.sqrt(F.greatest(value + F.lit(VECTOR[a] ** 2), F.lit(1e-9)))
                                             if i == j else value / F.col(f"l{j}{j}"))
    return estimates.drop(*(f"c{i}{j}" for i in range(len(names)) for j in range(i + 1)))


def _estimates(rows: DataFrame) -> DataFrame:
    names = list(VECTOR)
    return _factored(rows.groupBy("group").agg(
        *(F.avg(a).alias(f"m{i}") for i, a in enumerate(names)),
        *(F.covar_pop(a, b).alias(f"c{i}{j}") for i, a in enumerate(names) for j, b in enumerate(names[:i + 1]))))


def _distance() -> Column:
    """Squared Mahalanobis distance by forward substitution through the Cholesky factor."""
    solved: list[Column] = []
    for i, a in enumerate(VECTOR):
        rest = reduce(add, (F.col(f"l{i}{k}") * y for k, y in enumerate(solved)), F.lit(0.0))
        solved.append((F.col(a) - F.col(f"m{i}") - rest) / F.col(f"l{i}{i}"))
    return reduce(add, (y * y for y in solved))


def _source() -> Column:
    """Language and source as one text; nulls are left out, so they differ from any value."""
    return F.to_json(F.struct("lang", "source"))


def _groups(rows: DataFrame) -> DataFrame:
    """The group that judges each language and source (``_s``): their own, or a wider one where their documents are few."""
    counts = rows.groupBy("_s", "_l").count()
    langs = counts.groupBy("_l").agg(F.sum("count").alias("_n"))
    return settled(counts.join(langs, "_l").select("_s", "_l", F.when(F.col("count") >= MIN_GROUP, F.col("_s")).when(
        F.col("_n") >= MIN_GROUP, F.col("_l")).otherwise("all").alias("group")), "quality")


def robust_estimates(statistics: DataFrame) -> DataFrame:
    """Centre, Cholesky factor and scale for every pair of language and source (named ``_s``).

    ``statistics`` comes from :func:`text_statistics`; rows without words are left out.
    """
    # The names of languages begin unlike those of sources, so a null source is not taken for its whole language.
    named = statistics.where("n_words > 0").withColumns(_vector()).select(
        _source().alias("_s"), F.concat(F.lit("all "), F.to_json(F.struct("lang"))).alias("_l"), *VECTOR)
    groups = _groups(named)
    # A wider group is fitted to all its documents, also those of sources that have their own estimates.
    members = groups.select("_s", F.explode(F.array("_s", "_l", F.lit("all"))).alias("group")).join(
        groups.select("group").distinct(), "group", "left_semi")
    vectors = settled(named.join(members, "_s").select("group", *VECTOR), "quality")
    # Start from the documents of each group nearest to its medians, in units of the floors.
    # What is joined by group is written first: Spark then knows that it is small and leaves large groups where they are.
    middle = settled(vectors.groupBy("group").agg(
        *(F.percentile_approx(a, 0.5, 1000).alias(f"m{i}") for i, a in enumerate(VECTOR))), "quality")
    near = reduce(add, (F.pow((F.col(a) - F.col(f"m{i}")) / s, 2) for i, (a, s) in enumerate(VECTOR.items())))
    ranked = vectors.join(middle, "group").withColumn("d", near).select("group", "d", *VECTOR)
    for _ in range(STEPS):
        bound = settled(ranked.groupBy("group").agg(F.percentile_approx("d", CORE, 1000).alias("bound")), "quality")
        estimates = settled(_estimates(ranked.join(bound, "group").where("d <= bound")), "quality")
        ranked = vectors.join(estimates, "group").withColumn("d", _distance()).select("group", "d", *VECTOR)
    # The floors already widen the spread, so distances are only ever scaled down.
    scale = ranked.groupBy("group").agg(F.greatest(F.percentile_approx("d", 0.5, 1000) / MEDIAN, F.lit(1.0)).alias("scale"))
    return settled(groups.select("_s", "group").join(estimates, "group").join(scale, "group"), "quality")


def _judged(statistics: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to each row of statistics."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return statistics.withColumns(_vector()).withColumn("_s", _source()).join(estimates, "_s", "left").withColumns({
        "base_failed": failed, "distance": F.coalesce(_distance() / F.col("scale"), F.lit(0.0))}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("distance") <= CUTOFF))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, the fixed rules' verdict and the final one.

    A document fails the fixed rules with fewer than 50 words (a null or empty
    text has none) or with more than half its words in repeated three-word
    windows. The others are kept unless they are outliers. Null languages and
    sources form groups of their own; repeated rows are judged alike.
    """
    counted = settled(text_statistics(docs.select("doc_id", "text", "lang", "source")), "quality")
    return _judged(counted, robust_estimates(counted)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def sound_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_verdicts` keeps, unchanged.

    The rows are written once beside their counts, so the verdict needs neither
    a shuffle of the texts nor a second count.
    """
    counted = settled(text_statistics(docs.select("text", "lang", "source", F.struct("*").alias("row"))), "quality")
    return _judged(counted, robust_estimates(counted.drop("row"))).where("kept").select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document of the table."""
    return quality_verdicts(documents(spark, root))
