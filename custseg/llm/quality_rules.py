"""Quality rules: plain counts per document and a likelihood ratio against trusted text.

Words and word pairs are hashed into a fixed number of buckets. How often each
bucket occurs in trusted documents and in the whole corpus gives two
multinomial models; a document's score is the mean of log(p_trusted / p_corpus)
over its words and pairs. Documents below a fixed score are dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Buckets of the two models; the ratios of all buckets are one row of this many numbers.
BUCKETS = 1 << 16
#: Occurrences as in the corpus that are added to each bucket of the trusted text, so that rare words weigh little.
PRIOR = 10.0
#: Documents with a lower mean log-likelihood ratio are dropped.
LEAST_SCORE = -0.08
LEAST_WORDS = 50
#: Per cent of words that may lie in repeated three-word windows.
MOST_REPEATED = 50


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once for a row however often use names it."""
    return F.transform(F.array(value), use)[0]


def with_repeated_words(docs: DataFrame) -> DataFrame:
    """Add n_repeat_words: words in three-word windows that occur twice or more in the row.

    keys has a number for each word. Each window's number and place are packed
    into one sortable number, so that equal windows become neighbours; the full
    numbers are compared then. Each repeated window adds the words that the
    next repeated window does not cover.
    """
    place_bits = 24
    window = lambda i: F.xxhash64(F.get("keys", i), F.get("keys", i + 1), F.get("keys", i + 2))
    windows = F.when(F.size("keys") >= 3, F.transform(F.sequence(F.lit(0), F.size("keys") - 3), window))
    place = lambda number: number.bitwiseAND((1 << place_bits) - 1).cast("int")
    same = lambda one, other: (F.get("windows", place(one)) == F.get("windows", place(other))).eqNullSafe(F.lit(True))
    pack = lambda number, i: F.shiftleft(number, place_bits).bitwiseOR(i.cast("long"))

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda here, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - here, F.lit(3))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    repeats = let(
        F.col("packed"),
        lambda packed: F.filter(packed, lambda one, k: same(one, F.get(packed, k + 1)) | same(one, F.get(packed, k - 1))),
    )
    return (
        docs.withColumn("windows", windows)
        .withColumn("unlike", F.size("windows") == F.size(F.array_distinct("windows")))
        .withColumn("packed", F.when(~F.col("unlike"), F.sort_array(F.transform("windows", pack))))
        .withColumn("repeats", F.when(~F.col("unlike"), F.array_sort(F.transform(repeats, place))))
        .withColumn("n_repeat_words", F.coalesce(F.when(~F.col("unlike"), let(F.col("repeats"), covered)), F.lit(0)).cast("long"))
        .drop("windows", "unlike", "packed", "repeats")
    )


def with_words(docs: DataFrame) -> DataFrame:
    """Add words (array of text) and keys (a number for each); a null text has none."""
    words = F.coalesce(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))
    return docs.withColumn("words", words).withColumn("keys", F.transform("words", lambda word: F.xxhash64(word)))


def grams(keys: Column) -> Column:
    """The bucket of each word and of each pair of neighbouring words."""
    return F.concat(
        F.transform(keys, lambda key: F.pmod(key, F.lit(BUCKETS)).cast("int")),
        F.transform(
            F.slice(keys, 2, F.greatest(F.size(keys), F.lit(1))),
            lambda key, i: F.pmod(F.xxhash64(F.get(keys, i), key), F.lit(BUCKETS)).cast("int"),
        ),
    )


def log_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with the array ratios: log(p_trusted / p_corpus) of every bucket.

    docs has doc_id and text; trusted has the doc_id of the trusted documents,
    which may be as many as all documents and so are never broadcast.
    """
    marks = trusted.select("doc_id").distinct().withColumn("trusted", F.lit(1)).hint("merge")
    counts = (
        with_words(docs.select("doc_id", "text").join(marks, "doc_id", "left"))
        .select(F.explode(grams(F.col("keys"))).alias("bucket"), "trusted")
        .groupBy("bucket")
        .agg(F.count("*").alias("all"), F.count("trusted").alias("good"))
    )
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    found = every.join(counts, "bucket", "left").na.fill(0)
    both = found.agg(
        F.transform(F.array_sort(F.collect_list(F.struct("bucket", "all", "good"))), lambda one: F.struct(one["all"], one["good"])).alias("counts"),
        F.try_divide(F.sum("good"), F.sum("all")).alias("share"),
    )
    ratio = lambda one: F.log((one["good"] + PRIOR) / (one["all"] * F.coalesce("share", F.lit(0.0)) + PRIOR))
    return both.select(F.transform("counts", ratio).alias("ratios"))


def judge_quality(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Counts, base_failed, score and kept for every document.

    docs has doc_id and text, trusted has the doc_id of trusted documents;
    without any, all scores are 0. A null or empty text has no words, fails the
    base rules and scores 0. Each row is judged by itself, so repeated rows get
    equal results. Other columns stay, but for those named like the new ones,
    which are replaced.
    """
    new = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    score = let(
        F.col("ratios"),
        lambda ratios: F.aggregate(grams(F.col("keys")), F.lit(0.0), lambda total, bucket: total + F.get(ratios, bucket)),
    )
    rows = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c not in new]).alias("document"))
    counted = (
        with_repeated_words(with_words(rows))
        .withColumn("ratios", log_ratios(docs, trusted).scalar())
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long"))
        .withColumn("n_dup_lines", let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long"))
        .withColumn("score", score / F.greatest(2 * F.size("keys") - 1, F.lit(1)))
        .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score))
    )
    return counted.select("document.*", *new)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules over all documents; those labelled as good are the trusted text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    good = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1").select("doc_id")
    return judge_quality(docs, good).drop("text")
