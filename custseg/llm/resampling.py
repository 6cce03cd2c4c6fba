"""Draw the documents that are most like a target text collection.

Words and runs of two and three words are hashed into buckets. What a bucket
gains a document is the log of how much more often it occurs in the target
texts than in the corpus. A document's weight is the sum of its gains, and
adding Gumbel noise to all weights and taking the highest sums draws documents
without replacement with chances in proportion to exp(weight).

The highest sums are found by sorting in parallel: each task sorts its own rows
and hands in every n-th of them, these regular samples give the borders of
segments, each segment is gathered and put in order by itself, and the sizes of
the segments before it give exact ranks. Segments below the last drawn document
are never gathered.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custseg.llm.storage import stored
from custseg.llm.words import find_words, slices

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
DRAWN_PER_CENT = 5
SEED = 42
#: Gains and noise are whole numbers of this fraction.
UNITS = 1000
#: Segments of the sorted rows, and regular samples handed in for each of them.
SEGMENTS, SAMPLES_EACH = 4096, 16

#: Byte values between words: all of ASCII but letters and digits.
_BETWEEN = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
_LOWER = np.array([byte + 32 if 65 <= byte <= 90 else byte for byte in range(256)], np.uint8)


def _shift_tables() -> np.ndarray:
    """Entry [k, b, x]: what appending 2^k zero bytes makes of a checksum with only its byte b set, to x."""
    every = np.arange(256, dtype=np.uint32)
    one = np.empty(256, np.uint32)
    one[every ^ 0xFF] = [zlib.crc32(bytes([byte])) ^ 0xFF000000 for byte in range(256)]
    tables = np.empty((32, 4, 256), np.uint32)
    for b in range(4):
        values = every << np.uint32(8 * b)
        tables[0, b] = one[values & 0xFF] ^ (values >> np.uint32(8))
    for k in range(1, 32):
        tables[k] = _append_power(_append_power(np.stack([every << np.uint32(8 * b) for b in range(4)]), tables[k - 1]), tables[k - 1])
    return tables


def _append_power(sums: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][sums & 0xFF] ^ table[1][sums >> 8 & 0xFF] ^ table[2][sums >> 16 & 0xFF] ^ table[3][sums >> 24]


_SHIFTS = _shift_tables()


def joined_checksums(firsts: np.ndarray, seconds: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of pairs of byte strings put together, from the checksums of both and the lengths of the second."""
    sums = firsts.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        longer = np.flatnonzero(lengths >> k & 1)
        sums[longer] = _append_power(sums[longer], _SHIFTS[k])
    return sums ^ seconds


def feature_buckets(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature of the texts, the text it is of, and the number of words of each text.

    Words are runs of ASCII letters and digits and other characters beyond
    ASCII, with A-Z in lower case. Features are all runs of one to three words.
    """
    words = find_words(texts, _BETWEEN)
    spelled = words.distinct(_LOWER[words.data])
    sums = np.array([(zlib.crc32(word), zlib.crc32(b" " + word)) for word in spelled.dictionary.to_pylist()], np.uint32).reshape(-1, 2)
    sums = sums[spelled.indices.to_numpy()]
    alone, after = sums[:, 0], sums[:, 1]
    lengths = words.ends - words.starts + 1
    counts = np.diff(words.offsets)
    owners = np.repeat(np.arange(len(texts)), counts)
    runs, features, places = alone, [alone], [owners]
    for more in range(1, LONGEST_RUN):
        runs = joined_checksums(runs[: max(len(alone) - more, 0)], after[more:], lengths[more:])
        whole = owners[: len(runs)] == owners[more:]
        features.append(runs[whole])
        places.append(owners[more:][whole])
    return np.concatenate(features) % buckets, np.concatenate(places), counts


def count_features(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for first, last in slices(batch["text"]):
                found += np.bincount(feature_buckets(batch["text"][first:last], buckets)[0], minlength=buckets)
        there = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(found[there])], names=["bucket", "features"])

    counted = docs.select("text").mapInArrow(count, "bucket long, features long").groupBy("bucket").agg(F.sum("features").alias("features"))
    found = np.zeros(buckets, np.int64)
    for row in counted.collect():
        found[row["bucket"]] = row["features"]
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target and in the corpus, each count raised by one."""
    corpus, target = corpus.astype(float), target.astype(float)
    size = len(corpus)
    return np.floor(UNITS * np.log((target + 1) * (corpus.sum() + size) / ((corpus + 1) * (target.sum() + size)))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight (sum of the features' gains) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in batches:
            for first, last in slices(batch["text"]):
                found, owners, words = feature_buckets(batch["text"][first:last], len(gains))
                # Sums of whole numbers in doubles: exact up to 2^53.
                weights = np.bincount(owners, gains[found], last - first).astype(np.int64)
                columns = [batch["doc_id"][first:last], pa.array(words.astype(np.int64)), pa.array(np.bincount(owners, minlength=last - first)), pa.array(weights)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(add, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(seed: int) -> Column:
    """Noise of each doc_id, fixed by the seed."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / F.lit(2.0**32)
    return F.floor(-UNITS * F.log(-F.log(uniform)))


def rank_highest(rows: DataFrame, most: int) -> DataFrame:
    """Add rank, from 1, to the `most` rows with the highest score; ties go to the smaller doc_id.

    rows has score and doc_id (null last), and comes from a table, since it is
    read more than once. Other rows have no rank.
    """
    count = rows.count()
    step = max(1, count // (SEGMENTS * SAMPLES_EACH))
    # One number for the order within equal scores: a missing doc_id stands behind all others.
    keys = rows.select((-F.col("score")).alias("first"), F.coalesce("doc_id", F.lit(2**63 - 1)).alias("second"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = step // 2
        for batch in batches:
            yield batch.take(pa.array(np.arange(-seen % step, batch.num_rows, step)))
            seen += batch.num_rows

    samples = keys.sortWithinPartitions("first", "second").mapInArrow(sample, keys.schema).toPandas().sort_values(["first", "second"])
    borders = samples.iloc[:: max(1, -(-len(samples) // SEGMENTS))].to_numpy(np.int64)

    @F.pandas_udf("int")
    def segment(first: pd.Series, second: pd.Series) -> pd.Series:
        """How many borders are not behind each row."""
        low, high = (np.searchsorted(borders[:, 0], first, side) for side in ("left", "right"))
        # Among borders of the same score, look for the place of doc_id by halving.
        while (open_ := low < high).any():
            middle = (low + high) // 2
            before = borders[np.minimum(middle, len(borders) - 1), 1] <= second.to_numpy()
            low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
        return pd.Series(low.astype(np.int32))

    placed = rows.withColumn("segment", segment(-F.col("score"), F.coalesce("doc_id", F.lit(2**63 - 1))))
    sizes = np.zeros(len(borders) + 1, np.int64)
    for row in placed.groupBy("segment").count().collect():
        sizes[row["segment"]] = row["count"]
    before = np.cumsum(sizes) - sizes
    last = int(np.searchsorted(before, most, "left")) - 1
    starts = F.array(*[F.lit(int(start)) for start in before[: last + 1]]) if last >= 0 else F.array(F.lit(0))
    within = F.row_number().over(Window.partitionBy("segment").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last()))
    rank = (F.get(starts, F.col("segment")) + within).cast("long")
    drawn = placed.where(F.col("segment") <= last).withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= most, F.col("rank")))
    return drawn.union(placed.where(F.col("segment") > last).withColumn("rank", F.lit(None).cast("long"))).drop("segment")


def resample(docs: DataFrame, target: DataFrame, per_cent: int = DRAWN_PER_CENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank of every row of docs.

    docs has doc_id and text, target has text. per_cent of the documents with
    least_words or more are drawn: those with a rank. A null text has no words
    and weighs 0, as does every document when both collections have no words.
    Repeated rows are drawn each by itself; rows without doc_id share their
    noise and come last among equals. Columns other than doc_id and text are
    not used.
    """
    weighed = weigh(docs, bucket_gains(count_features(docs), count_features(target)))
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(seed)), "scored-texts")
    able = scored.where(F.col("n_words") >= least_words)
    others = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return rank_highest(able, per_cent * able.count() // 100).union(others)


def target_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight and rank of all documents, drawn to be like the texts of the benchmark."""
    docs, target = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
