"""Score the quality of texts with a model of simple statistics.

Each text is described by a few statistics (length, word length, shares of
kinds of characters, repetition). Random cosine features of these approximate a
Gaussian kernel, so that a linear model on them can bend. Every partition sums
up its part of the normal equations; their total gives the ridge solution.
Scores are then made probabilities by isotonic regression on labelled
documents that the ridge fit did not use.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custseg.llm.storage import stored
from custseg.llm.words import find_words, slices

#: Kinds of characters whose shares of a text are statistics.
CHARACTER_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!", b"|", b"#*$%&<>@^~=+_\\{}[]", b"\n", bytes(range(128, 256)))
N_STATISTICS = len(CHARACTER_KINDS) + 5
COSINES = 256
#: Inverse width of the kernel over standardized statistics.
KERNEL_SCALE = 0.25
RIDGE = 1.0
#: Partial sums are added up by this many tasks before the driver adds the rest.
SUMMING_TASKS = 8
#: Scores are rounded to so many steps for the calibration.
CALIBRATION_STEPS = 1000
LEAST_GOOD_SCORE = 0.3


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of N_STATISTICS numbers for each text; a null text is like an empty one."""
    words = find_words(texts)
    size = np.diff(words.text_starts)
    counts = np.diff(words.offsets)
    rows = np.zeros((len(size), N_STATISTICS), np.float32)
    for k, kind in enumerate(CHARACTER_KINDS):
        member = np.zeros(256, bool)
        member[list(kind)] = True
        total = np.concatenate([[0], np.cumsum(member[words.data])])
        rows[:, k] = np.diff(total[words.text_starts]) / np.maximum(size, 1)

    hashes = words.hashes()
    text_of = np.repeat(np.arange(len(size)), counts)
    like_last = np.zeros(len(hashes) + 1, np.int64)
    like_last[2:] = np.cumsum((hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1]))
    order = np.lexsort((hashes, text_of))
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text_of[1:] != text_of[:-1])
    different = np.concatenate([[0], np.cumsum(first)])
    letters = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    some = np.maximum(counts, 1)
    rows[:, -5] = np.log1p(counts)
    rows[:, -4] = np.minimum(np.diff(letters[words.offsets]) / some, 30)
    # Longer texts repeat more words anyway: the exponent takes that into account.
    rows[:, -3] = np.log1p(np.diff(different[words.offsets])) / np.maximum(np.log1p(counts), 0.1)
    rows[:, -2] = np.diff(like_last[words.offsets]) / some
    rows[:, -1] = np.diff(different[words.offsets]) / some
    return rows


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, text_key (a number for each different text) and statistics of every text."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch["text"]):
                rows = text_statistics(batch["text"][first:last])
                lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * N_STATISTICS, pa.array(rows.ravel()))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][first:last], batch["text_key"][first:last], lists], names=["doc_id", "text_key", "statistics"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(describe, "doc_id long, text_key long, statistics array<float>")


@dataclass
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def cosines(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.centre) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, scaled, np.ones((len(scaled), 1))])

    def raw_score(self, statistics: pd.Series) -> np.ndarray:
        if not len(statistics):
            return np.zeros(0)
        return np.clip(self.cosines(np.stack(statistics.to_numpy())) @ self.weights, -1, 2)

    def score(self, statistics: pd.Series) -> np.ndarray:
        return np.interp(self.raw_score(statistics), self.steps, self.chances)


def isotonic(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The rising sequence closest to values, weighted by sizes: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for value, size in zip(values, sizes):
        pools.append([value, size, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, size, count = pools.pop()
            total = pools[-1][1] + size
            pools[-1] = [(pools[-1][0] * pools[-1][1] + value * size) / total, total, pools[-1][2] + count]
    return np.repeat([pool[0] for pool in pools], [int(pool[2]) for pool in pools])


def fit_quality(labelled: DataFrame, seed: int = 11) -> QualityModel:
    """Fit to rows with statistics, label (0 or 1) and calibrate (whether to use the row for calibration only).

    Without any labelled rows all scores are 0.5.
    """
    numbers = [F.col("statistics")[k] for k in range(N_STATISTICS)]
    moments = labelled.agg(*[F.avg(x) for x in numbers], *[F.stddev_pop(x) for x in numbers]).first()
    moments = np.array([x or 0.0 for x in moments])
    random = np.random.default_rng(seed)
    size = COSINES + N_STATISTICS + 1
    model = QualityModel(
        centre=moments[:N_STATISTICS],
        spread=np.maximum(moments[N_STATISTICS:], 1e-6),
        directions=random.normal(0, KERNEL_SCALE, (N_STATISTICS, COSINES)),
        phases=random.uniform(0, 2 * np.pi, COSINES),
        weights=np.zeros(size),
        steps=np.array([0.0]),
        chances=np.array([0.5]),
    )

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                part = batch.slice(first, 2000)
                x = model.cosines(np.array(part["statistics"].to_pylist(), float))
                total += x.T @ np.column_stack([x, part["label"].to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["total"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * (size + 1))
        for batch in batches:
            for part in batch["total"]:
                total += np.frombuffer(part.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["total"])

    parts = labelled.where("not calibrate").select("statistics", F.col("label").cast("double")).mapInArrow(equations, "total binary")
    sums = parts.repartition(SUMMING_TASKS).mapInArrow(add_up, "total binary").collect()
    total = sum(np.frombuffer(row["total"]) for row in sums).reshape(size, size + 1)
    if not total[-1, -2]:
        return model
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(size), total[:, -1])

    raw = F.pandas_udf(lambda statistics: pd.Series(model.raw_score(statistics)), "double")
    steps = (
        labelled.where("calibrate")
        .groupBy(F.round(raw("statistics") * CALIBRATION_STEPS).cast("int").alias("step"))
        .agg(F.count("*").alias("size"), F.avg("label").alias("good"))
        .toPandas()
        .sort_values("step")
    )
    if len(steps):
        model.steps = steps["step"].to_numpy() / CALIBRATION_STEPS
        model.chances = isotonic(steps["good"].to_numpy(), steps["size"].to_numpy())
    return model


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score, predicted and text_key for every row of docs (doc_id, text).

    labels has doc_id and quality (0, 1 or null). A fifth of the documents,
    chosen by a checksum of the id, is held out and never learned from;
    documents without id are held out too. Repeated rows get equal results,
    null texts are scored like empty ones. text_key, a number for each different
    text, tells rows apart that share a doc_id or have none.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    rows = stored(with_statistics(docs), "text-statistics").withColumn("fold", F.coalesce(fold, F.lit(0)))
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").alias("label"))
    labelled = rows.where("fold > 0").join(known, "doc_id").select("statistics", "label", (F.col("fold") == 1).alias("calibrate"))
    model = fit_quality(labelled)
    score = F.pandas_udf(lambda statistics: pd.Series(model.score(statistics)), "double")
    scored = rows.select("doc_id", (F.col("fold") == 0).alias("held_out"), score("statistics").alias("score"), "text_key")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= LEAST_GOOD_SCORE).cast("int").alias("predicted"), "text_key")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of all documents, learned from the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet")).drop("text_key")
