"""Group texts that are nearly the same.

A text is the set of its runs of five words, where the second and later
occurrences of a run count as runs of their own. Runs found in many documents
weigh a little less. Consistent weighted sampling draws the same samples from
two texts as often as their weighted Jaccard similarity says; texts that share
a band of samples are compared by that similarity in full.

Only one text of each set of equal texts takes part. In every bucket of a band
all texts are compared with the first one. Where that leaves a bucket in more
than one group, the texts outside its largest group are compared with all
others, in blocks, so that no link is lost and no bucket is held in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custseg.llm.storage import stored
from custseg.llm.words import find_words, mix, slices

RUN_WORDS = 5
#: Texts are linked when plain Jaccard similarity of their runs is at least this.
LEAST_SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 20, 4
#: Document frequencies are counted for this many hashed groups of runs: a table of fixed size.
FREQUENCY_GROUPS = 1 << 16
#: Weight of a run that every document has; one that hardly any has weighs 1.
LEAST_WEIGHT = 0.9
#: Texts of a bucket that are compared in one go.
BLOCK_TEXTS = 256

_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def text_runs(texts: pa.Array) -> tuple[list[np.ndarray], list[bytes]]:
    """For each text its runs as sorted 32-bit numbers, and a checksum of its words.

    Words are compared in lower case and without ASCII punctuation. A text with
    fewer than five words is one run.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(texts.cast(pa.large_string())), f"[{''.join(f'\\x{c:02x}' for c in _PUNCTUATION)}]+", "")
    words = find_words(plain)
    hashes = words.hashes()
    joined = np.zeros(len(hashes), np.uint64)
    for k in range(min(RUN_WORDS, len(hashes))):
        joined[: len(hashes) - k] = mix(joined[: len(hashes) - k] + hashes[k:])
    runs, checksums = [], []
    for a, b in zip(words.offsets, words.offsets[1:]):
        own = np.sort(joined[a : b - RUN_WORDS + 1]) if b - a >= RUN_WORDS else joined[a : min(a + 1, b)] * np.uint64(0) + np.bitwise_xor.reduce(mix(hashes[a:b] + np.arange(b - a, dtype=np.uint64)))
        place = np.arange(len(own))
        first = np.maximum.accumulate(np.where(np.concatenate([[True], own[1:] != own[:-1]])[: len(own)], place, 0))
        repeated = np.flatnonzero(place > first)
        own[repeated] = mix(own[repeated] + (place - first)[repeated].astype(np.uint64))
        runs.append(np.unique((own >> np.uint64(32)).astype(np.uint32)))
        checksums.append(hashlib.md5(hashes[a:b].tobytes()).digest() if b > a else b"")
    return runs, checksums


def run_weights(docs: DataFrame) -> np.ndarray:
    """Weight of each group of runs, from the share of all documents that have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts = np.zeros(FREQUENCY_GROUPS, np.int64), 0
        for batch in batches:
            for first, last in slices(batch["text"]):
                runs, _ = text_runs(batch["text"][first:last])
                texts += len(runs)
                for own in runs:
                    found[np.unique(own % FREQUENCY_GROUPS)] += 1
        there = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(there, -1)), pa.array(np.append(found[there], texts))], names=["part", "texts"])

    counts = docs.select("text").mapInArrow(count, "part long, texts long").groupBy("part").agg(F.sum("texts").alias("texts")).toPandas()
    total = max(1, int(counts.loc[counts.part == -1, "texts"].sum()))
    shares = np.full(FREQUENCY_GROUPS, 1 / (total + 1))
    groups = counts[counts.part >= 0]
    shares[groups.part.to_numpy()] = (groups.texts.to_numpy() + 1) / (total + 1)
    rarity = np.log(1 / shares)
    return (LEAST_WEIGHT + (1 - LEAST_WEIGHT) * rarity / max(rarity.max(), 1e-9)).astype(np.float32)


class WeightedSampler:
    """Consistent weighted sampling: for each sample the element with the least value is drawn.

    Each element and sample number has random numbers r, c (gamma) and b
    (uniform), taken by hash from tables of quantiles. For weight s, with
    t = floor(ln s / r + b), the value is ln c - r (t - b + 1). The least value
    stands for the element and its t, so it serves as the sample itself.
    """

    def __init__(self, samples: int, seed: int = 5):
        random = np.random.default_rng(seed)
        draws = np.sort(random.gamma(2, 1, (64, 1 << 16)), axis=None)[32::64].astype(np.float32)
        self.rates, self.log_draws = random.permutation(draws), np.log(random.permutation(draws))
        self.keys = random.integers(1, 1 << 32, (samples, 2), dtype=np.uint64).astype(np.uint32) | np.uint32(1)

    def draw(self, elements: np.ndarray, log_weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Samples of each set; set i begins at starts[i] and is not empty."""
        drawn = np.empty((len(starts), len(self.keys)), np.uint32)
        for k, (factor, other) in enumerate(self.keys):
            number = (elements ^ other) * factor
            number ^= number >> np.uint32(15)
            number *= np.uint32(0x2C1B3C6D)
            number ^= number >> np.uint32(13)
            rate = self.rates[number >> np.uint32(16)]
            shift = (number * np.uint32(0x9E3779B1) >> np.uint32(8)).astype(np.float32) * np.float32(2**-24)
            values = self.log_draws[number & np.uint32(0xFFFF)] - rate * (np.floor(log_weights / rate + shift) - shift + 1)
            drawn[:, k] = np.minimum.reduceat(values, starts).view(np.uint32)
        return drawn


def sketch(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, checksum and bands (a number for each band) of every text; no bands without words."""
    log_weights = np.log(weights)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler(BANDS * BAND_SAMPLES)
        for batch in batches:
            for first, last in slices(batch["text"]):
                runs, checksums = text_runs(batch["text"][first:last])
                filled = [i for i, own in enumerate(runs) if len(own)]
                bands = [[] for _ in runs]
                if filled:
                    elements = np.concatenate([runs[i] for i in filled])
                    starts = np.cumsum([0] + [len(runs[i]) for i in filled[:-1]])
                    drawn = sampler.draw(elements, log_weights[elements % FREQUENCY_GROUPS], starts).astype(np.uint64)
                    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(filled), 1))
                    for k in range(BAND_SAMPLES):
                        keys = mix(keys + drawn[:, k::BAND_SAMPLES])
                    for i, own in zip(filled, keys.view(np.int64)):
                        bands[i] = own
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][first:last], pa.array(checksums, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    names=["doc_id", "checksum", "bands"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(draw, "doc_id long, checksum binary, bands array<long>")


def runs_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id and runs (packed 32-bit numbers) of the wanted documents."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch["text"]):
                runs, _ = text_runs(batch["text"][first:last])
                yield pa.RecordBatch.from_arrays([batch["doc_id"][first:last], pa.array([own.tobytes() for own in runs], pa.binary())], names=["doc_id", "runs"])

    chosen = docs.select(F.col("doc_id").cast("long"), "text").join(wanted.hint("merge"), "doc_id", "left_semi")
    return chosen.mapInArrow(read, "doc_id long, runs binary").dropDuplicates(["doc_id"])


def similarity(one: np.ndarray, other: np.ndarray, weights: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted sets of runs."""
    both = np.concatenate([one, other])
    both.sort()
    shared = both[1:][both[1:] == both[:-1]]
    common = float(weights[shared % FREQUENCY_GROUPS].sum())
    return common / max(float(weights[both % FREQUENCY_GROUPS].sum()) - common, 1e-9)


def join_groups(members: DataFrame, links: DataFrame) -> DataFrame:
    """doc_id and group for all members, where links (a, b) join groups; a group is named by its least doc_id.

    Each round takes for every text the least name among its neighbours, then
    that name's own name, until nothing changes. Links are few to each text.
    """
    both = stored(links.union(links.select("b", "a")).toDF("a", "b").distinct(), "links")
    names = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("name")), "group-names")
    while True:
        near = both.join(names.toDF("b", "near"), "b").groupBy("a").agg(F.min("near").alias("near"))
        better = names.join(near, "a").select("a", F.col("name").alias("old"), F.least("name", "near").alias("name"))
        jumped = better.join(names.toDF("name", "further"), "name", "left")
        new = stored(jumped.select("a", "old", F.least("name", "further").alias("name")), "group-names")
        names = new.drop("old")
        if new.where("name < old").isEmpty():
            break
    return members.join(names.toDF("doc_id", "group"), "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))


def near_duplicates(docs: DataFrame, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """doc_id and class_id of every row of docs (doc_id, text).

    Texts in one class are joined by links between texts of at least
    least_similarity; class_id is the least doc_id of the class. Texts without
    words are alone in their class. Rows with the same doc_id count as one
    document in links and each get a row; rows without doc_id get no class.
    """
    weights = run_weights(docs)
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    # With weights from LEAST_WEIGHT to 1, texts at the plain limit have at least this weighted similarity.
    least = least_similarity * LEAST_WEIGHT / (least_similarity * LEAST_WEIGHT + 1 - least_similarity)
    sketches = stored(sketch(docs, weights), "text-sketches")
    with_words = sketches.where("doc_id is not null and size(bands) > 0")
    copies = with_words.groupBy("checksum").agg(F.min(F.struct("doc_id", "bands")).alias("first")).select("checksum", "first.*")
    firsts = stored(copies, "different-texts")

    in_band = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    leaders = in_band.groupBy("bucket").agg(F.min("doc_id").alias("leader"), F.count("*").alias("texts")).where("texts > 1")
    buckets = stored(in_band.join(leaders, "bucket").select("bucket", "doc_id", "leader"), "buckets")
    pairs = buckets.where("doc_id > leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    runs = stored(runs_of(docs, buckets.select("doc_id").distinct()), "text-runs")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = lambda name, i: np.frombuffer(batch[name][i].as_buffer(), np.uint32)
            keep = [similarity(read("runs_a", i), read("runs_b", i), shared.value) >= least for i in range(batch.num_rows)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    compared = pairs.join(runs.toDF("a", "runs_a"), "a").join(runs.toDF("b", "runs_b"), "b")
    links = stored(compared.mapInArrow(compare, "a long, b long"), "first-links")
    grouped = stored(join_groups(firsts.select("doc_id"), links), "first-groups")

    # Buckets that are still in several groups: those outside the largest one meet all members, block by block.
    placed = buckets.join(grouped, "doc_id").select("bucket", "doc_id", "group")
    parts = placed.groupBy("bucket", "group").agg(F.count("*").alias("texts"))
    mixed = parts.groupBy("bucket").agg(
        F.max(F.struct("texts", "group"))["group"].alias("largest"), F.sum("texts").alias("texts"), F.count("*").alias("groups")
    )
    mixed = mixed.where("groups > 1 and texts > 2").withColumn("blocks", F.ceil(F.col("texts") / BLOCK_TEXTS).cast("int")).drop("texts", "groups")
    several = placed.join(mixed, "bucket").withColumn("block", F.pmod(F.hash("doc_id"), F.col("blocks")))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    outside = several.where(F.col("group") != F.col("largest")).select("bucket", F.col("block").alias("row"), every.alias("column"), "doc_id", "group", F.lit(True).alias("outside"))
    inside = several.select("bucket", every.alias("row"), F.col("block").alias("column"), "doc_id", "group", F.lit(False).alias("outside"))

    def compare_blocks(table: pa.Table) -> pa.Table:
        ids, group, is_outside = (table[name].to_numpy() for name in ("doc_id", "group", "outside"))
        own = [np.frombuffer(value.as_buffer(), np.uint32) for value in table["runs"]]
        name = {g: g for g in group.tolist()}

        def current(g: int) -> int:
            while name[g] != g:
                g = name[g]
            return g

        found = []
        for i in np.flatnonzero(is_outside):
            for j in np.flatnonzero(~is_outside):
                one, other = current(int(group[i])), current(int(group[j]))
                sizes = sorted((len(own[i]), len(own[j])))
                if one != other and sizes[0] >= LEAST_WEIGHT * least * sizes[1] and similarity(own[i], own[j], shared.value) >= least:
                    name[max(one, other)] = min(one, other)
                    found.append((int(ids[i]), int(ids[j])))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    cells = outside.union(inside).join(runs, "doc_id")
    more = stored(cells.groupBy("bucket", "row", "column").applyInArrow(compare_blocks, "a long, b long"), "further-links")
    groups = join_groups(firsts.select("doc_id"), links.union(more))
    classes = firsts.join(groups, "doc_id").select("checksum", F.col("group").alias("class_id"))
    placed_rows = with_words.select("doc_id", "checksum").join(classes, "checksum").select("doc_id", "class_id")
    return placed_rows.union(sketches.where("doc_id is null or size(bands) = 0").select("doc_id", F.col("doc_id").alias("class_id")))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
