"""Remove passages that occur more than once in a corpus.

A passage is repeated where a window of 35 words has a copy anywhere else. Texts
are recompressed: runs of one word get a name, then in several rounds pairs of
neighbours do. A name is a hash of what it stands for, so it is the same in all
tasks, and whether two neighbours are joined depends on them alone. Equal
windows therefore hold equal symbols, but for those near their ends: for every
symbol the words that decided on it are known, and a window uses only symbols
decided within it.

Each window is filed under one of its symbols. Symbols found once rule out all
their windows. Where a symbol's surroundings are the same everywhere, all its
windows are repeated; only the windows of the others are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custseg.llm.storage import stored
from custseg.llm.words import Words, find_words, mix, sequence_hashes, slices

WINDOW_WORDS = 35
PAIR_ROUNDS = 5
#: Windows are filed under symbols of fewer words only where they have no other: short ones recur by chance.
TELLING_WORDS = 4
#: The copies of one window are dealt over so many tasks when they look up whether there are others.
WINDOW_SHARES = 32


@dataclass
class Symbols:
    """Symbols of consecutive texts: their sizes in words, and the words first to last - 1 that decided on them."""

    names: np.ndarray
    sizes: np.ndarray
    texts: np.ndarray
    first: np.ndarray
    last: np.ndarray


def name_runs(hashes: np.ndarray, texts: np.ndarray) -> Symbols:
    """Name runs of one word; the words on both sides decide where a run ends."""
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(hashes))
    lengths = (ends - starts).astype(np.uint64)
    names = np.where(lengths > 1, mix(hashes[starts] + lengths), hashes[starts])
    return Symbols(names, ends - starts, texts[starts], starts - 1, ends + 1)


def name_pairs(symbols: Symbols, turn: int, bounds: np.ndarray) -> Symbols:
    """Join each left symbol with a right one behind it; hashes say which symbols are left in this turn.

    A symbol that stays alone was decided by its neighbour too, and at the edge
    of a text by what might stand there: text i has words bounds[i] to bounds[i + 1] - 1.
    """
    left = mix(symbols.names + np.uint64(turn)) >> np.uint64(63) == 0
    joined = np.zeros(len(left), bool)
    joined[:-1] = left[:-1] & ~left[1:] & (symbols.texts[1:] == symbols.texts[:-1])
    behind = np.zeros(len(left), bool)
    behind[1:] = joined[:-1]
    names = symbols.names.copy()
    at = np.flatnonzero(joined)
    names[at] = mix(mix(names[at]) + names[at + 1])
    sizes = symbols.sizes.copy()
    sizes[at] += sizes[at + 1]

    first, last = symbols.first.copy(), symbols.last.copy()
    same = symbols.texts[1:] == symbols.texts[:-1]
    next_last = bounds[symbols.texts + 1] + 1
    next_last[:-1][same] = last[1:][same]
    earlier_first = bounds[symbols.texts] - 1
    earlier_first[1:][same] = first[:-1][same]
    last = np.where(left, next_last, last)
    first = np.where(left, first, earlier_first)
    kept = ~behind
    return Symbols(names[kept], sizes[kept], symbols.texts[kept], first[kept], last[kept])


def least_in_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Place of the least value in each range starts[i] to ends[i] - 1; the first one, if equal."""
    tables, width, widest = [np.arange(len(values))], 1, int((ends - starts).max(initial=1))
    lesser = lambda one, other: np.where(values[other] < values[one], other, one)
    while 2 * width <= widest:
        tables.append(lesser(tables[-1][:-width], tables[-1][width:]))
        width *= 2
    level = np.frexp(ends - starts)[1] - 1
    found = np.zeros(len(starts), np.int64)
    for k, table in enumerate(tables):
        at = np.flatnonzero(level == k)
        found[at] = lesser(table[starts[at]], table[ends[at] - (1 << k)])
    return found


@dataclass
class Stretches:
    """Neighbouring windows filed under one symbol: windows first to first + size - 1 of a text."""

    texts: np.ndarray
    names: np.ndarray
    surroundings: np.ndarray
    first: np.ndarray
    size: np.ndarray
    windows: np.ndarray


def file_windows(words: Words, window_words: int = WINDOW_WORDS) -> Stretches:
    """File each window under the least of the symbols decided within it, or under itself if there are none."""
    hashes, counts = words.hashes(), np.diff(words.offsets)
    texts = np.repeat(np.arange(len(counts)), counts)
    symbols = name_runs(hashes, texts)
    for turn in range(1, PAIR_ROUNDS + 1):
        symbols = name_pairs(symbols, turn, words.offsets)

    places = np.arange(len(hashes))
    places = places[places + window_words <= words.offsets[texts + 1]]
    windows = sequence_hashes(hashes, places, places + window_words)
    starts = np.searchsorted(symbols.first, places, "left")
    ends = np.searchsorted(symbols.last, places + window_words, "right")
    has = starts < ends
    chosen = -1 - np.arange(len(places))
    if has.any():
        order = mix(symbols.names) >> np.uint64(1) | (symbols.sizes < TELLING_WORDS).astype(np.uint64) << np.uint64(63)
        chosen[has] = least_in_ranges(order, starts[has], ends[has])
    new = np.ones(len(places), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (texts[places][1:] != texts[places][:-1])
    at = np.flatnonzero(new)
    size = np.diff(np.append(at, len(places)))
    names = np.where(has[at], mix(symbols.names[np.maximum(chosen[at], 0)] if len(symbols.names) else windows[at]), windows[at])
    around = mix(sequence_hashes(hashes, places[at], places[at] + size + window_words - 1) + size.astype(np.uint64))
    owner = texts[places[at]]
    return Stretches(owner, names, around, places[at] - words.offsets[owner], size, windows)


def as_longs(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def find_repeats(docs: DataFrame) -> DataFrame:
    """text_key and spans (first, size) of repeated windows for each different text that has any.

    docs has text_key, a 64-bit number that tells texts apart, and text.
    """

    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch["text"]):
                found = file_windows(find_words(batch["text"][first:last]))
                yield pa.RecordBatch.from_arrays([as_longs(found.names), as_longs(found.surroundings)], names=["name", "around"])

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch["text"]):
                found = file_windows(find_words(batch["text"][first:last]))
                bounds = np.concatenate([[0], np.cumsum(found.size)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["text_key"][first:last].take(pa.array(found.texts)),
                        as_longs(found.names),
                        pa.array(found.first.astype(np.int32)),
                        pa.ListArray.from_arrays(pa.array(bounds), as_longs(found.windows)),
                    ],
                    names=["text_key", "name", "first", "windows"],
                )

    shared = (
        docs.mapInArrow(symbols, "name long, around long")
        .groupBy("name")
        .agg(F.count("*").alias("found"), (F.min("around") == F.max("around")).alias("alike"))
        .where("found > 1")
        .select("name", "alike")
    )
    filed = docs.mapInArrow(stretches, "text_key long, name long, first int, windows array<long>")
    hits = filed.join(stored(shared, "shared-symbols").hint("merge"), "name").select(
        "text_key", "name", "first", F.size("windows").alias("size"), "alike", F.when(~F.col("alike"), F.col("windows")).alias("windows")
    )
    hits = stored(hits, "shared-stretches")
    whole = hits.where("alike").select("text_key", "first", "size")
    single = hits.where("not alike").select("text_key", "name", "first", F.posexplode("windows").alias("place", "window"))
    single = single.withColumn("share", F.pmod(F.hash("text_key", "first"), F.lit(WINDOW_SHARES)))
    again = (
        single.groupBy("name", "window")
        .agg(F.count("*").alias("found"), F.bit_or(F.expr("shiftleft(1L, share)")).alias("shares"))
        .where("found > 1")
        .select("name", "window", F.explode(F.sequence(F.lit(0), F.lit(WINDOW_SHARES - 1))).alias("share"), "shares")
        .where(F.getbit("shares", F.col("share")) == 1)
        .drop("shares")
    )
    parts = single.join(again.hint("merge"), ["name", "window", "share"]).select("text_key", (F.col("first") + F.col("place")).alias("first"), F.lit(1).alias("size"))
    return whole.union(parts).groupBy("text_key").agg(F.collect_set(F.struct("first", "size")).alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every row of docs (with text) with n_words, n_removed and kept_words.

    A word is removed if any window over it occurs again in the corpus, in the
    same text or in another; all copies go. kept_words has the others, joined
    by one space. A null or empty text has no words. Equal texts, and so
    repeated rows, are copies of one another. Other columns stay, but for those
    named like the new ones, which are replaced.
    """
    new = ("n_words", "n_removed", "kept_words")
    # Names that no column of docs has.
    key, spans = ("_".join([name, *docs.columns]) for name in ("key", "spans"))
    rows = docs.drop(*new).withColumn(key, F.xxhash64("text"))
    repeats = stored(find_repeats(rows.select(F.col(key).alias("text_key"), "text")), "repeated-spans").toDF(key, spans)
    marked = rows.join(repeats.hint("merge"), key, "left").select(F.struct(*docs.drop(*new).columns).alias("document"), "text", F.col(spans).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch["text"]):
                part = batch.slice(first, last - first)
                words = find_words(part["text"])
                counts, removed, kept = np.diff(words.offsets), [], []
                for i, spans in enumerate(part["spans"]):
                    starts, ends = (place[words.offsets[i] : words.offsets[i + 1]] for place in (words.starts, words.ends))
                    covered = np.zeros(counts[i] + 1, np.int64)
                    if spans.is_valid and len(spans):
                        begin, size = (spans.values.field(name).to_numpy() for name in ("first", "size"))
                        np.add.at(covered, begin, 1)
                        np.add.at(covered, begin + size + WINDOW_WORDS - 1, -1)
                    keep = np.cumsum(covered)[: counts[i]] == 0
                    removed.append(counts[i] - keep.sum())
                    kept.append(b" ".join([words.data[a:b].tobytes() for a, b in zip(starts[keep], ends[keep])]).decode())
                yield pa.RecordBatch.from_arrays(
                    [part["document"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    names=["document", *new],
                )

    kind = marked.schema["document"].dataType.simpleString()
    return marked.mapInArrow(cut, f"document {kind}, n_words long, n_removed long, kept_words string").select("document.*", *new)


def distinct_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that occur more than once, as counts and a checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_words", 256).alias("kept_sha256"))
