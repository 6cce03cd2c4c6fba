"""Pack tokenized documents into sequences of a fixed length with little waste.

Documents become pieces of at most one sequence. How pieces are combined
depends on their lengths alone, so the plan is made from the number of pieces
of each length, whatever the size of the corpus: the longest piece left is
joined by one, two or three pieces that fill the gap exactly; where there are
none, the longest piece that fits goes in and the search goes on. A combination
is used as often as the counts allow. Pieces of one length are interchangeable:
each gets a number within its length and looks up its place in the plan.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custseg.llm.storage import stored
from custseg.llm.words import slices

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Groups into which the pieces of one length are dealt to be numbered.
NUMBERING_GROUPS = 64
#: Texts with so many characters of white space in a row are left to the slower tokenizer.
LONG_SPACE = 50_000

#: How byte-level vocabularies of this kind split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(vocabulary: Mapping[str, int]) -> dict[bytes, int]:
    """The byte strings of a byte-level vocabulary, which writes each byte as a printable character."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}
    return {bytes(map(byte_of.__getitem__, text)): number for text, number in vocabulary.items()}


def load_encoder(description: str) -> Callable[[str], list[int]]:
    """A function from a text to its tokens, for a tokenizer description in JSON.

    Special tokens written in a text get their own numbers. Plain byte-level
    vocabularies run on a library that is several times as fast and gives the
    same tokens, but for texts with special tokens or with very long runs of
    white space, on which it fails. These texts and other vocabularies run on
    the library that the description is made for.
    """
    from tokenizers import Tokenizer

    settings = json.loads(description)
    tokenizer = Tokenizer.from_str(description)
    exact = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    splitting, model = settings.get("pre_tokenizer") or {}, settings["model"]
    plain = splitting.get("type") == "ByteLevel" and splitting.get("use_regex", True) and not splitting.get("add_prefix_space", True)
    if not plain or settings.get("normalizer") is not None or model["type"] != "BPE" or model.get("ignore_merges"):
        return exact

    import tiktoken

    added = [token["content"] for token in settings["added_tokens"]]
    ranks = byte_ranks({text: number for text, number in model["vocab"].items() if text not in added})
    fast = tiktoken.Encoding("text", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    long_space = re.compile(rf"\s{{{LONG_SPACE}}}")

    def encode(text: str) -> list[int]:
        unusual = any(token in text for token in added) or len(text) >= LONG_SPACE and long_space.search(text)
        return exact(text) if unusual else fast(text)

    return encode


_ENCODERS: dict[str, Callable[[str], list[int]]] = {}


def cut_documents(docs: DataFrame, tokenizer_path: str, end_token: int = END_TOKEN, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most `most` tokens: doc_id, piece, start, length, ids.

    Every document ends with end_token; a null or empty text is that token
    alone. Only longer documents are cut, into full pieces but for the first.
    ids holds the tokens as little-endian unsigned 32-bit numbers. Repeated
    rows give repeated pieces; columns other than doc_id and text are not used.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        description = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(description)
    layout = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _ENCODERS:
            _ENCODERS[tokenizer_path] = load_encoder(shared.value)
        encode = _ENCODERS[tokenizer_path]
        for batch in batches:
            for first, last in slices(batch["text"]):
                rows = []
                for doc_id, text in zip(batch["doc_id"][first:last].to_pylist(), batch["text"][first:last].to_pylist()):
                    tokens = np.array([*encode(text or ""), end_token], "<u4")
                    bounds = [0, *range(len(tokens) % most or most, len(tokens) + 1, most)] if len(tokens) > most else [0, len(tokens)]
                    rows += [(doc_id, k, a, b - a, tokens[a:b].tobytes()) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), layout)], schema=layout)

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


@dataclass
class Plan:
    """Places for the pieces: entry i is for pieces of lengths[i] numbered from firsts[i] on."""

    lengths: np.ndarray
    firsts: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray

    def places(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers."""
        width = np.int64(1) << np.int64(46)
        entry = np.searchsorted(self.lengths * width + self.firsts, lengths * width + numbers, "right") - 1
        return self.sequences[entry] + numbers - self.firsts[entry], self.offsets[entry]


def exact_fill(left: np.ndarray, gap: int) -> tuple[int, ...]:
    """One, two or three lengths that are left and sum up to gap, or nothing."""
    if left[gap]:
        return (gap,)
    there = left[: gap + 1] > 0

    def pair(total: int, left: np.ndarray) -> tuple[int, ...]:
        there = left[: total + 1] > 0
        found = np.flatnonzero(there & there[::-1])
        found = found[(found * 2 != total) | (left[found] > 1)]
        return (int(found[-1]), total - int(found[-1])) if len(found) else ()

    if found := pair(gap, left):
        return found
    sums = np.convolve(there, there)[: gap + 1] > 0
    for longest in np.flatnonzero(there & sums[::-1])[::-1]:
        rest = left.copy()
        rest[longest] -= 1
        if found := pair(gap - int(longest), rest):
            return (int(longest), *found)
    return ()


def plan_sequences(counts: Mapping[int, int], capacity: int = SEQUENCE_TOKENS) -> Plan:
    """Combine pieces, given how many there are of each length, into sequences of at most capacity tokens."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    used = np.zeros_like(left)
    entries, sequence = [], 0
    for longest in range(capacity, 0, -1):
        while left[longest]:
            rest, lengths = left.copy(), [longest]
            rest[longest] -= 1
            while gap := capacity - sum(lengths):
                more = exact_fill(rest, gap) or tuple(np.flatnonzero(rest[: gap + 1])[-1:].tolist())
                if not more:
                    break
                lengths += more
                np.subtract.at(rest, list(more), 1)
            times = min(int(left[length]) // n for length, n in Counter(lengths).items())
            offset = 0
            for length in lengths:
                entries.append((length, used[length], sequence, offset))
                used[length] += times
                left[length] -= times
                offset += length
            sequence += times
    return Plan(*np.array(sorted(entries), np.int64).reshape(-1, 4).T)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to stored pieces with doc_id, piece and length.

    pieces is read more than once, so it should come from a table.
    """
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUMBERING_GROUPS)).cast("int")
    grouped = pieces.drop("sequence_id", "offset").withColumn("numbering_group", group)
    sizes = grouped.groupBy("length", "numbering_group").count()
    before = Window.partitionBy("length").orderBy("numbering_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "numbering_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("group_start"))
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("sequence_id", "offset"), plan.places(length.to_numpy(), number.to_numpy()))))

    within = Window.partitionBy("length", "numbering_group").orderBy("doc_id", "piece")
    return (
        grouped.join(sizes, ["length", "numbering_group"])
        .withColumn("place", place("length", F.col("group_start") + F.row_number().over(within) - 1))
        .select(*[c for c in pieces.columns if c not in ("sequence_id", "offset")], "place.*")
    )


def tokenizer_file(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of all documents in the packed sequences, with a checksum of its tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    pieces = cut_documents(docs, tokenizer_file()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(stored(pieces, "pieces"))
