"""Encode texts with a SentencePiece BPE model, and decode them again.

Byte-pair merging has one property that spares merging whole texts: a sequence
of pieces is the encoding of a text exactly when every two neighbours are what
merging their joined characters gives. So the encoder walks along the text and
takes the longest piece that goes with the piece before it. Where none does, it
steps back, takes a shorter piece there, and never returns to the place that
failed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from custseg.llm.packing import tokenizer_file
from custseg.llm.words import slices

MODEL_FILE = "piece_bpe_32k.model"
#: Stretches of text and pairs of pieces whose results a worker remembers.
REMEMBERED = 1 << 18
#: Longer stretches are encoded each time, so that remembered ones stay small.
LONGEST_REMEMBERED = 64
#: How to cut a text into stretches that no merge crosses, finest first. Each way holds
#: for models without a piece that has the border inside; the last one leaves texts whole.
STRETCHES = [
    ("▁*[A-Za-zÀ-ɏ]+|▁*[^A-Za-zÀ-ɏ▁]+|▁+", "[A-Za-zÀ-ɏ][^A-Za-zÀ-ɏ]|[^A-Za-zÀ-ɏ▁][A-Za-zÀ-ɏ▁]"),
    ("▁+[^▁]*|[^▁]+", "[^▁]▁"),
    ("(?s).+", "(?!)"),
]


class Remembered(dict):
    """Results of a function by its argument, computed when first asked for.

    Long arguments are not kept, and when there are too many, all are forgotten.
    """

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, argument):
        value = self.function(argument)
        if len(argument) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[argument] = value
        return value


class PieceEncoder:
    """Encodes texts as a merge-type model does, without beginning or end marks."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        numbers = range(self.processor.get_piece_size())
        special = [n for n in numbers if self.processor.is_byte(n) or self.processor.is_control(n) or self.processor.is_unknown(n)]
        self.numbers = {self.processor.id_to_piece(n): n for n in sorted(set(numbers) - set(special))}
        self.scores = {piece: self.processor.get_score(n) for piece, n in self.numbers.items()}
        self.bytes = [self.processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(self.processor.is_byte, self.bytes)):
            raise ValueError("the model has no pieces for single bytes")

        self.matches = ahocorasick.Automaton()
        self.shorter = {}
        for piece in self.numbers:
            self.matches.add_word(piece, (len(piece) - 1, piece))
            if len(piece) > 1:
                self.shorter[piece] = next((piece[:k] for k in range(len(piece) - 1, 1, -1) if piece[:k] in self.numbers), piece[0])
        self.matches.make_automaton()
        self.stretches = next(re.compile(stretch) for stretch, border in STRETCHES if not any(re.search(border, piece) for piece in self.numbers))
        self.compatible = Remembered(lambda pair: self.merge("".join(pair)) == [*pair])
        self.encoded = Remembered(self.encode_stretch)

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by merging: the pair of highest score first, the leftmost of equals."""
        pieces, none = list(text), float("-inf")
        scores = [self.scores.get(one + other, none) for one, other in zip(pieces, pieces[1:])]
        while scores and (best := max(scores)) > none:
            k = scores.index(best)
            pieces[k : k + 2] = [pieces[k] + pieces[k + 1]]
            del scores[k]
            if k:
                scores[k - 1] = self.scores.get(pieces[k - 1] + pieces[k], none)
            if k < len(scores):
                scores[k] = self.scores.get(pieces[k] + pieces[k + 1], none)
        return pieces

    def split(self, text: str) -> list[str]:
        """The pieces of a text of any length, found by backtracking."""
        # The longest piece from each place on; a character without a piece stands for itself.
        longest = [*text, ""]
        for end, (before, piece) in self.matches.iter(text):
            longest[end - before] = piece
        failed = bytearray(len(text) // 8 + 1)
        chosen, place, piece = [], 0, longest[0]
        while piece:
            end = place + len(piece)
            if not failed[end >> 3] >> (end & 7) & 1 and (not chosen or self.compatible[chosen[-1], piece]):
                chosen.append(piece)
                place, piece = end, longest[end]
            elif piece in self.shorter:
                piece = self.shorter[piece]
            else:
                failed[place >> 3] |= 1 << (place & 7)
                piece = chosen.pop()
                place -= len(piece)
        return chosen

    def encode_stretch(self, text: str) -> tuple[int, ...]:
        numbers = []
        for piece in self.split(text):
            if piece in self.numbers:
                numbers.append(self.numbers[piece])
            else:
                numbers += [self.bytes[byte] for byte in piece.encode()]
        return tuple(numbers)

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.encoded.__getitem__, self.stretches.findall(self.processor.normalize(text)))))

    def decode(self, numbers: list[int]) -> str:
        return self.processor.decode(numbers)


_ENCODERS: dict[str, PieceEncoder] = {}


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids (the text's piece numbers) and decoded (the text they give) of every row of docs.

    A null text counts as empty and has no ids. Repeated rows each give a row, a
    null doc_id stays null, and columns other than doc_id and text are not used.
    The model is read from model_path once and sent to the tasks.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_path not in _ENCODERS:
            _ENCODERS[model_path] = PieceEncoder(model.value)
        encoder = _ENCODERS[model_path]
        for batch in batches:
            for first, last in slices(batch["text"]):
                ids = [encoder.encode(text or "") for text in batch["text"][first:last].to_pylist()]
                decoded = [encoder.decode(numbers) for numbers in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][first:last], pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                    names=["doc_id", "ids", "decoded"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of the pieces of every document, with a checksum of the decoded text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_texts(docs, tokenizer_file(MODEL_FILE)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
