"""Piece encoding, resampling and the filter audit against plain Python statements.

All texts are made up for the tests; some are odd on purpose: null, empty,
repeated, very long, or with columns named like the results.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from custseg.llm import filter_audit, resampling, sentence_pieces
from custseg.llm.packing import tokenizer_file
from custseg.llm.storage import stored

SOURCE = random.Random(11)
VOCABULARY = ["".join(SOURCE.choices("abcdefghiéß", k=SOURCE.randint(1, 8))) for _ in range(400)]


def prose(count, words=VOCABULARY):
    return " ".join(SOURCE.choices(words, k=count))


TEXTS = [
    None, "", "  \n", "one", "Two words", prose(250), prose(250, VOCABULARY[:20]), prose(40) + " #1", prose(300).upper(), "same",
    "same", "same", "  spaces   and\ttabs\n\n", "漢字 かな 😀 \x00 ▁▁ <s></s><0x41>", "a" * 70_000, " " * 3000 + "b", prose(60_000),
    "x" * 90 + " " + prose(30), "O'Neil's 42nd co-op, e.g. 3.14", *[prose(n) for n in range(15, 60)],
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, ["web", None, "", "books"][i % 4], 7, "kept") for i, text in enumerate(TEXTS)]
    odd = [rows[5], rows[9], (None, "same", None, 7, "kept"), (None, TEXTS[20], "web", 7, "kept")]
    return spark.createDataFrame([*rows, *odd], "doc_id long, text string, source string, weight long, document string")


@pytest.fixture(scope="module")
def encoder():
    with open(tokenizer_file(sentence_pieces.MODEL_FILE), "rb") as file:
        return sentence_pieces.PieceEncoder(file.read())


def test_pieces_are_those_of_the_library(docs):
    library = SentencePieceProcessor(model_file=tokenizer_file(sentence_pieces.MODEL_FILE))
    found = sentence_pieces.encode_texts(docs, tokenizer_file(sentence_pieces.MODEL_FILE)).collect()
    texts = {row["doc_id"]: row["text"] or "" for row in docs.collect() if row["doc_id"] is not None}
    assert len(found) == docs.count()
    for row in found:
        if row["doc_id"] is not None:
            expected = library.encode(texts[row["doc_id"]])
            assert row["ids"] == expected and row["decoded"] == library.decode(expected)
    assert sentence_pieces.encode_texts(docs.limit(0), tokenizer_file(sentence_pieces.MODEL_FILE)).count() == 0


@settings(max_examples=500, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n▁aeinorst'.,0"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_any_text_is_encoded_as_by_merging(encoder, text):
    assert encoder.encode(text) == encoder.processor.encode(text)


def test_stretches_depend_on_the_models_pieces(encoder):
    whole = "".join(encoder.stretches.findall(" ▁a.b▁▁c 9\n"))
    assert whole == " ▁a.b▁▁c 9\n"
    fine, coarse = (re.compile(sentence_pieces.STRETCHES[k][0]) for k in (0, 1))
    for text in map(encoder.processor.normalize, filter(None, TEXTS[:14])):
        assert [n for part in fine.findall(text) for n in encoder.encode_stretch(part)] == [n for part in coarse.findall(text) for n in encoder.encode_stretch(part)]


def features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_draws_match_a_plain_statement(spark, docs, monkeypatch):
    monkeypatch.setattr(resampling, "SEGMENTS", 8)
    monkeypatch.setattr(resampling, "SAMPLES_EACH", 2)
    target = spark.createDataFrame([(prose(50),), (None,), ("a b",)], "text string")
    found = resampling.resample(docs.repartition(5), target, per_cent=40).collect()

    bucket = lambda feature: zlib.crc32(feature.encode()) % 10_000
    rows = docs.collect()
    corpus = Counter(bucket(f) for row in rows for f in features(row["text"])[1])
    wanted = Counter(bucket(f) for row in target.collect() for f in features(row["text"])[1])
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 10_000) / ((corpus[b] + 1) * (wanted.total() + 10_000))))
    expected = []
    for row in rows:
        words, own = features(row["text"])
        weight = sum(gain(bucket(f)) for f in own)
        name = "" if row["doc_id"] is None else row["doc_id"]
        h = int(hashlib.sha256(f"42:{name}".encode()).hexdigest()[:8], 16)
        expected.append((row["doc_id"], len(words), len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    order = lambda row: (-row[4], row[0] is None, row[0] or 0)
    able = sorted((row for row in expected if row[1] >= 20), key=order)
    drawn = able[: 40 * len(able) // 100]
    assert sorted([tuple(row)[:5] for row in found], key=order) == sorted(expected, key=order)
    ranked = sorted((row["rank"], *row[:5]) for row in found if row["rank"] is not None)
    assert ranked == [(k, *row) for k, row in enumerate(drawn, 1)]


def test_ranks_of_equal_scores_follow_doc_id(spark):
    rows = spark.range(5000).selectExpr("5 as score", "(id * 37) % 5000 as doc_id").repartition(7)
    ranked = resampling.rank_highest(rows, 1200).where("rank is not null").collect()
    assert sorted((row["rank"], row["doc_id"]) for row in ranked) == [(k + 1, k) for k in range(1200)]
    assert resampling.rank_highest(rows.limit(0), 0).count() == 0
    assert resampling.rank_highest(rows, 0).where("rank is not null").count() == 0


def test_nothing_to_draw_from(docs):
    empty = docs.limit(0)
    assert resampling.resample(empty, empty).count() == 0
    assert {row["weight"] for row in resampling.resample(docs.where("doc_id < 3"), empty).collect()} == {0}


def test_audit_matches_going_through_the_filters(spark, docs):
    labels = [(i, int(i % 3 == 0), int(i % 5 == 0)) for i in range(0, 40, 2)] + [(4, 1, None), (None, 1, 1)]
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    rows = [(row["source"] or "", row["doc_id"], row["text"] or "") for row in docs.collect()]
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, mark in labels if mark == 1 and i is not None}
    fails = []
    for _, doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = doc_id is not None and any(other < doc_id for _, other, same in rows if same == text and other is not None)
        conditions = len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), re.search("[#$%&*|]", text), copy
        fails.append({letter for letter, failed in zip("ABCDE", conditions) if failed})
    assert set().union(*fails) == set("ABCDE")

    expected, dropped = {}, Counter()
    for part in {source for source, _, _ in rows}:
        own = [(fail, doc_id) for fail, (source, doc_id, _) in zip(fails, rows) if source == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                removed = [text for text in left if letter in text[0]]
                left = [text for text in left if letter not in text[0]]
                failing = sum(letter in fail for fail, _ in own)
                lost = [sum(doc_id in marked for _, doc_id in removed) for marked in (good, toxic)]
                expected[part, order, step] = [len(left), len(removed), failing - len(removed), sum(fail == {letter} for fail, _ in own), *lost]
                dropped[part, letter] += len(removed)
    found = {tuple(row[:3]): [*row[3:]] for row in filter_audit.audit_filters(docs, marks).collect()}
    assert found == {key: [*values, dropped[key[0], key[1][key[2] - 1]]] for key, values in expected.items()}
    assert filter_audit.audit_filters(docs.limit(0), marks).count() == 0


def test_matrix_holds_every_word_count(docs):
    matrix, dictionary = filter_audit.term_matrix(docs.selectExpr("struct(doc_id) as document", "text"))
    words = {row["number"]: row["word"] for row in dictionary.collect()}
    assert len(set(words.values())) == len(words) == dictionary.count()
    found = []
    for shard in matrix.collect():
        for i, document in enumerate(shard["document"]):
            own = slice(shard["starts"][i], shard["starts"][i + 1])
            found.append((document["doc_id"], {words[c]: n for c, n in zip((shard["columns"] or [])[own], shard["counts"][own])}))
    expected = [(row["doc_id"], dict(Counter(re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")))) for row in docs.collect()]
    key = lambda row: (str(row[0]), sorted(row[1].items()))
    assert sorted(found, key=key) == sorted(expected, key=key)


def test_tasks_hold_few_shards_at_a_time(docs, monkeypatch):
    written = []
    monkeypatch.setattr(filter_audit, "SHARD_BYTES", 10)
    monkeypatch.setattr(filter_audit, "stored", lambda *rows: written.append(stored(*rows)) or written[-1])
    filter_audit.term_matrix(docs.coalesce(1).selectExpr("struct(doc_id) as document", "text"))
    files = [pq.ParquetFile(urlsplit(path).path).metadata for path in written[0].inputFiles()]
    groups = [file.row_group(k).num_rows for file in files for k in range(file.num_row_groups)]
    assert sum(groups) == written[0].count() > filter_audit.SHARDS_TOGETHER >= max(groups)
