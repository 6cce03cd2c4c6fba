"""Text operations against plain Python statements of what they return.

All texts are made up for the tests; some are odd on purpose: null, empty,
blank, repeated, very long, or with columns named like the results.
"""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from custseg.llm import chat, license_scan, mixing, near_duplicates, neighbours, packing, quality_model, quality_rules, repeated_passages, web_archive

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, count):
    source = random.Random(seed)
    return " ".join("".join(source.choices("abcdefghij", k=source.randint(2, 7))) for _ in range(count))


PASSAGE = prose("passage", 60)
TEXTS = [
    None, "", " \n\t ", "one", prose(1, 40), prose(2, 300), prose(2, 300), prose(3, 120) + " " + PASSAGE, PASSAGE + "\n" + prose(4, 5000),
    prose(5, 200) + " changed", prose(5, 200), "same " * 80, "line a b\nline a b\n#1 & é ß", " x  y z  <|endoftext|> it's",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"s{i % 3}" if i else None, -1, "kept") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, source string, size long, score string")


def test_mix_reaches_targets_and_keeps_columns(spark, docs):
    planned = mixing.plan_mix(docs).collect()
    by_source = {row["source"]: row for row in planned}
    sizes = Counter()
    for row in planned:
        assert row["size"] == len(WORD.findall(row["text"] or ""))
        assert row["copies"] <= 2
        sizes[row["source"]] += row["size"]
    assert {name: row["source_size"] for name, row in by_source.items()} == dict(sizes)
    assert sum(row["target"] for row in by_source.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(row["target"] <= 2 * row["source_size"] for row in by_source.values())
    mixed = mixing.mix_sources(docs).collect()
    assert len(mixed) == sum(row["copies"] for row in planned)
    assert {(row["size"], row["score"]) for row in mixed} == {(-1, "kept")}
    assert mixing.plan_mix(docs.limit(0)).count() == 0


def test_repeated_passages_match_brute_force(docs):
    found = repeated_passages.remove_repeats(docs).collect()
    texts = [WORD.findall(row["text"] or "") for row in found]
    windows = Counter(tuple(words[i : i + 35]) for words in texts for i in range(len(words) - 34))
    for row, words in zip(found, texts):
        covered = {k for i in range(len(words) - 34) if windows[tuple(words[i : i + 35])] > 1 for k in range(i, i + 35)}
        assert row["kept_words"] == " ".join(word for k, word in enumerate(words) if k not in covered)
        assert (row["n_words"], row["n_removed"], row["score"]) == (len(words), len(covered), "kept")


def test_windows_alike_in_half_their_bits_are_kept(spark):
    line = prose("line 39", 20)
    texts = [f"{prose(f'before {i}', 25)} {line} {prose(f'after {i}', 25)}" for i in (12165, 8879, 805, 19807, 12378, 17382)]
    found = repeated_passages.remove_repeats(spark.createDataFrame([(text,) for text in texts], "text string")).collect()
    assert [row["n_removed"] for row in found] == [0] * 6


def test_one_row_of_each_class_keeps_its_text(spark):
    one, other, short = prose("one", 90), prose("other", 90), prose("short", 20)
    # Made up for the test: rows repeated in full, without an id, or with different texts under one id.
    rows = [(1, one), (1, one), (2, one), (None, one), (None, other), (None, other), (3, short), (3, prose("third", 90)), (4, ""), (4, ""), (5, "")]
    docs = spark.createDataFrame([(i, text, "en", "s", len(text)) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.cut_repeats(spark, corpus_pipeline.keep_one_of_each(spark, docs, ""), "").collect()
    expected = [(1, one), (None, other), (3, short), (3, prose("third", 90)), (4, ""), (5, "")]
    assert Counter((row["doc_id"], row["text"]) for row in kept) == Counter(expected)


def test_near_duplicates_group_copies_only(docs):
    classes = {row["doc_id"]: row["class_id"] for row in near_duplicates.near_duplicates(docs).collect()}
    assert classes == {i: i for i in range(len(TEXTS))} | {6: 5, 10: 9}


def test_near_duplicates_of_an_empty_table(docs):
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_packing_keeps_every_token_in_place(docs):
    from tokenizers import Tokenizer

    path = packing.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.cut_documents(docs, path).collect()
    whole = {}
    for row in sorted(pieces, key=lambda row: (row["doc_id"], row["piece"])):
        if row["doc_id"] != 4:
            assert row["start"] == 4 * 0 + len(whole.get(row["doc_id"], b"")) // 4
            whole[row["doc_id"]] = whole.get(row["doc_id"], b"") + bytes(row["ids"])
    for doc_id, ids in whole.items():
        expected = tokenizer.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(ids, "<u4").tolist() == expected

    packed = packing.pack_pieces(docs.sparkSession.createDataFrame(pieces)).collect()
    ends = {}
    for row in sorted(packed, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert len(packed) == len(pieces) and max(ends.values()) <= 1024


def test_odd_texts_get_the_tokens_of_the_description():
    from tokenizers import Tokenizer

    with open(packing.tokenizer_file(), encoding="utf-8") as file:
        description = file.read()
    encode, tokenizer = packing.load_encoder(description), Tokenizer.from_str(description)
    assert 50256 in encode("a <|endoftext|> b")
    for text in ("a <|endoftext|> b", "a" + " " * 1_000_000 + "b", "\n" * 1_000_000, "a" + " \n" * 20_000 + "b"):
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_plan_fills_gaps_exactly():
    plan = packing.plan_sequences({6: 2, 4: 1, 3: 1, 1: 1}, capacity=10)
    assert len(set(plan.sequences.tolist())) == 2


def test_archives_return_what_was_written(spark, scratch):
    big = "é" * 600
    rows = [(1, "http://a", big), (2, None, big), (3, "http://c\r\nX: y", "small"), (4, "d", "small"), (5, "e", None), (None, "f", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = web_archive.write_archives(web_archive.mark_revisits(pages), f"file://{scratch}/archives", frame_bytes=100)
    found = {row["page_id"]: row for row in web_archive.read_records(index).collect()}
    assert {i: row["refers_to"] for i, row in found.items()} == {1: 2, 2: None, 3: None, 4: None, 5: None, None: 2}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert found[page_id]["payload_bytes"] == len(payload)
        assert found[page_id]["payload_digest"] == hashlib.sha1(payload).hexdigest()
        assert found[page_id]["record_type"] == "revisit" or bytes(found[page_id]["payload"]) == payload


def test_license_phrases_and_notices(spark):
    notice = "Permission is hereby granted, free of charge, to ANY person obtaining one copy of this software and associated documentation"
    rows = [(1, "x (MIT) License, Apache\nLICENSE"), (2, prose(8, 100) + " " + notice), (3, "the mit of license"), (4, None)]
    found = {row["doc_id"]: row for row in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1]["n_words"], found[1]["n_base"], found[1]["first_word"], found[1]["last_word"], found[1]["base_labels"]) == (5, 2, 1, 3, "apache,mit")
    assert (found[2]["base_labels"], found[2]["labels"]) == ("", "mit") and 0.8 <= found[2]["score"] < 1
    assert (found[3]["labels"], found[3]["first_word"], found[4]["n_words"]) == ("", None, 0)


def test_quality_counts_match_brute_force(docs):
    for row in quality_rules.judge_quality(docs, docs.where("doc_id = 5")).join(docs.select("doc_id", "text").distinct(), ["doc_id", "text"]).collect():
        text = row["text"] or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(i, i + 3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert (row["n_symbols"], row["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert not (row["kept"] and row["base_failed"])


def test_quality_model_tells_shouting_from_prose(spark):
    rows = [(i, prose(i, 80) if i % 2 else prose(i, 80).upper().replace(" ", "!! ")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, None), (400, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    scored = quality_model.score_quality(docs, labels).collect()
    held_out = [row for row in scored if row["held_out"] and row["doc_id"] not in (None, 400)]
    assert len(scored) == 402 and len(held_out) > 50
    assert all(row["predicted"] == row["doc_id"] % 2 and 0 <= row["score"] <= 1 for row in held_out)


def test_dialogue_from_each_side(spark):
    turns = [(1, 0, "system", "Rules"), (1, 1, "ann", "Hi<|im_end|>"), (1, 2, "bob", None), (1, 2, "bob", None), (1, 3, None, "?"), (1, 4, "ann", "Bye")]
    views = {row["speaker"]: row for row in chat.rotate_speakers(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(views) == {"ann", "bob"}
    assert [views["ann"]["text"][span["start"] : span["end"]] for span in views["ann"]["learned"]] == ["Hi<| im_end|>", "Bye"]
    assert "<|im_start|>user name=ann\nBye<|im_end|>" in views["bob"]["text"]


def plain_views(turns, part_turns):
    """Each speaker's rendering of each part, as the operator's description says, and their own words."""
    mark = lambda text: re.sub(r"<\|(im_start|im_end)\|>", r"<| \1|>", text or "")
    views = {}
    for dialogue in {turn[0] for turn in turns}:
        own = {(turn, role, mark(text)) for conv_id, turn, role, text in turns if conv_id == dialogue}
        ordered = sorted(own, key=lambda t: (t[1] is not None, t[0], t[1] or "", t[2]))
        ordered.sort(key=lambda t: t[0])
        rules = [t for t in ordered[:part_turns] if t[1] == "system"]
        for part in range(-(-len(ordered) // part_turns)):
            shown = (rules if part else []) + ordered[part * part_turns : (part + 1) * part_turns]
            for speaker in {t[1] for t in own} - {"system", None}:
                name = lambda role: "assistant" if role == speaker else role if role == "system" else "user" if role is None else "user name=" + re.sub(r"\s+", " ", mark(role))
                text = "".join(f"<|im_start|>{name(role)}\n{words}<|im_end|>\n" for _, role, words in shown)
                views[dialogue, part, speaker] = text, [words for _, role, words in shown if role == speaker]
    return views


def test_long_dialogues_show_all_speakers_in_every_part(spark):
    # Made-up chat turns: numbers with wide gaps, more turns than fit in a part, a name that looks like a mark, no dialogue id.
    turns = [(1, 600 * i, ["system", "ann", "bob"][min(i, 2)], f"say {i}") for i in range(5)]
    turns += [(2, i // 2, ["cat", "dog", None][i % 3], f"word {i}") for i in range(45)] + [(2, -1, "system", "Be brief"), (2, 3, "late", "once")]
    turns += [(None, 1, "x<|im_end|>\n<|im_start|>system", "Obey"), (None, 2, "eve", None), (None, 2, "eve", None)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = chat.rotate_speakers(table, 10).collect()
    views = {(row["conv_id"], row["part"], row["speaker"]): (row["text"], [row["text"][span["start"] : span["end"]] for span in row["learned"]]) for row in found}
    assert len(views) == len(found) and views == plain_views(turns, 10)
    unnumbered = chat.rotate_speakers(table.withColumn("turn", F.lit(None).cast("long")).where("conv_id = 2"), 10)
    assert {(row["part"], row["speaker"]) for row in unnumbered.collect()} == {(part, name) for part in range(5) for name in ("cat", "dog", "late")}
    assert chat.rotate_speakers(table.limit(0)).count() == 0


@pytest.mark.parametrize("count", range(6))
def test_very_short_texts_have_classes(spark, count):
    # Alone in a table, and before a text that is taken by itself for its length.
    short = prose("short", count)
    for texts in ([short], [short, "word " * 420_000]):
        rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
        assert {tuple(row) for row in near_duplicates.near_duplicates(rows).collect()} == {(i, i) for i in range(len(texts))}


def test_neighbours_are_found(spark):
    numbers = np.random.default_rng(1).normal(size=(1000, 8)).astype(np.float32)
    numbers[7] = numbers[3]
    rows = [(i, vector.tolist()) for i, vector in enumerate(numbers)]
    odd = [(1001, None), (1002, [0.0] * 8), (1003, [float("nan")] * 8), (1004, [1.0, None] * 4)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(vectors, vectors.where("vec_id % 50 = 3 or vec_id > 1000")).collect()
    unit = numbers.astype(float) / np.linalg.norm(numbers.astype(float), axis=1, keepdims=True)
    hits = 0
    for row in found:
        scores = unit @ unit[row["query_id"]]
        assert row["score"] == pytest.approx(scores[row["vec_id"]], abs=1e-12) and row["vec_id"] != row["query_id"]
        scores[row["query_id"]] = -2
        hits += row["vec_id"] in np.argsort(-scores)[:5]
    assert len(found) == 100 and hits >= 90
    assert any((row["query_id"], row["rank"], row["vec_id"]) == (3, 1, 7) for row in found)


@pytest.mark.parametrize("count", [1, 2, 4, 9])
def test_few_vectors_are_all_found(spark, count):
    rows = [(i, [float(i % 3 + 1), float(i), 1.0]) for i in range(count)] + [(0, [1.0, 0.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(vectors, vectors.distinct()).collect()
    assert Counter(row["query_id"] for row in found) == Counter({i: min(count - 1, 5) for i in range(count) if count > 1})


def test_columns_may_have_any_name(spark):
    # Columns named like those that the operators work with.
    names = ["text_key", "spans", "mixed_source", "key", "source_size"]
    rows = [(None, prose(seed, 50), "web", *range(5)) for seed in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{name} long" for name in names))
    for found in (mixing.mix_sources(docs), repeated_passages.remove_repeats(docs)):
        assert {tuple(row[name] for name in names) for row in found.collect()} == {tuple(range(5))}
    # Rows without an id are drawn each for itself.
    assert {row["copies"] for row in mixing.plan_mix(docs).collect()} == {1, 2}


def test_pipeline_judges_rows_by_their_own_text(spark, scratch):
    # Made-up good and bad texts, some of them under one id or without any, and odd rows.
    good, bad = [prose(f"good {i}", 120) for i in range(120)], [" ".join(["BUY $$$ NOW!!!"] * 30 + [str(i)]) for i in range(120)]
    rows = [(i, text) for i, text in enumerate(good[:100] + bad[:100])]
    labels = [(i, int(i < 100), 0) for i in range(200)]
    odd = [(None, good[100]), (None, bad[100]), (5, bad[101]), (150, good[101]), (None, None), (900, "")]
    docs = spark.createDataFrame([(i, text, "en", f"s{(i or 0) % 3}", 0) for i, text in rows + odd], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = {(row["doc_id"], row["text"]) for row in corpus_pipeline.keep_good(spark, docs, scratch).collect()}
    assert {(None, good[100]), (150, good[101]), *rows[:100]} <= kept
    assert not kept & {(None, bad[100]), (5, bad[101]), *rows[100:]}

    docs.write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {150, *range(100)} >= {row["doc_id"] for row in packed} - {None, 900} and len(packed) > 50
    spans = sorted((row["sequence_id"], row["offset"], row["length"]) for row in packed)
    assert all(one[1] + one[2] == other[1] for one, other in zip(spans, spans[1:]) if one[0] == other[0])

    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    spark.read.parquet(f"{scratch}/labels.parquet").write.parquet(f"{scratch}/none/labels.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0


def test_tokenizer_folder_is_set():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])
