"""Corpus operators against plain Python over small made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tarmac.llm import decontamination, embeddings, jaccard, language, licenses, mixing, repeats, sharding, stages, tokens, toxicity
from tarmac.llm.graph import connected_components

DOCS = "doc_id long, text string, source string, n_words string, shard string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


def alphanumeric(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, near copies, shared passages and odd rows."""
    draw = random.Random(4)

    def prose(n):
        return [f"w{draw.randrange(400)}" for _ in range(n)]

    passage, rows = prose(60), []
    for _ in range(12):
        text = prose(draw.randrange(30, 200))
        rows += [text, text[:-2] + ["Other", "end"], prose(9) + passage[draw.randrange(20) :] + prose(7)]
    odd = [None, "", "  \n", "one", "One", "two words", "é　É x\ty", "a " * 5000, " lead", "MIT  License\nmit license"]
    return odd + [" ".join(row) for row in rows] + [" ".join(rows[0])] * 3


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns that share names with what operators return."""
    return spark.createDataFrame([(i * 3, text, None if i % 5 == 0 else f"s{i % 4}", "x", "y") for i, text in enumerate(texts)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def by_id(frame, key="doc_id"):
    rows = frame.collect()
    found = {row[key]: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_components_are_the_smallest_reachable_node(spark):
    edges = [(5, 4), (4, 3), (9, 8), (3, 9), (20, 21), (7, 7), (None, 1)] + [(100 + i, 101 + i) for i in range(40)]
    found = by_id(connected_components(spark.createDataFrame(edges, "a long, b long")), "node")
    assert {node: row.component for node, row in found.items()} == dict.fromkeys((3, 4, 5, 8, 9), 3) | {20: 20, 21: 20} | dict.fromkeys(range(100, 141), 100)


def test_repeated_passages_are_removed(docs, texts, nothing):
    count = Counter(tuple(w[i : i + 35]) for w in map(words, texts) for i in range(len(w) - 34))
    found = by_id(repeats.remove_repeats(docs))
    for i, own in enumerate(map(words, texts)):
        gone = np.zeros(len(own), bool)
        for at in range(len(own) - 34):
            if count[tuple(own[at : at + 35])] > 1:
                gone[at : at + 35] = True
        assert found[i * 3].kept_text == " ".join(word for word, out in zip(own, gone, strict=True) if not out)
        assert (found[i * 3].n_words, found[i * 3].n_removed) == (len(own), gone.sum())
    assert repeats.remove_repeats(nothing).count() == 0


def test_only_text_with_recurring_windows_is_searched(monkeypatch):
    passage = [f"p{i}" for i in range(9)]
    unique = [f"u{i}" for i in range(500)]
    table = pa.table({"doc_id": [1, 2, 3], "text": [" ".join(t) for t in (unique + passage, passage + unique[::-1], unique[::2])]})
    codes = np.concatenate([codes[whole] for _, codes, whole, _, _ in repeats._windows(table["text"], 5)])
    code, n = np.unique(codes, return_counts=True)
    searched = []
    find = repeats.PhraseAutomata.find
    monkeypatch.setattr(repeats.PhraseAutomata, "find", lambda self, words: searched.append(words) or find(self, words))
    found = repeats._locate(table, code[n > 1], 5)
    assert found["n_removed"].to_pylist() == [9, 9, 0]
    assert searched == [[word.encode() for word in passage]] * 2


@pytest.mark.parametrize("block", [300, 2_000_000])
def test_jaccard_groups_match_all_pairs(docs, texts, nothing, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK_ENTRIES", block)
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in (words(lower(text)) for text in texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = by_id(jaccard.jaccard_groups(docs))
    assert [(found[i * 3].n_shingles, found[i * 3].component_id) for i in range(len(texts))] == [(len(s), 3 * g) for s, g in zip(sets, group, strict=True)]
    assert jaccard.jaccard_groups(nothing).count() == 0


def test_copies_in_falling_id_order_keep_their_links(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = spark.createDataFrame([(9, text), (7, text + " end"), (2, text), (5, "something else")], "doc_id long, text string").coalesce(1)
    found = by_id(jaccard.jaccard_groups(rows))
    assert {i: row.component_id for i, row in found.items()} == {9: 2, 7: 2, 2: 2, 5: 5}


def test_rows_without_an_id_and_with_a_shared_one_link_like_others(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(None, one), (4, one + " end"), (3, one), (8, two), (8, three), (6, two + " end"), (7, three + " end"), (None, "x y"), (None, None)]
    found = jaccard.jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    expected = [(None, 56, 3), (4, 57, 3), (3, 56, 3), (8, 56, 6), (8, 56, 7), (6, 57, 6), (7, 57, 7), (None, 1, None), (None, 0, None)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_benchmark_windows_are_located(spark, docs, texts, nothing, monkeypatch):
    items = [(None, " ".join(texts[13].split()[:12])), (1, " ".join(texts[12].split()[10:25])), (2, "Two, WORDS!"), (3, None), (4, "--"), (5, texts[12])]
    windows: dict = {}
    for item, text in items:
        own = alphanumeric(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).update({str(item)} - {"None"})
    items = spark.createDataFrame(items, "item_id long, text string")
    found = by_id(decontamination.benchmark_leaks(docs, items))
    for i, text in enumerate(texts):
        own, hit, names = alphanumeric(text), set(), set()
        for window, of in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    names |= of
        row = found[i * 3]
        assert (row.n_words, row.n_hit, row.item_ids) == (len(own), len(hit), sorted(names))
        inside = " ".join((text or "").encode()[s.start_byte : s.end_byte].decode() for s in row.spans)
        assert alphanumeric(inside) == [own[at] for at in sorted(hit)]
    whole = decontamination.without_leaks(docs, items).collect()
    assert {row.doc_id for row in whole} == {i for i, row in found.items() if not row.n_hit}
    monkeypatch.setattr(decontamination, "ITEM_BLOCK_BYTES", 200)  # the same in several blocks
    assert by_id(decontamination.benchmark_leaks(docs, items)) == found
    assert sorted(decontamination.without_leaks(docs, items).collect(), key=str) == sorted(whole, key=str)
    assert decontamination.benchmark_leaks(nothing, items).count() == 0
    assert decontamination.benchmark_leaks(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_token_counts_are_the_library_s(docs, texts, nothing):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    found = by_id(tokens.token_counts(docs, file))
    assert [found[i * 3].n_tokens for i in range(len(texts))] == [len(model.encode(text or "")) for text in texts]
    assert tokens.token_counts(nothing, file).count() == 0
    draw, parts = random.Random(1), ["a", " ", "  ", "▁", "\n", "ing", "é", "中", "<s>"]
    for _ in range(2000):
        text = "".join(draw.choices(parts, k=draw.randrange(1, 9)))
        assert sum(len(model.encode(word)) if word else 1 for word in tokens.split_words(text)) == len(model.encode(text))


def test_license_phrases_and_notices(spark, nothing):
    texts = [
        "Released under the MIT License.", "mit mit license, MIT-LICENSE", "x Licensed under CC BY-NC 4.0.", None, "licensed under the sea",
        "Redistribution and use in source or binary forms, with or without modification, are permitted provided that the following conditions are met",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(licenses.license_notices(docs))
    assert [found[i].phrase_starts for i in range(6)] == [[3], [1, 3], [], [], [], []]
    assert [{n.label for n in found[i].notices} for i in range(6)] == [{"mit"}, set(), {"cc-by-nc"}, set(), set(), {"bsd"}]
    assert licenses.license_notices(nothing).count() == 0


def test_every_notice_is_found_after_any_text(spark):
    draw, rows = random.Random(12), []
    pieces = [text.split() for _, text in licenses.NOTICES]
    for number, (label, text) in enumerate(licenses.NOTICES):
        own = draw.choice(pieces)
        at = draw.randrange(len(own))
        rows.append((number, " ".join([*own[at : at + 6], "x", text, "y", *own[:5]]), label))
    # Wording of another licence that shares a sentence with known notices.
    rows.append((900, """subject to the terms of the Example Licence (the "License"). You may not use this file except in compliance with
        the License. You may obtain a copy of the License at example.org""", None))
    found = by_id(licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string, label string")))
    assert all(label in {n.label for n in found[i].notices if n.covered == 1} for i, _, label in rows[:-1])
    assert not found[900].notices


def test_suffix_automaton_gives_longest_matches(monkeypatch):
    monkeypatch.setattr(licenses, "MIN_MATCH", 2)
    draw = random.Random(2)
    for _ in range(60):
        notices = ["".join(draw.choices("abc", k=12)) for _ in range(3)]
        text = "".join(draw.choices("abcd", k=40))
        longest = [max((k for k in range(end + 1) if any(text[end - k : end] in n for n in notices)), default=0) for end in range(len(text) + 1)]
        ends = {(end - longest[end], longest[end]) for end in range(1, 41) if longest[end] > 1 and (end == 40 or longest[end + 1] <= longest[end])}
        found = list(licenses.SuffixAutomaton(notices).matches(text))
        assert {(m.start, m.size) for m in found} == ends
        assert all(notices[m.notice][m.end_there - m.size : m.end_there] == text[m.start : m.start + m.size] for m in found)


def test_shards_are_even_and_keep_equal_texts_together(docs, texts, nothing):
    rows = sharding.assign_shards(docs, shards=4).collect()
    assert len(rows) == len(texts)
    text_of = {i * 3: text or "" for i, text in enumerate(texts)}
    place: dict = {}
    for row in rows:
        assert place.setdefault(text_of[row.doc_id], row.shard) == row.shard
        assert row.size == len(text_of[row.doc_id].encode()) + 16
    for shard in range(4):
        own = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in own) == list(range(len(own)))
    assert sharding.assign_shards(nothing).count() == 0


def test_best_fit_takes_the_tightest_bin():
    draw = random.Random(3)
    sizes = sorted((draw.randrange(1, 60) for _ in range(200)), reverse=True)
    rooms: list[int] = []
    for size, number in zip(sizes, sharding.best_fit_decreasing(sizes, 100), strict=True):
        fits = [room for room in rooms if room >= size]
        if number == len(rooms):
            assert not fits
            rooms.append(100)
        else:
            assert rooms[number] == min(fits)
        rooms[number] -= size


def test_mix_meets_its_targets(docs, texts, nothing):
    found = by_id(mixing.mix_sources(docs))
    sources: dict = {}
    for i, text in enumerate(texts):
        row = found[i * 3]
        assert row["size"] == len(words(text)) and 0 <= row.copies <= 3
        own = sources.setdefault(None if i % 5 == 0 else f"s{i % 4}", [row.source_size, row.target, 0, 0])
        own[2] += row["size"]
        own[3] += row["size"] * row.copies
    ordered = sorted(s for s in sources if s is not None) + [None]
    total, level = sum(s[2] for s in sources.values()), 0.0
    weights = dict(zip(ordered, (5, 2, 1, 5, 2), strict=True))
    low, high = 0.0, 10.0 * total
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(3 * sources[s][2], weights[s] * level) for s in ordered) < total else (low, level)
    for name in ordered:
        size, target, real, taken = sources[name]
        assert size == real and target == pytest.approx(min(3 * real, weights[name] * level))
        assert abs(taken - target) < max(len(words(text)) for text in texts)
    assert mixing.mix_sources(nothing).count() == 0


def test_similar_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((40, 16))
    vectors = np.concatenate([centres + draw.standard_normal((40, 16)) * s for s in (0.0, 0.1, 0.3, 0.4)] + [centres[:2]])
    rows = [(i, v.tolist(), 7) for i, v in enumerate(vectors)] + [(900, None, 7), (901, [0.0] * 16, 7), (902, [float("nan")] * 16, 7), (903, [None] * 16, 7), (904, [], 7)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = np.arange(len(vectors))
    for _ in vectors:
        group = np.array([group[own].min() for own in linked])
    schema = "vec_id long, embedding array<double>, links int"
    found = by_id(embeddings.similar_vectors(spark.createDataFrame(rows, schema)), "vec_id")
    assert [found[i].n_links for i in range(len(vectors))] == (linked.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(vectors))] == group.tolist()
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(900, 905))
    assert embeddings.similar_vectors(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("block", [30, 4096])
def test_close_vectors_are_found_among_many(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", block)
    monkeypatch.setattr(embeddings, "BUCKET_ROWS", 64)
    draw = np.random.default_rng(8)
    first = draw.standard_normal((1500, 32))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    side = draw.standard_normal((1500, 32))
    side -= (side * first).sum(axis=1, keepdims=True) * first
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    cosine = draw.uniform(0.88, 0.93, (1500, 1))
    second = cosine * first + np.sqrt(1 - cosine**2) * side
    rows = [(i, v.tolist()) for i, v in enumerate(first)] + [(2000 + i, v.tolist()) for i, v in enumerate(second)]
    found = by_id(embeddings.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")), "vec_id")
    linked = cosine[:, 0] >= 0.9
    right = sum(found[2000 + i].component_id == i for i in np.flatnonzero(linked))
    assert right >= 0.998 * linked.sum()
    assert all(found[2000 + i].n_links == 0 for i in np.flatnonzero(~linked))


def test_pages_follow_text_then_other_evidence(spark):
    draw = random.Random(6)
    letters = {"en": "abcdefgh", "de": "rstuvwxyz"}

    def prose(lang, n=60):
        return " ".join("".join(draw.choices(letters[lang], k=5)) for _ in range(n))

    docs = spark.createDataFrame([(prose(lang), lang) for lang in letters for _ in range(20)] + [(None, "en"), ("x", None)], "text string, lang string")
    pages = [(i, f"https://a.example.{lang}/", f'<html lang="{lang}"><script>{prose("en")}</script><p>{prose(lang)}') for i, lang in enumerate(["en", "de"] * 15)]
    pages += [(100, "https://a.example.de/x", ""), (101, None, None), (102, "https://b.example.de/", f'<html lang="en"><p>{prose("de")}</p>')]
    found = by_id(language.page_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), *language.fit_letters(docs)), "page_id")
    assert [found[i].lang for i in range(30)] == ["en", "de"] * 15
    assert found[100].lang == "de" and found[102].lang == "de" and 0 < found[101].probability <= 1


def test_languages_are_learned_from_long_texts_only(spark):
    draw = random.Random(6)
    docs = [(" ".join("".join(draw.choices(letters, k=5)) for _ in range(6000)), lang) for lang, letters in (("en", "abcdefgh"), ("de", "rstuvwxyz"))]
    langs, letters = language.fit_letters(spark.createDataFrame(docs, "text string, lang string"))
    pages = spark.createDataFrame([(1, None, "<p>rstuv wxyzr"), (2, None, "<p>abcde fghab")], "page_id long, url string, html string")
    assert langs == ["de", "en"]
    assert [row.lang for row in language.page_languages(pages, langs, letters).orderBy("page_id").collect()] == ["de", "en"]
    untold = language.page_languages(pages, *language.fit_letters(spark.createDataFrame([], "text string, lang string"))).collect()
    assert [(row.lang, row.probability) for row in untold] == [(None, 0.0)] * 2


def test_long_foreign_page_on_a_large_host_keeps_its_language(spark):
    draw = random.Random(7)
    en, de = (" ".join("".join(draw.choices(letters, k=5)) for _ in range(60)) for letters in ("abcdefgh", "rstuvwxyz"))
    model = language.fit_letters(spark.createDataFrame([(en, "en"), (de, "de")], "text string, lang string"))
    pages = spark.range(20_000).selectExpr("id AS page_id", "'https://large.example.com/' AS url", f"'<html lang=\"en\"><p>{en}' AS html")
    foreign = [(30_000, "https://large.example.com/", f'<html lang="en"><p>{de}')] + [(40_000 + i, "https://b.example.de/", f'<html lang="de"><p>{de}') for i in range(200)]
    found = language.page_languages(pages.union(spark.createDataFrame(foreign, pages.schema)), *model)
    assert {(row.lang, row["count"]) for row in found.groupBy("lang").count().collect()} == {("en", 20_000), ("de", 201)}


def test_toxicity_is_learned_and_gradients_are_exact(spark, nothing):
    network, draw = toxicity.Network(), np.random.default_rng(0)
    network.weights = {name: value.astype(np.float64) for name, value in network.weights.items()}
    x, there, label = draw.standard_normal((5, toxicity.INPUTS, 4)), np.ones((5, 4), bool), np.array([0, 1, 1, 0.0])
    there[3:, 1] = False
    for name, grad in network.gradients(x, there, label).items():
        weight, losses = network.weights[name].reshape(-1), []
        for step in (0.01, -0.02):
            weight[0] += step
            losses.append(np.logaddexp(0, -(2 * label - 1) * network.run(x, there)).mean())
        assert grad.reshape(-1)[0] == pytest.approx((losses[0] - losses[1]) / 0.02, abs=2e-4)
        weight[0] += 0.01
    # Insults are made up for the test.
    draw, rows = random.Random(8), []
    for i in range(600):
        own = [f"w{draw.randrange(3000)}" for _ in range(draw.randrange(5, 300))]
        if i % 4 == 0:
            for _ in range(1 + len(own) // 60):
                own.insert(draw.randrange(len(own)), draw.choice(["grobnix", "fuldrak", "grobnixer"]))
        rows.append((i, " ".join(own), int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (1000, None, 0), (1001, "", 0)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    found = toxicity.toxicity_scores(docs, model).withColumn("held_out", toxicity.held_out("doc_id")).collect()
    held = [row for row in found if row.held_out and row.doc_id < 1000]
    right = sum((row.score >= 0.5) == (row.doc_id % 4 == 0) for row in held)
    assert len(held) > 80 and right / len(held) > 0.97
    assert all(row.score < 0.5 for row in found if row.doc_id >= 1000)
    assert toxicity.train_toxicity(docs, labels.where("toxic = 0")) is None
    repeated = docs.withColumn("text", F.expr("repeat(concat(text, ' '), 25000 div greatest(length(text), 1) + 1)"))
    assert toxicity.train_toxicity(repeated, labels) is not None
    assert toxicity.toxicity_scores(nothing, model).count() == 0


def test_long_text_gets_the_score_of_its_worst_window():
    starts = toxicity.window_starts(1000)
    assert {w for s in starts for w in range(s, s + toxicity.WINDOW_WORDS)} == set(range(1000))
    rows = pa.array(["a b", None, "c"])
    assert [len(first) - 1 for first, *_ in toxicity._features(rows)] == [3]


def test_stages_judge_rows_without_an_id_and_with_a_repeated_one(spark, tmp_path, monkeypatch):
    # Texts and the insult are made up for the test.
    def prose(c, n=60):
        return " ".join(f"{c}{i}" for i in range(n))

    class Insults:
        def scores(self, texts):
            return np.array([float("grobnix" in (text.as_py() or "")) for text in texts])

    def ids_and_starts(frame):
        return Counter((row.doc_id, (row.text or "").split(" ")[0]) for row in frame.collect())

    spark.createDataFrame([(1, prose("q", 12))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(toxicity, "train_toxicity", lambda docs, labels: Insults())
    rows = [(None, "grobnix " + prose("t")), (None, prose("q")), (5, prose("a")), (5, prose("a")), (5, prose("a")), (5, prose("b")), (None, prose("b") + " end"), (None, prose("c")), (None, prose("c") + " end"), (5, "grobnix")]
    docs = spark.createDataFrame([(i, text, "web", 7) for i, text in rows], "doc_id long, text string, source string, copy int")
    docs = stages.drop_toxic(spark, docs, str(tmp_path))
    assert ids_and_starts(docs) == {(None, "q0"): 1, (5, "a0"): 3, (5, "b0"): 1, (None, "b0"): 1, (None, "c0"): 2}
    clean = stages.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert ids_and_starts(clean) == {(5, "a0"): 3, (5, "b0"): 1, (None, "b0"): 1, (None, "c0"): 2}
    mixed = stages.take_mix(spark, clean, str(tmp_path))
    assert mixed.schema.names == docs.schema.names and ids_and_starts(mixed) == ids_and_starts(clean)
    kept = stages.drop_near_duplicates(spark, clean, str(tmp_path))
    assert ids_and_starts(kept) == {(5, "a0"): 1, (5, "b0"): 1, (None, "c0"): 1}


def test_toxicity_features_come_in_small_pieces_that_change_nothing(monkeypatch):
    # Made up for the test: rows that begin or end with separators, or have no words.
    texts = pa.array(["some words here", "  ,, and more", None, "...", "last one!", "end"] * 50)
    whole = next(toxicity._features(texts))
    monkeypatch.setattr(toxicity, "_PIECE_BYTES", 100)
    pieces = list(toxicity._features(texts))
    assert len(pieces) > 10
    assert np.concatenate([code for _, code, _, _ in pieces]).tolist() == whole[1].tolist()
    widths = [np.diff(start, append=len(groups)) for _, _, groups, start in (whole, *pieces) if len(start)]
    assert np.concatenate(widths[1:]).tolist() == widths[0].tolist()
