"""Periodic runs against comparing every text with itself at all distances."""

from __future__ import annotations

import random

import pytest

from tarmac.llm import runs


def plain_runs(words, least):
    found = {}
    for p in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - p + 1):
            same = i + p < len(words) and words[i] == words[i + p]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i - start + p >= max(least, 2 * p):
                    found.setdefault((start, i - start + p), p)
                start = None
    return sorted((start, p, size) for (start, size), p in found.items())


@pytest.mark.parametrize("least", [2, 12])
def test_runs_match_plain_comparison(spark, monkeypatch, least):
    # Small tiles, so that runs reach across many of them.
    monkeypatch.setattr(runs, "TILE_WORDS", 16)
    monkeypatch.setattr(runs, "TILE_STEPS", 2)
    draw, texts = random.Random(5), [None, "", " \n", "a", "a a", "a " * 900, "ab " * 12, "a b " * 6 + "a", "é x\ty É " * 9]
    for _ in range(120):
        block = [draw.choice("abc") for _ in range(draw.randrange(1, 90))]
        text = [draw.choice("abcd") for _ in range(draw.randrange(60))] + block * draw.randrange(1, 7) + block[: draw.randrange(9)]
        texts.append(" ".join(text + [draw.choice("ab") for _ in range(draw.randrange(60))]))
    rows = [(i, text, 7, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, period int, runs string").repartition(3)
    found = {row.doc_id: row for row in runs.collapse_runs(docs, least).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        expected = plain_runs(words, least)
        gone = {at for start, p, size in expected for at in range(start + p, start + size)}
        assert [(r.start, r.period, r.length) for r in found[i].runs or []] == expected
        assert (found[i].n_words, found[i].kept_text) == (len(words), " ".join(w for at, w in enumerate(words) if at not in gone))


def test_rows_without_an_id_and_repeated_rows_keep_their_own_runs(spark):
    rows = [(None, "a " * 20), (None, "b c " * 10), (None, "x"), (1, "a " * 20), (1, "a " * 20), (1, "b c " * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((row.doc_id or 0, row.kept_text, row.n_words) for row in runs.collapse_runs(docs).collect())
    assert found == [(0, "a", 20), (0, "b c", 20), (0, "x", 1), (1, "a", 20), (1, "a", 20), (1, "b c", 20)]


def test_report_of_an_empty_table_and_of_ties(spark):
    docs = spark.createDataFrame([(1, "a " * 12 + "x " + "b " * 12), (2, None)], "doc_id long, text string")
    assert runs.run_report(docs.limit(0)).count() == 0
    tie, none = sorted(runs.run_report(docs).collect())
    assert tuple(tie)[1:6] == (2, 0, 12, 1, 12_000)
    assert tuple(none)[1:6] == (0, None, None, None, None) and none.runs_sha256 == none.collapsed_sha256
