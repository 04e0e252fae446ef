"""The subword model against spelling out all segmentations."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import lattice

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def ways(word, weights):
    """Probability of ``word``, by trying every first subword."""
    return 1.0 if not word else sum(math.exp(w) * ways(word[len(s) :], weights) for s, w in weights.items() if word.startswith(s))


def test_word_probability_sums_over_all_segmentations():
    subwords = [b" ", b" a", b" ab", b"a", b"b", b"ab", b"ba", b"bab", b"", b"a", b"c"]
    model = lattice.SubwordModel(subwords, np.arange(11.0), 3)
    assert sum(map(math.exp, model.weights.values())) < 1
    draw = random.Random(1)
    words = [b" " + bytes(draw.choices(b"abc", k=draw.randrange(1, 12))) for _ in range(200)] + [b" " + b"ab" * 50]
    end = np.cumsum(list(map(len, words)))
    found = model.words(np.frombuffer(b"".join(words), np.uint8), end - list(map(len, words)), end)
    assert [math.exp(f) for f in found[:-1]] == pytest.approx([ways(word, model.weights) for word in words[:-1]])
    assert found[-1] == pytest.approx(model.word(words[-1])) and found.tolist() == pytest.approx(list(map(model.word, words)))


def test_new_tokens_share_what_is_left():
    """All words of up to four letters, and the end, add up to almost 1."""
    model = lattice.SubwordModel([b" ", b" a", b"a", b"b"], np.array([50.0, 50, 1, 1]), 40)
    words = [b" " + bytes(letters) for n in range(5) for letters in np.ndindex(*[2] * n)]
    words = [word.translate(bytes.maketrans(b"\0\1", b"ab")) for word in words]
    assert sum(math.exp(model.word(word)) for word in words) + math.exp(model.end) == pytest.approx(1, abs=0.01)


def test_texts_are_scored_by_what_others_taught(spark, monkeypatch):
    monkeypatch.setattr(lattice, "SHARD_BYTES", 500)
    draw = random.Random(2)
    texts = [None, "", " \t", "The the THE", "É é ▁ x", "q" * 300, *(" ".join(draw.choices(["the", "of", "And", "unseen", "größe", "中文"], k=draw.randrange(1, 60))) for _ in range(80))]
    rows = [(i, text, i % 3 > 0, 1.5) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score boolean, n double").repartition(3)
    found = {row.doc_id: row for row in lattice.text_likelihoods(docs, F.col("score"), VOCABULARY).collect()}
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or "")) + [None] for text in texts]
    count = Counter(token for i, own in enumerate(tokens) if i % 3 for token in own)
    total = sum(count.values())
    for i, own in enumerate(tokens):
        base = sum(math.log10((count[token] + 1) / (total + len(count) + 1)) for token in own)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(count[token] > 0 for token in own), total)
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0
    assert lattice.text_likelihoods(docs.limit(0), F.col("score"), VOCABULARY).count() == 0
    untaught = lattice.text_likelihoods(docs, F.lit(False), VOCABULARY).collect()
    assert all(row.n_known == 0 and math.isfinite(row.score) for row in untaught)
