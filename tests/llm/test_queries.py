"""The corpus queries on the table with odd rows, column by column, against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import sentencepiece

import corpus_pipeline
from tarmac.llm import decontamination, embeddings, jaccard, lattice, licenses, mixing, repeats, sharding, tokens, toxicity
from tests.conftest import tables_dir

FOLDER = "odd"


def table(name):
    return pq.read_table(os.path.join(tables_dir(FOLDER), f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def docs():
    return {row["doc_id"]: row for row in table("documents")}


@pytest.fixture(scope="module")
def run(spark):
    def rows(query):
        found = [row.asDict() for row in query(spark, tables_dir(FOLDER)).collect()]
        assert len({row["doc_id"] for row in found}) == len(found)
        return {row["doc_id"]: row for row in found}

    return rows


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


def alphanumeric(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def remainder(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


def test_document_shards(run, docs):
    found, shards, same = run(sharding.document_shards), defaultdict(list), {}
    assert found.keys() == docs.keys()
    for doc_id, row in found.items():
        data = (docs[doc_id]["text"] or "").encode()
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(data) + 16, zlib.crc32(data), "bytes", None)
        assert same.setdefault(data, row["shard"]) == row["shard"]
        shards[row["shard"]].append(row)
    assert set(shards) == set(range(40))
    assert all(sorted(row["slot"] for row in own) == list(range(len(own))) for own in shards.values())
    sizes = [sum(row["size"] for row in own) for own in shards.values()]
    assert max(sizes) < 1.05 * min(sizes)


def test_documents_without_repeats(run, docs):
    found, count = run(repeats.documents_without_repeats), Counter()
    texts = {doc_id: words(row["text"]) for doc_id, row in docs.items()}
    for own in texts.values():
        count.update(tuple(own[i : i + 35]) for i in range(len(own) - 34))
    for doc_id, own in texts.items():
        gone = {j for i in range(len(own) - 34) if count[tuple(own[i : i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(word for i, word in enumerate(own) if i not in gone)
        assert found[doc_id] == {"doc_id": doc_id, "n_words": len(own), "n_removed": len(gone), "kept_sha256": digest(kept)}


def test_document_toxicity(run, docs):
    found, toxic = run(toxicity.document_toxicity), {row["doc_id"]: row["toxic"] for row in table("labels")}
    assert found.keys() == docs.keys()
    for doc_id, row in found.items():
        assert row["held_out"] == (remainder(doc_id, 5) == 0) and 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    held = [(row["predicted"], toxic[doc_id]) for doc_id, row in found.items() if row["held_out"] and toxic.get(doc_id) is not None]
    assert sum(a == b for a, b in held) >= 0.95 * len(held) > 30


def test_document_leaks(run, docs):
    found, windows = run(decontamination.document_leaks), defaultdict(set)
    for item in table("benchmark"):
        own = alphanumeric(item["text"])
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i : i + 10])].add(str(item["item_id"]))
    sizes = sorted({len(window) for window in windows})
    for doc_id, doc in docs.items():
        own, hit, items = alphanumeric(doc["text"]), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if (names := windows.get(tuple(own[i : i + size]))) is not None:
                    hit |= set(range(i, i + size))
                    items |= names
        items -= {"None"}
        assert tuple(found[doc_id].values()) == (doc_id, len(own), len(hit), len(items), digest(",".join(sorted(items))), bool(hit))


def test_mixed_documents(run, docs):
    found, sizes, taken = run(mixing.mixed_documents), Counter(), Counter()
    for doc_id, doc in docs.items():
        row = found[doc_id]
        assert row["size"] == len(words(doc["text"])) and 0 <= row["taken"] <= 3 * row["size"]
        sizes[doc["source"]] += row["size"]
        taken[doc["source"]] += row["taken"]
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    full, targets = set(), {}
    while True:
        room = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        share = sum(weights[s] for s in sizes if s not in full)
        targets = {s: 3 * sizes[s] if s in full else room * weights[s] / share for s in sizes}
        over = {s for s in sizes if targets[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    for doc_id, doc in docs.items():
        assert found[doc_id]["source_size"] == sizes[doc["source"]] and found[doc_id]["target"] == pytest.approx(targets[doc["source"]])
    assert all(abs(taken[s] - targets[s]) <= 0.1 * targets[s] for s in sizes)


def test_near_duplicate_documents(run, docs):
    found, holders = run(jaccard.near_duplicate_documents), defaultdict(list)
    sets = {}
    for doc_id, doc in docs.items():
        own = words(lower(doc["text"]))
        sets[doc_id] = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
        for shingle in sets[doc_id]:
            holders[shingle].append(doc_id)
    group = {doc_id: doc_id for doc_id in docs}

    def root(doc_id):
        while group[doc_id] != doc_id:
            doc_id = group[doc_id]
        return doc_id

    for a, own in sets.items():
        shared = Counter(b for shingle in own for b in holders[shingle] if b < a)
        for b, n in shared.items():
            if 100 * n >= 75 * (len(own) + len(sets[b]) - n):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    assert all((found[i]["n_shingles"], found[i]["component_id"]) == (len(sets[i]), root(i)) for i in docs)


def test_document_tokens(run, docs):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = run(tokens.document_tokens)
    for doc_id, doc in docs.items():
        n = len(model.encode(doc["text"] or ""))
        assert tuple(found[doc_id].values()) == (doc_id, len((doc["text"] or "").encode()), n, n > 4096)


def test_document_licenses(run, docs):
    found = run(licenses.document_licenses)
    for doc_id, doc in docs.items():
        own, row = alphanumeric(doc["text"]), found[doc_id]
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()]
        starts, base = [i for i, _ in places], {label for _, label in places}
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (len(own), len(places), min(starts, default=None), max(starts, default=None))
        labels = row["labels"].split(",") if row["labels"] else []
        assert row["base_labels"] == ",".join(sorted(base)) and base <= set(labels) and labels == sorted(set(labels))
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(labels)


def test_document_likelihoods(run, docs):
    found = run(lattice.document_likelihoods)
    texts = {doc_id: [*words(lower(doc["text"])), None] for doc_id, doc in docs.items()}
    count = Counter(token for doc_id, own in texts.items() if remainder(doc_id, 7) != 2 for token in own)
    total = sum(count.values())
    for doc_id, own in texts.items():
        row = found[doc_id]
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (remainder(doc_id, 7) == 2, len(own), sum(count[t] > 0 for t in own), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((count[t] + 1) / (total + len(count) + 1)) for t in own)) and row["score"] < 0


def test_near_duplicate_vectors(spark):
    for row in embeddings.near_duplicate_vectors(spark, tables_dir(FOLDER)).collect():
        assert row.kept == (row.vec_id == row.component_id) and row.n_links >= 0


def test_pipeline_runs_on_whole_and_on_empty_tables(spark, docs, tmp_path):
    shards = corpus_pipeline.run(spark, tables_dir(FOLDER)).collect()
    assert {row.doc_id for row in shards} <= docs.keys() and len({row.shard for row in shards}) == 40
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables_dir(FOLDER)}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
