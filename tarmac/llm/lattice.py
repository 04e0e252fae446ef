"""Score texts with a language model over words and subwords.

Words that were seen before are drawn whole.  Others are put together from
the subwords of a fixed vocabulary; that can be done in many ways, and a
word's probability is the sum over all of them.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.words import LOWER_BYTES, WHITE_SPACE, chunks, find_words

SPACE = "▁"  # begins a word inside the vocabulary
# What every subword is counted beyond its real number.
PRIOR_COUNT = 0.1
# Text that one task looks words up for at a time, on average.
SHARD_BYTES = 8 << 20
# Words up to so many bytes are scored side by side, longer ones singly.
SHORT_BYTES = 64
BLOCK_WORDS = 1 << 14
COUNTED_WORDS = 1_000_000

_SLOT_BITS = 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

WORDS_SCHEMA = "shard long, word long, n long"
SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, base double, found double"


def _subwords(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each entry of the vocabulary stands for, a space beginning
    a word.  Entries that no word can hold are empty."""
    found = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            found.append(bytes([int(piece[1:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or SPACE in piece[1:]:
            found.append(b"")
        else:
            found.append(piece.replace(SPACE, " ").encode())
    return found


def subword_counts(texts: DataFrame, model_data: bytes) -> tuple[int, np.ndarray]:
    """The number of words in the texts, and how often these, cut up by the
    vocabulary itself, use each entry.

    ``texts`` has one text column.  Each task cuts up a distinct word once,
    and only one number per entry leaves it.
    """

    def count(batches):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_data)
        total, words = np.zeros(model.get_piece_size() + 1), Counter()

        def add():
            pieces = model.encode([word.decode() for word in words], num_threads=1)
            each = np.fromiter(map(len, pieces), np.int64, len(pieces))
            ids = np.fromiter((i for own in pieces for i in own), np.int64, int(each.sum()))
            total[:] += np.bincount(ids, np.repeat(np.fromiter(words.values(), np.float64, len(words)), each), len(total))
            total[-1] += words.total()
            words.clear()

        for batch in batches:
            for text in batch.column(0):
                words.update((text.as_py() or "").encode().translate(LOWER_BYTES).split())
                if len(words) > COUNTED_WORDS:
                    add()
        add()
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["entry", "n"])

    counts = texts.mapInArrow(count, "entry long, n double").groupBy("entry").agg(F.sum("n")).collect()
    out = np.zeros(sentencepiece.SentencePieceProcessor(model_proto=model_data).get_piece_size() + 1)
    for entry, n in counts:
        out[entry] = n
    return int(out[-1]), out[:-1]


class SubwordModel:
    """Log probabilities (natural) of subwords and of a text's end."""

    def __init__(self, subwords: list[bytes], counts: np.ndarray, texts: int):
        """``counts`` says how often each subword occurs, ``texts`` how often an end."""
        total = counts.sum() + texts + PRIOR_COUNT * (len(subwords) + 1)
        end = (texts + PRIOR_COUNT) / total
        shares: dict[bytes, float] = {}
        for subword, n in zip(subwords, counts.tolist(), strict=True):
            if subword:
                shares[subword] = shares.get(subword, 0.0) + (n + PRIOR_COUNT) / total
        begin = sum(share for subword, share in shares.items() if subword[:1] == b" ")
        self.end = math.log(end / (begin + end))  # only a new word could come instead
        self.weights = {subword: math.log(share) for subword, share in shares.items()}
        self.longest = max(map(len, self.weights))
        data = np.frombuffer(b"".join(self.weights), np.uint8)
        end = np.cumsum([len(subword) for subword in self.weights])
        start = end - [len(subword) for subword in self.weights]
        sums, inverse = self._sums(data)
        code = (sums[end] - sums[start]) * inverse[start]
        # Entries are found by their code's first bits; those that share a slot are chained.
        self.slots = []
        left = np.arange(len(code))
        values = np.fromiter(self.weights.values(), np.float64, len(code))
        while len(left):
            slot, chosen = np.unique(code[left] >> np.uint64(64 - _SLOT_BITS), return_index=True)
            check, value = np.zeros(1 << _SLOT_BITS, np.uint64), np.full(1 << _SLOT_BITS, -np.inf)
            check[slot], value[slot] = code[left[chosen]], values[left[chosen]]
            self.slots.append((check, value))
            left = np.delete(left, chosen)

    @staticmethod
    def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Running sums that give the code of any stretch of bytes, and its factor."""
        powers, inverse = np.full(len(data), _BASE, np.uint64), np.full(len(data) + 1, _INVERSE, np.uint64)
        powers[:1] = inverse[:1] = 1
        sums = np.zeros(len(data) + 1, np.uint64)
        spread = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        spread ^= spread >> np.uint64(31)
        np.cumsum(spread * np.multiply.accumulate(powers), out=sums[1:])
        return sums, np.multiply.accumulate(inverse)

    def _weight(self, code: np.ndarray) -> np.ndarray:
        slot = code >> np.uint64(64 - _SLOT_BITS)
        found = np.full(len(code), -np.inf)
        for check, value in self.slots:
            np.copyto(found, value[slot], where=check[slot] == code)
        return found

    def word(self, word: bytes) -> float:
        """Log probability of one word, begun by a space, over all its segmentations."""
        forward = [0.0]
        for end in range(1, len(word) + 1):
            ways = [forward[start] + self.weights[word[start:end]] for start in range(max(0, end - self.longest), end) if word[start:end] in self.weights]
            most = max(ways)
            forward.append(most + math.log(sum(math.exp(way - most) for way in ways)))
        return forward[-1]

    def words(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The same for many words at once, given as stretches of ``data``.

        The recursion runs over the places within words, for all words side by
        side, the longest first.
        """
        out, sizes = np.zeros(len(start)), end - start
        for i in np.flatnonzero(sizes > SHORT_BYTES):
            out[i] = self.word(data[start[i] : end[i]].tobytes())
        short = np.flatnonzero(sizes <= SHORT_BYTES)
        short = short[np.argsort(-sizes[short], kind="stable")]
        sums, inverse = self._sums(data)
        for at in range(0, len(short), BLOCK_WORDS):
            own = short[at : at + BLOCK_WORDS]
            first, size = start[own], sizes[own]
            reach = len(own) - np.searchsorted(size[::-1], np.arange(size[0] + 1))  # words of at least so many bytes
            forward = np.full((size[0] + 1, len(own)), -np.inf)
            forward[0] = 0
            for t in range(size[0]):
                for to in range(t + 1, min(t + self.longest, size[0]) + 1):
                    n = reach[to]
                    here = first[:n] + t
                    weight = self._weight((sums[here + (to - t)] - sums[here]) * inverse[here])
                    some = np.flatnonzero(weight > -np.inf)
                    forward[to, some] = np.logaddexp(forward[to, some], forward[t, some] + weight[some])
            out[own] = forward[size, np.arange(len(own))]
        return out


class _Shard(NamedTuple):
    """The distinct words of some texts: their codes, and bytes begun by a space."""

    code: np.ndarray
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _read(texts: pa.Array):
    """Per run of rows: its first row, the first word of each row, the distinct
    words, and which of them each word is."""
    for row, data, offsets in chunks(texts, SHARD_BYTES):
        data = np.frombuffer(data.tobytes().translate(LOWER_BYTES), np.uint8)
        words = find_words(data, offsets, WHITE_SPACE, lower=False)
        code, chosen, which = np.unique(words.code, return_index=True, return_inverse=True)
        size = words.end[chosen] - words.start[chosen] + 1
        end = np.cumsum(size)
        start = end - size
        spelled = data[np.repeat(words.start[chosen] - 1 - start, size) + np.arange(size.sum())] if len(size) else data[:0]
        spelled = spelled.copy()
        spelled[start] = 0x20
        yield row, words.first, _Shard(code, spelled, start, end), which


def _per_row(first: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of the words' values for each row."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]


def text_likelihoods(docs: DataFrame, learn: Column, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text under two language models.

    Tokens are a text's words (runs of other characters than ASCII white
    space, A-Z in lower case) and one end.  Both models learn from the rows for
    which ``learn`` holds, which must not be null:

    * ``base_score``: each token counts as often as it was seen, plus one;
    * ``score``: instead of that one, a token gets a share of as many counts as
      there are distinct tokens, by its spelling.  This is the sum over all ways
      to put it together from the vocabulary of ``model_file``, whose entries
      weigh what they are used for in the texts learned from.

    Word counts meet their texts in shards of about ``SHARD_BYTES``: a shard
    sends each of its words once, and gets its total back.

    Returns, per input row, ``doc_id``, ``n_tokens``, ``n_known`` (tokens
    learned), ``train_tokens``, ``base_score`` and ``score``.  Null and empty
    texts are just an end.  Repeated rows are each scored; other columns are
    ignored; an empty table gives no rows.
    """
    with open(model_file, "rb") as file:
        model_data = file.read()
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), learn.alias("learn"))
    size, texts = docs.agg(F.sum(F.octet_length("text")), F.count_if("learn")).first()
    shard = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + (size or 0) // SHARD_BYTES))
    tokens, counts = subword_counts(docs.where("learn").select("text"), model_data)
    tokens += texts
    model = SubwordModel(_subwords(sentencepiece.SentencePieceProcessor(model_proto=model_data)), counts, texts)
    parts = docs.withColumn("shard", shard).groupBy("shard")

    def count(table: pa.Table) -> pa.Table:
        found: list[np.ndarray] = [np.empty((0, 2), np.int64)]
        learned = table["learn"].to_numpy()
        for row, first, words, which in _read(table["text"]):
            used = np.repeat(learned[row : row + len(first) - 1], np.diff(first))
            found.append(np.stack([words.code.view(np.int64), np.bincount(which[used], minlength=len(words.code))], axis=1))
        code, n = np.concatenate(found).T
        code, which = np.unique(code, return_inverse=True)
        return pa.table({"shard": np.full(len(code), table["shard"][0].as_py()), "word": code, "n": np.bincount(which, n, len(code)).astype(np.int64)})

    def score(table: pa.Table, known: pa.Table) -> pa.Table:
        code, n = known["word"].to_numpy().view(np.uint64), known["n"].to_numpy()
        more = math.log(known["distinct"][0].as_py() + 1) if len(known) else 0.0
        order = np.argsort(code)
        code, n, columns = code[order], n[order], [[np.empty(0)] * 4]
        for _, first, words, which in _read(table["text"]):
            seen = n[np.searchsorted(code, words.code)] if len(words.code) else n[:0]
            spelling = model.words(words.data, words.start, words.end) + more
            with np.errstate(divide="ignore"):
                values = seen > 0, np.log10(seen + 1), np.logaddexp(np.log(seen), spelling) / math.log(10)
            columns.append([np.diff(first), *(_per_row(first, value[which]) for value in values)])
        n_words, n_known, base, found = (np.concatenate(column) for column in zip(*columns, strict=True))
        return pa.table({"doc_id": table["doc_id"], "n_tokens": n_words.astype(np.int64) + 1, "n_known": n_known.astype(np.int64) + int(texts > 0), "base": base, "found": found})

    by_word = Window.partitionBy("word")
    words = parts.applyInArrow(count, WORDS_SCHEMA).select("shard", "word", F.sum("n").over(by_word).alias("n"), F.row_number().over(by_word.orderBy("shard")).alias("place"))
    distinct = words.agg(F.count_if((F.col("place") == 1) & (F.col("n") > 0)) + int(texts > 0)).scalar()
    known = words.select("shard", "word", "n", distinct.alias("distinct"))
    found = parts.cogroup(known.groupBy("shard")).applyInArrow(score, SCORES_SCHEMA).withColumn("distinct", distinct)
    every = F.col("n_tokens") * F.log10(F.lit(tokens) + F.col("distinct") + 1)
    end = F.log10(F.lit(texts) + (F.col("distinct") + 1) * math.exp(model.end))
    return found.select(
        "doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + math.log10(texts + 1) - every).alias("base_score"), (F.col("found") + end - every).alias("score"),
    )


def held_out(id_column: str) -> Column:
    """The seventh of the rows, by their id, that no model may learn from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_likelihoods(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Probability of every document under models that know the others."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = text_likelihoods(spark.read.parquet(f"{tables_dir}/documents.parquet"), ~held_out("doc_id"), model_file)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
