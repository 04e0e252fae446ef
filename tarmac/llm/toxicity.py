"""Score texts for toxicity with a small bidirectional recurrent network.

The network reads windows of words.  What it sees of a word is how strongly
the word itself, and its groups of four letters, go with the label in the
training texts; gated recurrent units read these in both directions, and
attention pools their states into one score.  It is trained here, in numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.words import LOWER, NOT_ALPHANUMERIC, chunks, find_words, mix, stretch

# Labelled texts used for training, per label, and the characters that each may
# add: the driver learns from these, whatever the size of the corpus.
SAMPLE_TEXTS = 2500
SAMPLE_CHARS = 20_000
WINDOW_WORDS = 64
STEP_WORDS = 48
UNITS = 8
INPUTS = 3
STEPS = 500
BATCH = 64
SEED = 3

_SLOT_BITS = 20
# Bytes of text whose features are held at once; each takes about sixty.
_PIECE_BYTES = 1 << 18


class Evidence:
    """Log odds of features, looked up by 64-bit code."""

    def __init__(self, documents: list[np.ndarray], toxic: np.ndarray):
        """``documents`` has the distinct codes of each training text."""
        # One label at a time, which takes less memory than all texts together.
        counts = [np.unique(np.concatenate([np.empty(0, np.uint64), *(documents[i] for i in np.flatnonzero(own))]), return_counts=True) for own in (toxic, ~toxic)]
        codes = np.union1d(counts[0][0], counts[1][0])
        with_label, without = (np.zeros(len(codes), np.int64) for _ in counts)
        for total, (seen, n) in zip((with_label, without), counts, strict=True):
            total[np.searchsorted(codes, seen)] = n
        odds = np.log((with_label + 0.5) / (toxic.sum() + 1)) - np.log((without + 0.5) / ((~toxic).sum() + 1))
        odds *= (with_label + without) / (with_label + without + 4)  # little is known of rare features
        order = np.argsort(np.abs(odds))
        order = order[np.abs(odds[order]) > 0.5]
        slot = codes[order] >> np.uint64(64 - _SLOT_BITS)
        self.odds = np.zeros(1 << _SLOT_BITS, np.float32)
        self.check = np.zeros(1 << _SLOT_BITS, np.uint32)
        self.odds[slot], self.check[slot] = odds[order], codes[order].astype(np.uint32)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        slot = codes >> np.uint64(64 - _SLOT_BITS)
        return np.where(self.check[slot] == codes.astype(np.uint32), self.odds[slot], np.float32(0))


def _features(texts: pa.Array):
    """Per run of rows: first word of each row, codes of words and of letter
    groups, and where each word's groups begin."""
    for _, data, offsets in chunks(texts):
        # A space before each row keeps letter groups apart.
        data = np.append(np.insert(np.where(NOT_ALPHANUMERIC[data], 0x20, LOWER[data]).astype(np.uint8), offsets[:-1], 0x20), np.full(4, 0x20, np.uint8))
        offsets = offsets + np.arange(len(offsets))
        row = 0
        while row < len(offsets) - 1:
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _PIECE_BYTES, "right")) - 1)
            own = offsets[row : stop + 1]
            words = find_words(data[own[0] : own[-1]], own - own[0], NOT_ALPHANUMERIC, lower=False)
            # A word's letter groups reach to the next word, which may be in the next piece.
            later = data[own[-1] :] != 0x20
            part = data[own[0] : own[-1] + int(later.argmax()) + 2 if later.any() else len(data)]
            groups = part[:-3].astype(np.uint32)
            for i in range(1, 4):
                groups = (groups << np.uint32(8)) | part[i : len(part) - 3 + i]
            inside = (part[1:-2] != 0x20) & (part[2:-1] != 0x20)
            yield words.first, words.code, np.where(inside, mix(groups.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), np.uint64(0)), words.start - 1
            row = stop


def _inputs(code: np.ndarray, groups: np.ndarray, start: np.ndarray, words: Evidence, letters: Evidence) -> np.ndarray:
    """What the network sees of each word, about -1 to 2."""
    odds = letters(groups)
    if not len(code):
        return np.empty((0, INPUTS), np.float32)
    high = np.maximum.reduceat(odds, start)
    total = np.add.reduceat(odds, start) / np.maximum(1, np.diff(start, append=len(odds)))
    return np.stack([words(code), high, total], axis=1) / np.float32(4)


def window_starts(n: int) -> list[int]:
    """First words of the overlapping windows that cover ``n`` words."""
    if n <= WINDOW_WORDS:
        return [0]
    return [*range(0, n - WINDOW_WORDS, STEP_WORDS), n - WINDOW_WORDS]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


class Network:
    """Gated recurrent units in both directions, attention, and one output."""

    def __init__(self, seed: int = SEED):
        random = np.random.default_rng(seed)
        h = UNITS
        self.weights = {
            name: (random.standard_normal(shape) * scale).astype(np.float32)
            for name, shape, scale in [
                ("in", (2, INPUTS, 3 * h), 0.5), ("state", (2, h, 3 * h), 0.3), ("bias", (2, 3 * h), 0.0),
                ("attention", (2 * h,), 0.3), ("out", (2 * h,), 0.3), ("offset", (1,), 0.0),
            ]
        }

    def run(self, x: np.ndarray, there: np.ndarray | None = None, trace: bool = False):
        """Scores before the logistic function.

        ``x`` has the inputs by (word, input, window), so that each operation
        runs along the windows; ``there`` marks the words that exist, None if
        all do.  ``trace`` also returns what learning needs.
        """
        w, h, (length, _, n) = self.weights, UNITS, x.shape
        states = np.empty((length, 2 * h, n), np.float32)
        steps = []
        for side in (0, 1):
            state = np.zeros((h, n), np.float32)
            w_in, w_state, bias = w["in"][side].T, w["state"][side].T, w["bias"][side][:, None]
            for t in range(length) if side == 0 else range(length - 1, -1, -1):
                gates, inner = w_in @ x[t], w_state @ state
                gates += bias
                both = _sigmoid(gates[: 2 * h] + inner[: 2 * h])
                update, reset = both[:h], both[h:]
                new = np.tanh(gates[2 * h :] + reset * inner[2 * h :])
                before, state = state, new + update * (state - new)
                if there is not None:
                    state = np.where(there[t], state, before)
                states[t, side * h : (side + 1) * h] = state
                if trace:
                    steps.append((side, t, before, inner[2 * h :], update, reset, new))
        energy = w["attention"] @ states
        if there is not None:
            energy = np.where(there, energy, np.float32(-1e9))
        share = np.exp(energy - energy.max(axis=0))
        share /= share.sum(axis=0)
        score = np.einsum("tn,tn->n", share, w["out"] @ states) + w["offset"]
        return (score, states, share, steps) if trace else score

    def gradients(self, x: np.ndarray, there: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss by going back through time."""
        w, h = self.weights, UNITS
        score, states, share, steps = self.run(x, there, trace=True)
        grad = {name: np.zeros_like(value) for name, value in w.items()}
        error = (_sigmoid(score) - label) / len(label)
        grad["out"], grad["offset"] = np.einsum("tn,thn,n->h", share, states, error), error.sum(keepdims=True)
        to_share = (w["out"] @ states) * error
        to_energy = share * (to_share - (share * to_share).sum(axis=0))
        grad["attention"] = np.einsum("tn,thn->h", to_energy, states)
        to_states = (share * error)[:, None] * w["out"][:, None] + to_energy[:, None] * w["attention"][:, None]
        carried = {0: 0.0, 1: 0.0}
        for side, t, before, inner, update, reset, new in reversed(steps):
            total = to_states[t, side * h : (side + 1) * h] + carried[side]
            active = total * there[t]
            to_new = active * (1 - update) * (1 - new**2)
            to_update = active * (before - new) * update * (1 - update)
            to_reset = to_new * inner * reset * (1 - reset)
            to_gates = np.concatenate([to_update, to_reset, to_new])
            to_inner = np.concatenate([to_update, to_reset, to_new * reset])
            grad["in"][side] += x[t] @ to_gates.T
            grad["bias"][side] += to_gates.sum(axis=1)
            grad["state"][side] += before @ to_inner.T
            carried[side] = total - active + active * update + w["state"][side] @ to_inner
        return grad

    def train(self, x: np.ndarray, there: np.ndarray, label: np.ndarray, steps: int = STEPS, rate: float = 0.02) -> None:
        """Adam over random batches, with a falling rate."""
        random = np.random.default_rng(SEED)
        first = {name: np.zeros_like(value) for name, value in self.weights.items()}
        second = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for step in range(1, steps + 1):
            own = random.integers(0, len(label), BATCH)
            for name, grad in self.gradients(x[:, :, own], there[:, own], label[own]).items():
                first[name] += 0.1 * (grad - first[name])
                second[name] += 0.01 * (grad**2 - second[name])
                change = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] -= (rate * (1 - step / (steps + 1)) * change).astype(np.float32)


def _pad(windows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    length = max(1, *map(len, windows))
    x = np.zeros((length, INPUTS, len(windows)), np.float32)
    there = np.zeros((length, len(windows)), bool)
    for i, window in enumerate(windows):
        x[: len(window), :, i], there[: len(window), i] = window, True
    there[0] = True  # an empty text is one blank word
    return x, there


class ToxicityModel:
    """Word and letter evidence and the network that reads it."""

    def __init__(self, texts: list[str], labels: list[int]):
        """Learn from texts labelled 1 (toxic) or 0.

        One half's texts train the network on evidence from the other half, so
        that it learns how far evidence holds for new texts; scores then use
        the evidence of both.  A window stands for its text where its inputs
        are strongest, as in scoring.
        """
        toxic = np.array(labels, bool)
        words, letters = [], []
        for text in texts:
            _, code, groups, _ = next(_features(pa.array([text])))
            words.append(np.unique(code))
            letters.append(np.unique(groups[groups > 0]))
        half = np.arange(len(texts)) % 2 == 0
        windows, marks = [], []
        for own in (half, ~half):
            known = [Evidence([part[i] for i in np.flatnonzero(~own)], toxic[~own]) for part in (words, letters)]
            for i in np.flatnonzero(own):
                _, *parts = next(_features(pa.array([texts[i]])))
                seen = _inputs(*parts, *known)
                strength = [float(np.maximum(seen[s : s + WINDOW_WORDS], 0).max(initial=0)) for s in window_starts(len(seen))]
                start = window_starts(len(seen))[int(np.argmax(strength))]
                windows.append(seen[start : start + WINDOW_WORDS])
                marks.append(toxic[i])
        self.words, self.letters, self.network = Evidence(words, toxic), Evidence(letters, toxic), Network()
        self.network.train(*_pad(windows), np.array(marks, np.float32))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text: that of its worst window."""
        out = []
        for first, *parts in _features(texts):
            seen = _inputs(*parts, self.words, self.letters)
            score = np.full(len(first) - 1, -np.inf, np.float32)
            n = np.diff(first)
            short = np.flatnonzero(n < WINDOW_WORDS)
            for at in range(0, len(short), 1024):
                own = short[at : at + 1024]
                score[own] = self.network.run(*_pad([seen[first[i] : first[i + 1]] for i in own]))
            starts = [(i, first[i] + start) for i in np.flatnonzero(n >= WINDOW_WORDS) for start in window_starts(n[i])]
            if starts:
                row, starts = np.array(starts).T
                for at in range(0, len(starts), 1024):
                    x = seen.T[:, starts[at : at + 1024] + np.arange(WINDOW_WORDS)[:, None]].transpose(1, 0, 2)
                    np.maximum.at(score, row[at : at + 1024], self.network.run(np.ascontiguousarray(x)))
            out.append(_sigmoid(score))
        return np.concatenate([np.empty(0, np.float32), *out]).astype(np.float64)


def held_out(id_column: str) -> Column:
    """The fifth of the rows, by their id, that no model may learn from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_TEXTS, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel | None:
    """Learn from at most ``sample`` labelled texts of each label, chosen by hash
    among those that aren't held out, and from at most ``SAMPLE_CHARS``
    characters in a row of each.

    Returns None if a label has no text.
    """
    marks = labels.select(F.col(id_col).alias("marked_id"), F.col(label_col).alias("mark")).where(F.col("mark").isin(0, 1) & ~held_out("marked_id"))
    # Ids are picked first, so that only the sample's texts are moved.
    present = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("present_id"))
    marks = marks.join(present, F.col("marked_id") == F.col("present_id"), "left_semi")
    order = [F.xxhash64("marked_id"), "marked_id"]
    picked = marks.where("mark = 1").orderBy(*order).limit(sample).union(marks.where("mark = 0").orderBy(*order).limit(sample))
    rows = docs.select(F.col(id_col).alias("id"), stretch(text_col, SAMPLE_CHARS).alias("text")).join(F.broadcast(picked), F.col("id") == F.col("marked_id")).select("id", "text", "mark").collect()
    rows.sort(key=lambda row: (row.id, row.mark))
    if len({row.mark for row in rows}) < 2:
        return None
    return ToxicityModel([row.text for row in rows], [row.mark for row in rows])


def toxicity_scores(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text in overlapping windows: ``doc_id`` and ``score``.

    A text's score is that of its worst window.  Null counts as empty, and an
    empty text scores as one blank word.  Without a model all scores are 0.
    Repeated rows are each scored; other columns are ignored.  The model, of
    fixed size, goes along with the tasks.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col)
    if model is None:
        return texts.select("doc_id", F.lit(0.0).alias("score"))

    def score(batches):
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(model.scores(batch.column(1)))], names=["doc_id", "score"])

    return texts.mapInArrow(score, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all columns, that score below 0.5."""
    if model is None:
        return docs
    at = docs.columns.index(text_col)

    def clean(batches):
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column(at)) < 0.5))

    return docs.mapInArrow(clean, docs.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained on labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity_scores(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
