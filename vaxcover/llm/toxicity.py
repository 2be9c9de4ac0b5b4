"""Toxicity of texts, by a recurrent network that reads them in overlapping windows.

Each word enters as an embedding of its own and one made of its letter pairs, so unseen
spellings still say something. A gated recurrent network reads each window both ways,
attention picks the words that matter, and a text is as toxic as its worst window. Training
uses only texts and their labels, on one machine, in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxcover.llm.wordhash import chunks, hashed, word_bytes

#: Labelled texts that the network is trained on, and the most bytes of each. Longer texts
#: are passed over in training, never in scoring.
TRAINING_TEXTS = 3_000
TRAINING_BYTES = 50_000

#: Training texts that must have a word before it gets an embedding of its own. Rarer ones
#: count by their letters alone, so single texts can't be learned by heart.
WORD_TEXTS = 5

WINDOW, STRIDE = 32, 24
_WORDS, _PAIRS, _WORD_SIZE, _PAIR_SIZE, _HIDDEN = 1 << 15, 1 << 10, 8, 4, 8

#: Words are runs of digits, letters and signs beyond ASCII.
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Texts:
    """Words of several texts as embedding rows, and the windows that cover them."""

    def __init__(self, texts: pa.Array):
        data, self.heads, first = word_bytes(texts, _GAPS)
        self.words = (hashed(data, self.heads, True) % np.uint64(_WORDS)).astype(np.int64)
        self.lengths = np.diff(np.append(self.heads, len(data)))
        low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.int64)
        after = np.append(low[1:], 0)
        after[np.append(self.heads[1:], len(data)) - 1 if len(data) else self.heads] = 0
        self.pairs = (low * 31 + after * 257) % _PAIRS
        count = np.diff(first)
        windows = np.maximum(1, -(-(count - WINDOW) // STRIDE) + 1)
        self.text = np.repeat(np.arange(len(count)), windows)
        self.first_window = np.append(0, np.cumsum(windows))[:-1]
        turn = np.arange(len(self.text)) - self.first_window[self.text]
        begin = np.minimum(turn * STRIDE, np.maximum(count[self.text] - WINDOW, 0))
        place = begin[:, None] + np.arange(WINDOW)
        self.mask = place < count[self.text][:, None]
        self.place = np.where(self.mask, first[:-1][self.text][:, None] + place, 0)


class ToxicityNetwork:
    """Bidirectional gated recurrent network with attention pooling."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        size, h = _WORD_SIZE + _PAIR_SIZE, _HIDDEN
        shapes = {"word": (_WORDS, _WORD_SIZE), "pair": (_PAIRS, _PAIR_SIZE), "look": (2 * h,), "out": (2 * h,), "bias": (1,)}
        for way in "fb":
            shapes |= {f"w{way}": (size, 3 * h), f"u{way}": (h, 3 * h), f"c{way}": (3 * h,)}
        scale = {"word": 0.01, "pair": 0.1, "bias": 0, "cf": 0, "cb": 0}
        self.common = np.ones(_WORDS, bool)
        self.p = {k: (random.standard_normal(s) * scale.get(k, 0.3)).astype(np.float32) for k, s in shapes.items()}

    def inputs(self, texts: Texts) -> np.ndarray:
        """The vector of each word."""
        if not len(texts.words):
            return np.zeros((1, _WORD_SIZE + _PAIR_SIZE), np.float32)
        letters = np.add.reduceat(self.p["pair"][texts.pairs], texts.heads, axis=0) / texts.lengths[:, None].astype(np.float32)
        return np.concatenate([self.p["word"][texts.words], letters], 1)

    def _read(self, x: np.ndarray, mask: np.ndarray, way: str, kept: list | None) -> np.ndarray:
        """States of one direction over windows of word vectors."""
        h = _HIDDEN
        u, gates = self.p[f"u{way}"], x @ self.p[f"w{way}"] + self.p[f"c{way}"]
        state = np.zeros((len(x), h), np.float32)
        out = np.zeros((*x.shape[:2], h), np.float32)
        for t in range(WINDOW) if way == "f" else range(WINDOW - 1, -1, -1):
            past = state @ u
            zr = _sigmoid(gates[:, t, :2 * h] + past[:, :2 * h])
            z, r = zr[:, :h], zr[:, h:]
            new = np.tanh(gates[:, t, 2 * h:] + r * past[:, 2 * h:])
            on = mask[:, t, None]
            if kept is not None:
                kept.append((t, state, z, r, new, past[:, 2 * h:], on))
            state = np.where(on, (1 - z) * new + z * state, state)
            out[:, t] = state
        return out

    def forward(self, x: np.ndarray, mask: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """Log-odds of each window."""
        steps = {w: None if kept is None else [] for w in "fb"}
        states = np.concatenate([self._read(x, mask, w, steps[w]) for w in "fb"], 2)
        score = np.where(mask, states @ self.p["look"], -30)
        weight = np.exp(score - score.max(1, keepdims=True)) * mask
        weight /= np.maximum(weight.sum(1, keepdims=True), 1e-9)
        pooled = (weight[:, :, None] * states).sum(1)
        if kept is not None:
            kept.update(steps=steps, states=states, weight=weight, pooled=pooled)
        return pooled @ self.p["out"] + self.p["bias"][0]

    def backward(self, x: np.ndarray, kept: dict, error: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the weights and of the word vectors, for ``error`` in the log-odds."""
        h, p = _HIDDEN, self.p
        grad = {"out": kept["pooled"].T @ error, "bias": error.sum(keepdims=True)}
        pooled = error[:, None] * p["out"]
        along = (kept["states"] * pooled[:, None]).sum(2)
        score = kept["weight"] * (along - (kept["weight"] * along).sum(1, keepdims=True))
        grad["look"] = np.einsum("bt,bth->h", score, kept["states"])
        states = kept["weight"][:, :, None] * pooled[:, None] + score[:, :, None] * p["look"]
        into = np.zeros_like(x)
        for k, way in enumerate("fb"):
            u, flow = p[f"u{way}"], np.zeros((len(x), h), np.float32)
            gates, du = np.zeros((*x.shape[:2], 3 * h), np.float32), np.zeros_like(u)
            for t, state, z, r, new, past, on in reversed(kept["steps"][way]):
                total = flow + states[:, t, k * h:(k + 1) * h]
                step = total * on
                dn = step * (1 - z) * (1 - new ** 2)
                dz, dr = step * (state - new) * z * (1 - z), dn * past * r * (1 - r)
                gates[:, t] = np.concatenate([dz, dr, dn], 1)
                back = np.concatenate([dz, dr, dn * r], 1)
                du += state.T @ back
                flow = np.where(on, step * z, total) + back @ u.T
            grad |= {f"u{way}": du, f"w{way}": np.einsum("btd,btg->dg", x, gates), f"c{way}": gates.sum((0, 1))}
            into += gates @ p[f"w{way}"].T
        return grad, into

    def window_scores(self, texts: Texts) -> np.ndarray:
        """Log-odds of all windows."""
        vectors = self.inputs(texts)
        return np.concatenate([self.forward(vectors[texts.place[i:i + 2048]], texts.mask[i:i + 2048])
                               for i in range(0, len(texts.place), 2048)])

    def score(self, texts: pa.Array) -> np.ndarray:
        """Chance that each text is toxic: that of its worst window."""
        read = Texts(texts)
        return _sigmoid(np.maximum.reduceat(self.window_scores(read), read.first_window).astype(np.float64)) if len(texts) else np.zeros(0)

    def train(self, texts: pa.Array, toxic: np.ndarray, steps: int = 300, rate: float = 0.01, seed: int = 0) -> None:
        """Fit to labelled texts, in at least ``steps`` steps. Each round over the texts
        teaches the worst window of every one."""
        read, random = Texts(texts), np.random.default_rng(seed)
        # begin with how much more often a word occurs in toxic texts than chance would have it
        if len(read.words):
            seen = np.unique(np.stack([read.text[np.nonzero(read.mask)[0]], read.words[read.place[read.mask]]]), axis=1)
            every, bad = (np.bincount(seen[1], w, _WORDS) for w in (np.ones(seen.shape[1]), toxic[seen[0]]))
            share = toxic.mean()
            self.p["word"][:, 0] = np.clip((bad - every * share) / np.sqrt(every * share * (1 - share) + 1), -3, 6) / 3
            self.p["word"][every < WORD_TEXTS] = 0
            self.common = every >= WORD_TEXTS
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        step = 0
        for _ in range(max(6, -(-64 * steps // len(texts)))):
            scores = self.window_scores(read)
            order = np.lexsort((-scores, read.text))
            worst = random.permutation(order[read.first_window])
            for low in range(0, len(worst), 64):
                some, step, kept = worst[low:low + 64], step + 1, {}
                place, mask = read.place[some], read.mask[some]
                vectors = self.inputs_at(read, place)
                error = (_sigmoid(self.forward(vectors, mask, kept)) - toxic[read.text[some]]).astype(np.float32) / len(some)
                grad, into = self.backward(vectors, kept, error)
                grad |= self._embedding_gradients(read, place[mask], into[mask])
                for name, g in grad.items():
                    first[name] += 0.1 * (g - first[name])
                    second[name] += 0.01 * (g * g - second[name])
                    self.p[name] -= rate * (first[name] / (1 - 0.9 ** step)) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-6)

    def inputs_at(self, read: Texts, place: np.ndarray) -> np.ndarray:
        """Vectors of the words at some places."""
        if not len(read.words):
            return np.zeros((*place.shape, _WORD_SIZE + _PAIR_SIZE), np.float32)
        words, back = np.unique(place, return_inverse=True)
        at, lengths = _letters(read, words)
        heads = np.append(0, np.cumsum(lengths)[:-1])
        letters = np.add.reduceat(self.p["pair"][read.pairs[at]], heads, axis=0) / lengths[:, None].astype(np.float32)
        return np.concatenate([self.p["word"][read.words[words]], letters], 1)[back.reshape(place.shape)]

    def _embedding_gradients(self, read: Texts, place: np.ndarray, into: np.ndarray) -> dict:
        word, pair = np.zeros_like(self.p["word"]), np.zeros_like(self.p["pair"])
        if len(place):
            np.add.at(word, read.words[place], into[:, :_WORD_SIZE])
            word *= self.common[:, None]
            at, lengths = _letters(read, place)
            np.add.at(pair, read.pairs[at], np.repeat(into[:, _WORD_SIZE:] / lengths[:, None], lengths, axis=0))
        return {"word": word, "pair": pair}


def _letters(read: Texts, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the letter pairs of some words, and how many each word has."""
    lengths = read.lengths[words]
    ends = np.cumsum(lengths)
    return np.arange(ends[-1]) + np.repeat(read.heads[words] - ends + lengths, lengths), lengths


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Documents whose labels are never learned from: one in five, by their id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text for toxicity.

    ``documents`` needs ``doc_id`` (long) and ``text``; ``labels`` has ``doc_id`` and
    ``toxic`` (1 or 0); other columns are ignored. Labels of held-out documents are not
    used. Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``. Null and
    empty texts have the score of no words. Without any labels every score is that of an
    untrained network. An empty table gives none.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marks = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where(~held_out())
    some = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
    sample = (docs.join(F.broadcast(some), "doc_id").where(F.octet_length("text") <= TRAINING_BYTES)
              .dropDuplicates(["text"]).orderBy("doc_id").select("text", "toxic").toArrow())
    network = ToxicityNetwork()
    if sample.num_rows:
        network.train(sample.column("text").combine_chunks(), sample.column("toxic").to_numpy().astype(np.float64))
    shared = docs.sparkSession.sparkContext.broadcast(network.p)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ToxicityNetwork()
        reader.p = shared.value
        for _, texts, rows in chunks(batches):
            score = reader.score(texts)
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "score": score})

    scored = docs.mapInArrow(work, "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
