"""Languages of texts, word by word, so that code-switched texts are told apart too.

A linear-chain conditional random field labels the words. How well a word fits a language
follows from the word itself (a learned lexicon), its first and last letters and the letter
groups within it; learned transitions say how rarely the language changes between two words.
Forward-backward gives each word's chances from the whole text around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxcover.llm.wordhash import chunks, hashed, word_bytes

#: Labelled texts of each language that the model learns from, and the characters taken from
#: each, from a place anywhere in it. Only learning has these bounds.
TEXTS_PER_LANGUAGE = 400
LEARNED_CHARACTERS = 2_000

#: The most frequent languages are learned, up to this many.
LANGUAGES = 100

#: What texts without letters get.
UNKNOWN = "und"

#: Words are runs of ASCII letters and of bytes beyond ASCII.
_GAPS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])

_STEP, _WEIGHTS, _MARKS = 32, 1 << 17, 1 << 30


class WordShapes:
    """Features of words as rows of the weight table: row 0 stands for none."""

    def __init__(self, data: np.ndarray, heads: np.ndarray):
        low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.int64)
        self.heads, self.lengths = heads, np.diff(np.append(heads, len(data)))
        left = np.repeat(heads + self.lengths, self.lengths) - np.arange(len(data))  # bytes up to the word's end
        padded = np.append(low, [0, 0, 0])
        codes = [padded[:-3]]
        for k in (1, 2):
            codes.append(codes[-1] * 257 + padded[k:len(padded) - 3 + k])
        tail = heads + self.lengths
        fixed = [(hashed(data, heads, True) >> np.uint64(20)).astype(np.int64)]
        for k in (1, 2, 3):
            at = np.maximum(tail - k, heads)
            fixed += [np.where(self.lengths >= k, codes[k - 1][heads] * 8 + k, 0), np.where(self.lengths >= k, codes[k - 1][at] * 8 + 3 + k, 0)]
        self.fixed = np.stack([self._row(x) for x in fixed], 1)
        self.groups = np.stack([np.where(left >= k, self._row(codes[k - 1] * 8), 0) for k in (2, 3)], 1)

    @staticmethod
    def _row(code: np.ndarray) -> np.ndarray:
        return np.where(code == 0, 0, 1 + (code * 0x9E3779B1 >> 7) % (_WEIGHTS - 1))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """How well each word fits each language."""
        groups = np.add.reduceat(weights[self.groups].sum(1), self.heads, axis=0)
        return weights[self.fixed].sum(1) + groups / np.sqrt(self.lengths)[:, None].astype(np.float32)

    def gradient(self, word: np.ndarray, error: np.ndarray) -> np.ndarray:
        """Gradient of the weights for an ``error`` in the scores of some words, by their number."""
        total = np.stack([np.bincount(word, e, len(self.heads)) for e in error.T], 1)
        spread = np.repeat(total / np.sqrt(self.lengths)[:, None], self.lengths, axis=0)
        rows = np.concatenate([self.fixed.ravel(), self.groups.ravel()])
        values = np.concatenate([np.repeat(total, self.fixed.shape[1], axis=0), np.repeat(spread, 2, axis=0)])
        used = values.any(1) & (rows > 0)
        return np.stack([np.bincount(rows[used], v, _WEIGHTS) for v in values[used].T], 1).astype(np.float32)


def _scaled(x: np.ndarray) -> np.ndarray:
    """Messages mean proportions only; keep them near one."""
    return x / np.maximum(x.max(-1, keepdims=True), 1e-30)


class LanguageField:
    """Conditional random field over the words of a text."""

    def __init__(self, languages: list[str]):
        n = len(languages)
        self.languages = languages
        self.weights = np.zeros((_WEIGHTS, n), np.float32)
        self.moves = np.where(np.eye(n, dtype=bool), 2, -2).astype(np.float32)

    def _messages(self, fit: np.ndarray, goes_on: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward messages at each word of equally long stretches.

        ``goes_on`` marks words that have another behind them in their text. ``left`` is the
        message into each stretch's first word, before its own fit; ``right`` is the one that
        comes back to its last word.
        """
        move = np.exp(self.moves)
        ahead, behind = np.empty_like(fit), np.empty_like(fit)
        ahead[:, 0], behind[:, -1] = _scaled(left * fit[:, 0]), right
        for t in range(1, fit.shape[1]):
            ahead[:, t] = _scaled(ahead[:, t - 1] @ move * fit[:, t])
            behind[:, -t - 1] = np.where(goes_on[:, -t - 1, None], _scaled((behind[:, -t] * fit[:, -t]) @ move.T), 1)
        return ahead, behind

    def chances(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Chance of each language for every word of texts laid end to end.

        Texts are cut into stretches of equal length. One matrix for each stretch sums up what
        it does to a message, so whole texts are passed in few steps and no cut is felt.
        """
        n, move = scores.shape[1], np.exp(self.moves)
        parts = -(-np.diff(first) // _STEP)
        begin = np.append(0, np.cumsum(parts))
        text = np.repeat(np.arange(len(parts)), parts)
        place = first[text][:, None] + (np.arange(len(text)) - begin[text])[:, None] * _STEP + np.arange(_STEP)
        inside = place < first[text + 1][:, None]
        fit = np.exp(scores - scores.max(1, keepdims=True))
        fit = np.where(inside[:, :, None], fit[np.minimum(place, len(scores) - 1)], 1)

        goes_on = place + 1 < first[text + 1][:, None]
        # from the message into a stretch's first word to the one into the next stretch's
        whole = np.broadcast_to(np.eye(n, dtype=np.float32), (len(text), n, n))
        for t in range(_STEP):
            whole = whole * fit[:, t, None]
            whole = np.where(goes_on[:, t, None, None], whole @ move, whole)
            whole = whole / whole.max((1, 2), keepdims=True)
        left, right = np.ones((len(text), n), np.float32), np.ones((len(text), n), np.float32)
        for k in range(1, int(parts.max(initial=0))):
            on = begin[:-1][parts > k] + k
            left[on] = _scaled(np.einsum("si,sij->sj", left[on - 1], whole[on - 1]))
            on = begin[1:][parts > k] - k - 1
            right[on] = _scaled(np.einsum("sij,sj->si", whole[on + 1], right[on + 1]))
        right = np.where(goes_on[:, -1, None], _scaled(right @ move.T), 1)
        ahead, behind = self._messages(fit, goes_on, left, right)
        both = ahead * behind
        return (both / both.sum(2, keepdims=True))[inside]

    def learn(self, texts: pa.Array, language: np.ndarray, rounds: int = 6, rate: float = 0.05, seed: int = 0) -> None:
        """Fit to texts of one language each.

        Transitions are learned from mixed lines: pieces of random texts set end to end.
        """
        random = np.random.default_rng(seed)
        data, heads, first = word_bytes(texts, _GAPS)
        shapes, sizes = WordShapes(data, heads), np.diff(first)
        by_language = [np.flatnonzero((language == k) & (sizes > 0)) for k in range(len(self.languages))]
        by_language = [x for x in by_language if len(x)]
        lines, labels = [], []
        for _ in range(1_500 * len(by_language)):
            own = by_language[random.integers(len(by_language))]
            t = own[random.integers(len(own))]
            start = random.integers(sizes[t])
            piece = np.arange(start, min(sizes[t], start + random.geometric(1 / 24)))
            lines.append(first[t] + piece)
            labels.append(np.full(len(piece), language[t]))
        usable = sum(map(len, lines)) // _STEP * _STEP
        if not usable:
            return
        words, labels = (np.concatenate(x)[:usable].reshape(-1, _STEP) for x in (lines, labels))
        state = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in (("weights", self.weights), ("moves", self.moves))}
        step = 0
        for _ in range(rounds):
            for some in np.array_split(random.permutation(len(words)), max(1, len(words) // 128)):
                step += 1
                for name, g in self._gradients(shapes, words[some], labels[some]).items():
                    mean, square = state[name]
                    mean += 0.1 * (g - mean)
                    square += 0.01 * (g * g - square)
                    getattr(self, name)[...] -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-4)

    def _gradients(self, shapes: WordShapes, words: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """What lowers the chance of the right labels of some lines."""
        n, count = len(self.languages), words.size
        known, back = np.unique(words, return_inverse=True)
        data_at = np.repeat(shapes.heads[known] - np.append(0, np.cumsum(shapes.lengths[known])[:-1]), shapes.lengths[known])
        part = object.__new__(WordShapes)
        part.lengths = shapes.lengths[known]
        part.heads = np.append(0, np.cumsum(part.lengths)[:-1])
        part.fixed, part.groups = shapes.fixed[known], shapes.groups[data_at + np.arange(len(data_at))]
        scores = part.scores(self.weights)[back.reshape(words.shape)]
        fit = np.exp(scores - scores.max(2, keepdims=True))
        ones = np.ones((len(words), n), np.float32)
        ahead, behind = self._messages(fit, np.ones(words.shape, bool), ones, ones)
        both = ahead * behind
        error = both / both.sum(2, keepdims=True) - np.eye(n, dtype=np.float32)[labels]
        pairs = ahead[:, :-1, :, None] * np.exp(self.moves) * (fit * behind)[:, 1:, None]
        moves = (pairs / pairs.sum((2, 3), keepdims=True)).sum((0, 1))
        np.subtract.at(moves, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), 1)
        decay = 1e-4 * self.weights
        return {"weights": part.gradient(back.ravel(), error.reshape(-1, n) / count) + decay / count, "moves": moves.astype(np.float32) / count}

    def word_chances(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each language for every word, and each text's first word, the end last."""
        data, heads, first = word_bytes(texts, _GAPS)
        if not len(heads):
            return np.zeros((0, len(self.languages)), np.float32), first
        _, sample, word = np.unique(hashed(data, heads, True), return_index=True, return_inverse=True)
        lengths = np.diff(np.append(heads, len(data)))[sample]
        ends = np.cumsum(lengths)
        letters = data[np.arange(ends[-1]) + np.repeat(heads[sample] - ends + lengths, lengths)]
        return self.chances(WordShapes(letters, ends - lengths).scores(self.weights)[word], first), first


def labelled_sample(labelled: DataFrame) -> tuple[list[str], pa.Table]:
    """Languages to learn, and a bounded number of texts of each."""
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    counts = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES)
    mark = F.pmod(F.xxhash64("text"), F.lit(_MARKS))
    # about twice as many as needed, found without sorting all texts
    some = rows.join(F.broadcast(counts), "lang").where(mark * F.col("count") <= F.lit(2.0 * TEXTS_PER_LANGUAGE * _MARKS))
    start = 1 + F.floor(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(_MARKS)) / _MARKS * F.greatest(F.length("text") - LEARNED_CHARACTERS, F.lit(0)))
    pieces = some.select("lang", mark.alias("mark"), F.substring("text", start.cast("int"), F.lit(LEARNED_CHARACTERS)).alias("text")).distinct()
    ranked = pieces.selectExpr("*", "row_number() over (partition by lang order by mark, text) as place").where(F.col("place") <= TEXTS_PER_LANGUAGE)
    table = ranked.select("lang", "text").orderBy("lang", "text").toArrow()
    return sorted(set(table.column("lang").to_pylist())), table


def word_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Label the words of every whole text by a model learned from ``labelled`` ones.

    ``documents`` needs ``doc_id`` (long) and ``text``; ``labelled`` has ``text`` and ``lang``;
    other columns are ignored. Returns one row per document: ``doc_id``; ``language``, the one
    with most of the text; ``score``, its expected share of the words (0 to 1); and ``parts``,
    stretches of one language each, with ``language``, ``first_word`` (from 0) and ``n_words``.
    Null texts and those without letters have the language ``und``, the score 0 and no parts,
    and so have all texts if nothing can be learned. Repeated rows each give a row; an empty
    table gives none.
    """
    languages, sample = labelled_sample(labelled)
    field = LanguageField(languages)
    if languages:
        field.learn(sample.column("text").combine_chunks(), np.searchsorted(languages, sample.column("lang").to_pylist()))
    shared = documents.sparkSession.sparkContext.broadcast((field.weights, field.moves))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = LanguageField(languages)
        reader.weights, reader.moves = shared.value
        names = pa.array([*languages, UNKNOWN])
        for _, texts, rows in chunks(batches):
            chance, first = reader.word_chances(texts) if languages else (np.zeros((0, 1)), np.zeros(len(texts) + 1, np.int64))
            sums = np.concatenate([np.zeros((1, chance.shape[1])), np.cumsum(chance, 0, np.float64)])
            share = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)[:, None]
            none = first[1:] == first[:-1]
            label = chance.argmax(1)
            begins = np.append(True, label[1:] != label[:-1])[:len(label)]
            begins[first[:-1][~none]] = True
            heads = np.flatnonzero(begins)
            text = np.searchsorted(first, heads, side="right") - 1
            parts = pa.StructArray.from_arrays([names.take(pa.array(label[heads])), pa.array(heads - first[text]), pa.array(np.diff(np.append(heads, len(label))))],
                                               ["language", "first_word", "n_words"])
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "language": names.take(pa.array(np.where(none, len(languages), share.argmax(1)))),
                "score": np.where(none, 0, share.max(1)).clip(0, 1), "parts": pa.ListArray.from_arrays(pa.array(np.searchsorted(heads, first).astype(np.int32)), parts)})

    letters = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), letters.alias("text")).mapInArrow(
        work, "doc_id long, language string, score double, parts array<struct<language: string, first_word: long, n_words: long>>")
