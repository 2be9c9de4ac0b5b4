"""Language labels on held-out and mixed texts. The languages are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from vaxcover.llm.language_id import LanguageField, word_languages

SYLLABLES = {"aa": ["ka", "to", "mi", "ra", "né"], "bb": ["sch", "ur", "ent", "ig", "to"], "cc": ["ло", "ми", "та", "ре"]}


def made_up(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [(made_up(rng, lang, rng.randint(1, 80)), lang) for lang in SYLLABLES for _ in range(60)]
    return spark.createDataFrame([*rows, (None, "aa"), ("ka to", None), ("12 .", "aa")], "text string, lang string")


def test_chances_equal_forward_backward_over_whole_texts():
    rng = np.random.default_rng(0)
    field = LanguageField(["a", "b", "c"])
    field.moves = rng.standard_normal((3, 3)).astype(np.float32)
    first = np.append(0, np.cumsum([0, 1, 5, 32, 33, 64, 100, 0, 300]))
    scores = rng.standard_normal((first[-1], 3)).astype(np.float32)
    found, move = field.chances(scores, first), np.exp(field.moves.astype(float))
    for a, b in zip(first[:-1], first[1:], strict=True):
        fit = np.exp(scores[a:b].astype(float))
        ahead, behind = fit.copy(), np.ones_like(fit)
        for t in range(1, b - a):
            ahead[t] = ahead[t - 1] @ move * fit[t]
            ahead[t] /= ahead[t].sum()
        for t in range(b - a - 2, -1, -1):
            behind[t] = move @ (fit[t + 1] * behind[t + 1])
            behind[t] /= behind[t].sum()
        want = ahead * behind
        assert found[a:b] == pytest.approx(want / want.sum(1, keepdims=True), abs=1e-5)


def test_held_out_and_mixed_texts(spark, labelled):
    rng = random.Random(2)
    whole = [(i, made_up(rng, lang, 30), lang) for i, lang in enumerate([*SYLLABLES] * 50)]
    mixed = made_up(rng, "aa", 40) + ", " + made_up(rng, "bb", 20) + "\n" + made_up(rng, "aa", 15)
    data = spark.createDataFrame([(i, t, "x") for i, t, _ in whole] + [(900, mixed, "x")], "doc_id long, text string, language string")
    found = {r.doc_id: r for r in word_languages(data, labelled).collect()}
    assert np.mean([found[i].language == lang for i, _, lang in whole]) > 0.97
    switched = found[900]
    assert switched.language == "aa" and 0.6 < switched.score < 0.85
    big = [p for p in switched.parts if p.n_words > 5]
    assert [p.language for p in big] == ["aa", "bb", "aa"] and abs(big[1].first_word - 40) <= 2
    assert sum(p.n_words for p in switched.parts) == 75


def test_odd_rows(spark, labelled):
    data = spark.createDataFrame([(1, None), (2, ""), (3, "12 -- —"), (None, "ka mi"), (5, "ka " * 50_000), (5, "ka")], "doc_id long, text string")
    found = sorted(((r.doc_id or 0, r.language, len(r.parts)) for r in word_languages(data, labelled).collect()))
    assert found == [(0, "aa", 1), (1, "und", 0), (2, "und", 0), (3, "und", 0), (5, "aa", 1), (5, "aa", 1)]
    assert {(r.language, r.score) for r in word_languages(data, labelled.limit(0)).collect()} == {("und", 0.0)}
    assert word_languages(data.limit(0), labelled).count() == 0
