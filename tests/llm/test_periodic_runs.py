"""Periodic runs against a search by definition. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from vaxcover.llm.periodic_runs import collapse_periodic_runs


def plain_runs(words: list[str], least: int, repeats: int) -> list[tuple[int, int, int]]:
    """All stretches that repeat with period ``q``, leaving out those with a smaller period."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        start = 0
        for end in range(q, len(words) + 1):
            if end == len(words) or words[end] != words[end - q]:
                if end - start >= max(least, repeats * q):
                    found.setdefault((start, end), q)
                start = end - q + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for a, n, q in runs for i in range(a + q, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize(("least", "repeats"), [(6, 4), (1, 3)])
def test_runs_equal_a_search_by_definition(spark, least, repeats):
    rng = random.Random(1)
    texts = [rng.choices("ab", k=rng.randint(0, 60)) for _ in range(150)]
    for _ in range(150):
        block = [w for _ in range(rng.randint(1, 4)) for w in rng.choices("abcde", k=rng.randint(1, 9)) * rng.randint(1, 7)]
        texts.append(block * rng.randint(1, 5) + rng.choices("abc", k=rng.randint(0, 5)))
    texts += [["a"] * 3000, rng.choices("abcdefgh", k=700) * 5, [f"w{i}" for i in range(500)]]
    rows = [(i, "\n".join(t), None) for i, t in enumerate(texts)]
    data = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.text) for r in collapse_periodic_runs(data, least, repeats).collect()}
    for i, words in enumerate(texts):
        runs = plain_runs(words, least, repeats)
        assert found[i] == (runs, collapsed(words, runs)), words


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (None, "x " * 6), (5, "é  é\té\né é é\u00a0"), (7, "b b b b b b c"), (7, "b b b b b b c")]
    data = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id or 0, len(r.runs), r.text) for r in collapse_periodic_runs(data).collect()))
    assert found == [(0, 1, "x"), (1, 0, ""), (2, 0, ""), (3, 0, ""), (5, 0, "é é é é é é\u00a0"), (7, 1, "b c"), (7, 1, "b c")]
    assert collapse_periodic_runs(data.limit(0)).count() == 0
