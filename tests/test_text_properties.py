"""Spark text helpers against plain-Python definitions on random Unicode strings."""

from __future__ import annotations

import re
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import reference
from vaxcover.functions import codes, text

# Letters with and without accents, a combining accent, ordinal marks, ligatures, dashes,
# punctuation, digits and several kinds of space.
ALPHABET = list("aAcCeEioOuU" "\u00e7\u00c7\u00e3\u00c3\u00e9\u00c9\u00ed\u00f5\u00fa\u00aa\u00ba\u00df\u00e6"
                "\u2013-_*./?#:0129 \t\n\u00a0\u2003\u3000\u0301")
WORDS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=25)
MONTHS = st.lists(
    st.one_of(st.text(alphabet=ALPHABET, max_size=10),
              st.sampled_from(["Janeiro", "MARÇO", "março", "Marco", "Maio", "Maior", "Dezembro a Janeiro",
                               "FEVEREIRO/2024", "setembro", "Outubro ", "NOVEMBRO"])),
    min_size=1, max_size=25,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _spark_values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", expr(F.col("v"))).orderBy("i").collect()]


def _slug(v):
    if v is None:
        return "sem_nome"
    ascii_text = unicodedata.normalize("NFKD", v).encode("ascii", "ignore").decode("ascii")
    return re.sub(r"[^A-Za-z0-9]+", "_", ascii_text).strip("_").lower()


def _month(v):
    low = v.lower()
    for i, m in enumerate(text.MONTH_NAMES, start=1):
        if m in low:
            return i
    return 99


def _extension(url):
    path = re.match(r"^(?:[^:/?#]*://[^/?#]*)?([^?#]*)", url).group(1)
    seg = path.rsplit("/", 1)[-1].lstrip(".")
    return "." + seg.rsplit(".", 1)[-1] if "." in seg else ".csv"


@SETTINGS
@given(WORDS)
def test_trim_matches_python(spark, values):
    assert _spark_values(spark, values, text.trim_ws) == [reference.trim(v) for v in values]


@SETTINGS
@given(WORDS)
def test_fold_matches_python(spark, values):
    assert _spark_values(spark, values, text.fold_text) == [reference.fold(v) for v in values]


@SETTINGS
@given(WORDS)
def test_slugify_matches_python(spark, values):
    assert _spark_values(spark, values, text.slugify) == [_slug(v) for v in values]


@SETTINGS
@given(MONTHS)
def test_month_number_matches_python(spark, values):
    assert _spark_values(spark, values, text.month_number) == [_month(v) for v in values]


@SETTINGS
@given(st.lists(st.builds(lambda a, b, c: f"https://h.example/{a}/{b}{c}", st.text(alphabet="abc.", max_size=4),
                          st.text(alphabet="ab.Z c", max_size=8), st.sampled_from(["", "?x=1.y", "#f.g", "?a/b.c"])),
                min_size=1, max_size=20))
def test_url_extension_matches_python(spark, urls):
    assert _spark_values(spark, urls, text.url_extension) == [_extension(u) for u in urls]


@SETTINGS
@given(st.lists(st.sampled_from(["1ª Dose", "1a dose", "2A DOSE", "D1", "d12", "Reforço", "2º REFORÇO", "Dose Única",
                                 "DOSE  ÚNICA", "3a dose", "dose", "1 dose", "10ª dose", "x", ""]), min_size=1,
                max_size=15))
def test_dose_numbers_match_python(spark, labels):
    got = _spark_values(spark, labels, lambda c: codes.dose_number_from_folded(text.fold_text(c)))
    assert got == [reference.dose_number(v) for v in labels]
