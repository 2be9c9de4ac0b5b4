"""Column helpers: trimming, folding, slugs, months, URL parts, codes, dates and dose labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from vaxcover.functions import codes, text


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_trim_removes_unicode_spaces(spark):
    assert _one(spark, text.trim_ws, ["  a b \t\n", " x ", None]) == ["a b", "x", None]


def test_null_if_missing_tokens(spark):
    got = _one(spark, text.null_if_missing, [" NA ", "n/a", "Ignorado", "-", "", " 12 ", None, "NULL"])
    assert got == [None, None, None, None, None, "12", None, None]


def test_fold_text_case_accents_spacing(spark):
    got = _one(spark, text.fold_text, ["Rotavírus  Oral ", "ROTAVÍRUS ORAL", "1ª Dose", None])
    assert got == ["rotavirus oral", "rotavirus oral", "1a dose", None]


def test_slugify_examples(spark):
    names = ["Vacinação - Março 2024", "1ª dose", "Straße", "a–b", "a-b", "***", None]
    assert _one(spark, text.slugify, names) == [
        "vacinacao_marco_2024", "1a_dose", "strae", "ab", "a_b", "", "sem_nome",
    ]


def test_month_number_calendar_order_and_substrings(spark):
    names = ["Vacinação - MARÇO 2024", "Marco 2024", "Dezembro a Janeiro", "Maior lote", "Dicionário", None]
    assert _one(spark, text.month_number, names) == [3, 99, 1, 5, 99, 99]


def test_url_extension_examples(spark):
    urls = ["https://h.example/a.csv.ZIP?x=1.y", "https://h.example/v1.2/data", "https://h.example/a b.zip",
            "https://h.example/.zip", "https://h.example/x/file.csv#frag"]
    assert _one(spark, text.url_extension, urls) == [".ZIP", ".csv", ".zip", ".csv", ".csv"]


def test_html_unescape(spark):
    got = _one(spark, text.html_unescape, ["a&amp;b", "Mar&ccedil;o&nbsp;", "&lt;b&gt;", None])
    assert got == ["a&b", "Março ", "<b>", None]


def test_parse_dose_date_formats(spark):
    raw = ["2023-02-28", " 01/03/2023 ", "2023-02-30", "2023-13-01", "2023-00-10", "", None, "2023-2-3"]
    got = _one(spark, codes.parse_dose_date, raw)
    assert [str(d) if d else None for d in got] == ["2023-02-28", "2023-03-01", None, None, None, None, None, None]


def test_parse_age_range(spark):
    assert _one(spark, codes.parse_age, [" 39 ", "NA", "-1", "999", "130", "0", ""]) == [39, None, None, None, 130, 0, None]


def test_dose_numbers_from_folded_labels(spark):
    folded = ["1a dose", "2a dose", "d1", "3 dose", "dose unica", "reforco", "2o reforco", "dose", None]
    expr = codes.dose_number_from_folded
    assert _one(spark, expr, folded) == ["1", "2", "1", "3", "unica", "reforco", "reforco", None, None]


def test_standardize_codes(spark):
    muni = spark.createDataFrame([("1100015",), ("1100018",), ("1200013",), ("1200021",)], "municipality_code string")
    lookup = codes.municipality_code_lookup(muni)
    raw = spark.createDataFrame(
        [(v,) for v in ["1100015", " 1100015.0 ", "110001", "120001", "9999999", "ignorado", "", None, ".0"]], "raw string"
    )
    got = codes.standardize_code(raw, "raw", lookup, "code", "reason").collect()
    by_raw = {r.raw: (r.code, r.reason) for r in got}
    assert by_raw["1100015"] == ("1100015", None)
    assert by_raw[" 1100015.0 "] == ("1100015", None)
    assert by_raw["110001"] == (None, "unknown")  # two codes share the prefix
    assert by_raw["120001"] == ("1200013", None)
    assert by_raw["9999999"] == (None, "unknown")
    assert by_raw["ignorado"] == (None, "malformed")
    assert by_raw[""] == (None, "missing")
    assert by_raw[None] == (None, "missing")
    assert by_raw[".0"] == (None, "missing")


def test_six_digit_prefix_resolves_when_unique(spark):
    muni = spark.createDataFrame([("1100015",), ("1200013",)], "municipality_code string")
    lookup = codes.municipality_code_lookup(muni)
    raw = spark.createDataFrame([("110001",)], "raw string")
    row = codes.standardize_code(raw, "raw", lookup, "code", "reason").first()
    assert (row.code, row.reason) == ("1100015", None)
