"""Loading fetched files: accounts of their records and stored files of any size. All files are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from vaxcover.plans.loading import load_dose_files
from vaxcover.runtime import Tables
from vaxcover.sources import conversion, trusted_store

HEADER = "record_id;patient_id;patient_age;facility_municipality_code;vaccine_code;dose_description;application_date"
DAY = dt.datetime(2025, 1, 1)


def zipped(*members: tuple[str, list[str]]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        for name, lines in members:
            z.writestr(name, "\r\n".join([HEADER, *lines]) + "\r\n")
    return buffer.getvalue()


def broken(content: bytes) -> bytearray:
    """The same archive with its first member's data overwritten."""
    bad = bytearray(content)
    bad[90:110] = b"\0" * 20
    return bad


@pytest.fixture()
def archives(spark, small):
    t = Tables(spark, small)
    place, vaccine = t.municipalities.first().municipality_code, t.vaccine_schedule.first().vaccine_code

    def line(record, age="30", code=place, date="2024-03-05"):
        return f"{record};p{record};{age};{code};{vaccine};D1;{date}"

    first = zipped(("doses.csv", [line("a"), line("a"), line("b"), line("c", date="2024-02-30"), line(""), line("  "), line("d", age="")]))
    files = [
        ("https://x.example/2024/1.zip", 200, first, DAY),
        ("https://x.example/2024/2.zip", 200, zipped(("doses.csv", [line("b", date="2024-04-01"), line("e")])), DAY + dt.timedelta(1)),
        ("https://x.example/2024/3.zip", 200, broken(first), DAY),
        ("https://x.example/2024/4.zip", 200, b"PK\x03\x04 cut", DAY),
        ("https://x.example/2024/5.zip", 200, zipped(("x.txt", [])), DAY),
        ("https://x.example/2024/6.zip", 200, first, DAY),
        ("https://x.example/2024/6.zip", 404, None, DAY + dt.timedelta(1)),
        ("https://x.example/2024/7.csv", 200, f"{HEADER}\n{line('f', code='x')}\n".encode(), DAY),
    ]
    rows = [(i, u, s, None if c is None else bytearray(c), t) for i, (u, s, c, t) in enumerate(files)]
    return spark.createDataFrame(rows, "archive_id long, source_url string, status int, content binary, fetched_at timestamp")


def test_every_record_of_every_file_is_accounted_for(spark, small, archives, scratch):
    t = Tables(spark, small)

    def load():
        found = load_dose_files(archives, t.municipalities, t.vaccine_schedule, t.age_population, scratch)
        return {r.source_url[-5]: tuple(r)[1:] for r in found.collect()}

    account = load()
    assert account == {
        # a and d are accepted (d has no age and so no cell), c and the two without id rejected, one copy of a and the old b replaced
        "1": (7, 2, 3, 2, 1, None), "2": (2, 2, 0, 0, 2, None), "3": (0, 0, 0, 0, 0, "damaged"), "4": (0, 0, 0, 0, 0, "unreadable"),
        "5": (0, 0, 0, 0, 0, "no csv member"), "6": (0, 0, 0, 0, 0, "failed fetch"), "7": (1, 0, 1, 0, 0, None)}
    stored = trusted_store.read_trusted(spark, scratch)
    reasons = sorted((r.record_id.strip(), r.reject_reason) for r in stored.where("reject_reason is not null").collect())
    assert reasons == [("", "missing_id"), ("", "missing_id"), ("c", "bad_date"), ("f", "unknown_code")]
    assert spark.read.parquet(f"{scratch}/refined/coverage_fact").agg(F.sum("doses")).first()[0] == 3
    rows = stored.count()
    assert load() == account and trusted_store.read_trusted(spark, scratch).count() == rows


def test_stored_files_give_all_members_but_damaged_ones(spark, archives, scratch):
    both = zipped(("a.csv", ["1;p"]), ("a.csv", ["2;p", "3;p"]))
    more = spark.createDataFrame([(90, "https://x.example/two.zip", 200, bytearray(both), DAY), (91, "https://x.example/half.zip", 200, broken(both), DAY)], archives.schema)
    for _ in range(2):
        files = conversion.store_latest_files(archives.unionByName(more), scratch)
        missing = spark.createDataFrame([("https://x.example/none", f"{scratch}/none")], "source_url string, path string")
        found = conversion.convert_raw_files(files.unionByName(missing), scratch)
        two = [(r.source_url[18:-4], r.member_pos, r.row_num, r.record_id) for r in found.where("source_url like '%/two.zip' or source_url like '%/half.zip'").collect()]
        assert sorted(two) == [("half", 1, 1, "2"), ("half", 1, 2, "3"), ("two", 0, 1, "1"), ("two", 1, 1, "2"), ("two", 1, 2, "3")]
        errors = {(r.source_url.rsplit("/")[-1], r.member_pos): r.error for r in spark.read.parquet(f"{scratch}/_manifests/arquivos_ilegiveis").collect()}
        assert errors == {("3.zip", 0): "damaged", ("4.zip", None): "unreadable", ("5.zip", None): "no csv member", ("half.zip", 0): "damaged", ("none", None): "not stored"}
    plain = found.where("source_url like '%csv'").collect()
    assert [(r.member_pos, r.row_num, r.record_id) for r in plain] == [(None, 1, "f")]
