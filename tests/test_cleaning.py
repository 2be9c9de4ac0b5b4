"""Dose cleaning against a plain-Python reference on the tables with odd rows."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import reference
from vaxcover.operators import cleaning
from vaxcover.runtime import Tables

COMPARED = ["record_id", "patient_id", "municipality_code", "residence_code", "dose_date", "ano", "vaccine_code",
            "dose_number", "age", "sex", "reject_reason"]


@pytest.fixture(scope="module")
def odd_tables(spark, odd):
    return Tables(spark, odd)


@pytest.fixture(scope="module")
def spark_trusted(odd_tables):
    t = odd_tables
    return cleaning.build_trusted_doses(t.dose_rows, t.municipalities, t.vaccine_schedule).toPandas()


def _norm(df: pd.DataFrame) -> list[tuple]:
    df = df[COMPARED].astype(object).where(df[COMPARED].notna(), None)
    return sorted(tuple(None if v is None else str(v) for v in row) for row in df.itertuples(index=False))


def test_trusted_matches_reference(odd_tables, spark_trusted):
    t = odd_tables
    expected = reference.trusted(t.dose_rows.toPandas(), t.municipalities.toPandas(), t.vaccine_schedule.toPandas())
    assert _norm(spark_trusted) == _norm(expected)


def test_one_row_per_record(odd_tables, spark_trusted):
    ids = odd_tables.dose_rows.select("record_id").distinct().count()
    assert len(spark_trusted) == ids == spark_trusted["record_id"].nunique()


def test_latest_versions_counts(odd_tables):
    t = odd_tables
    got = cleaning.latest_record_versions(t.dose_rows)
    pdf = t.dose_rows.toPandas()
    copies = pdf.groupby("record_id").size()
    versions = pdf.drop_duplicates().groupby("record_id").size()
    rows = {r.record_id: (r.versions, r.copies) for r in got.select("record_id", "versions", "copies").collect()}
    assert rows == {k: (int(versions[k]), int(copies[k])) for k in copies.index}


def test_resolve_inconsistencies_invariants(odd_tables, spark_trusted):
    t = odd_tables
    flagged = cleaning.resolve_inconsistencies(t.dose_rows, t.municipalities, t.vaccine_schedule).toPandas()
    assert flagged["copies"].sum() == t.dose_rows.count()
    assert len(flagged) == t.dose_rows.distinct().count()
    kept = flagged[flagged["reason"] != "superseded"]
    assert kept["record_id"].is_unique and len(kept) == len(spark_trusted)
    by_id = dict(zip(spark_trusted["record_id"], spark_trusted["reject_reason"]))
    assert all(by_id[r] == (None if pd.isna(x) else x) for r, x in zip(kept["record_id"], kept["reason"]))


def test_handle_missing_keeps_rows(odd_tables):
    out = cleaning.handle_missing(odd_tables.dose_rows)
    assert out.count() == odd_tables.dose_rows.count()
    assert out.where(F.lower("patient_age").isin("na", "")).count() == 0


def _interval_reference(acc_pdf, min_days):
    out = {}
    acc_pdf = acc_pdf.sort_values(["patient_id", "vaccine_code", "dose_date", "record_id"])
    for _, grp in acc_pdf.groupby(["patient_id", "vaccine_code"], sort=False):
        prev = None
        for r in grp.itertuples():
            if prev is not None:
                gap = (r.dose_date - prev).days
                out[r.record_id] = (prev, gap, "same day" if gap == 0 else ("too close" if gap < min_days else None))
            prev = r.dose_date
    return out


def _facility_load_by_hand(cleaned: pd.DataFrame) -> list[tuple]:
    """Weekly facility counts computed row by row in plain Python."""
    cells: dict[tuple, list[int]] = {}
    for r in cleaned.itertuples(index=False):
        fid = None if r.facility_id is None else r.facility_id.strip()
        if r.reject_reason is not None or not fid:
            continue
        day = pd.Timestamp(r.dose_date).date()
        week = day - pd.Timedelta(days=day.weekday())
        c = cells.setdefault((fid, r.municipality_code, week), [0, 0, 0])
        c[0] += 1
        c[1] += r.residence_code is not None and r.residence_code != r.municipality_code
        c[2] += r.residence_code is None
    rows = []
    for (fid, mun, week), (n, out, unknown) in cells.items():
        rank = 1 + sum(1 for (_, _, w), v in cells.items() if w == week and v[1] > out)
        rows.append((fid, mun, week, n, out, unknown, round(out / n, 12), rank))
    return sorted(rows, key=repr)


def _facility_rows(df: pd.DataFrame) -> list[tuple]:
    return sorted(
        ((r.facility_id, r.municipality_code, r.week, r.doses, r.outside_doses, r.unknown_residence,
          round(r.outside_share, 12), r.outside_rank) for r in df.itertuples(index=False)),
        key=repr,
    )
