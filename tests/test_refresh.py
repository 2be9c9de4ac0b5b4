"""The stored coverage fact after new, corrected and repeated records, and after a stop."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from vaxcover.operators import cleaning
from vaxcover.plans import refresh
from vaxcover.plans.context import DoseInputs
from vaxcover.runtime import Tables, checkpointed
from vaxcover.sources import trusted_store
from vaxcover.sources.zones import read_zone

KEY = ["municipality_code", "ano", "vaccine_code", "age_min"]


def cells(fact):
    return {tuple(r[c] for c in KEY): tuple(r[c] for c in ("doses", "population", "coverage", "age_max", "above_one")) for r in fact.collect()}


def files(root):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


@pytest.fixture(scope="module")
def whole(spark, small):
    return cells(DoseInputs(spark, small).fact)


@pytest.fixture(scope="module")
def tables(spark, small):
    t = Tables(spark, small)
    return t.municipalities, t.vaccine_schedule, t.age_population


@pytest.fixture(scope="module")
def cleaned(spark, small):
    t = Tables(spark, small)
    return checkpointed(trusted_store.clean_batch(t.dose_rows, cleaning.CleaningLookups.build(t.dose_rows, t.municipalities, t.vaccine_schedule)))


@pytest.mark.parametrize("cutoff", ["2023-06-01 00:00:00+00:00", "1999-01-01 00:00:00+00:00", "2099-01-01 00:00:00+00:00"])
def test_the_refreshed_fact_equals_one_built_anew(spark, small, scratch, whole, tmp_path_factory, cutoff):
    found = refresh.refresh_coverage(spark, small, cutoff, scratch).collect()
    assert cells(read_zone(spark, scratch, *refresh.FACT)) == whole
    early = tmp_path_factory.mktemp("early")
    for name in ("municipalities", "vaccine_schedule", "age_population"):
        os.symlink(f"{small}/{name}.parquet", early / f"{name}.parquet")
    Tables(spark, small).dose_rows.where(F.col("ingested_at") < F.lit(cutoff).cast("timestamp")).write.parquet(f"{early}/dose_rows.parquet")
    before = cells(DoseInputs(spark, str(early)).fact)
    want = {}
    for key in before.keys() | whole.keys():
        old, new = before.get(key, (0, None))[0], whole.get(key, (0, None))[0]
        if old != new:
            people = (whole.get(key) or before[key])[1]
            want[key] = (old, new, people, old / people if people else None, new / people if people else None)
    assert {tuple(r[:4]): tuple(r[4:]) for r in found} == want and len(found) == len(want)
    assert bool(want) == (cutoff < "2099")


def test_a_repeated_batch_writes_nothing_and_a_correction_only_its_years(spark, scratch, tables, cleaned):
    given = cleaned.where("reject_reason is null and ano = 2022 and age between 20 and 30").limit(1)
    # made up: the same dose, first dated before all years of the fact
    strange = given.withColumns({"record_id": F.lit("strange"), "ano": F.lit(2001)})
    refresh.refresh_fact(cleaned.union(strange), *tables, scratch)
    before = files(f"{scratch}/refined")
    assert refresh.refresh_fact(cleaned, *tables, scratch).count() == 0 and files(f"{scratch}/refined") == before
    later = F.col("version").withField("ingested_at", F.lit("2099-01-01").cast("timestamp"))
    moved = refresh.refresh_fact(checkpointed(strange.withColumns({"ano": F.lit(2022), "version": later})), *tables, scratch).collect()
    assert sorted((r.ano, r.doses_after - r.doses_before) for r in moved) == [(2001, -1), (2022, 1)]
    assert {p.split("ano=")[1][:4] for p in before.keys() ^ files(f"{scratch}/refined").keys()} == {"2001", "2022"}
    assert read_zone(spark, scratch, *refresh.FACT).where("ano = 2001").count() == 0


def test_a_rerun_after_a_stop_ends_with_the_same_fact(spark, scratch, tables, cleaned, whole, monkeypatch):
    refresh.refresh_fact(cleaned.where("record_id < '8'"), *tables, scratch)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "write_zone", stop)  # the doses are merged by then, the fact isn't written
        with pytest.raises(InterruptedError):
            refresh.refresh_fact(cleaned, *tables, scratch)
    assert cells(read_zone(spark, scratch, *refresh.FACT)) != whole
    assert refresh.refresh_fact(cleaned, *tables, scratch).count() > 0
    assert cells(read_zone(spark, scratch, *refresh.FACT)) == whole
