"""Plain-Python reference of the dose cleaning rules, used to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

import pandas as pd

SPACE = "[\t\n\x0b\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
EDGE = re.compile(f"^{SPACE}+|{SPACE}+$")
COLUMNS = [
    "record_id", "patient_id", "patient_age", "patient_birth_date", "patient_sex", "patient_race_code",
    "patient_municipality_code", "facility_id", "facility_municipality_code", "vaccine_code", "vaccine_name",
    "dose_description", "application_date", "lot", "manufacturer", "source_system", "ano", "source_key", "ingested_at",
]


def none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT else v


def trim(v):
    return None if v is None else EDGE.sub("", v)


def fold(v):
    if v is None:
        return None
    d = unicodedata.normalize("NFKD", v)
    kept = "".join(c for c in d if not unicodedata.category(c).startswith("M"))
    return " ".join(kept.lower().split())


def version(row):
    rest = [c for c in COLUMNS if c not in ("ingested_at", "source_key")]
    fields = [row["ingested_at"], row["source_key"]] + [None if row[c] is None else str(row[c]) for c in rest]
    return tuple((0,) if f is None else (1, f) for f in fields)


def latest_versions(rows: list[dict]) -> dict[str, dict]:
    best: dict[str, dict] = {}
    for r in rows:
        cur = best.get(r["record_id"])
        if cur is None or version(r) > version(cur):
            best[r["record_id"]] = r
    return best


def standardize(raw, codes: set[str]):
    t = trim(raw)
    cand = None if t is None else re.sub(r"\.0$", "", t)
    if cand is None or cand == "":
        return None, "missing"
    if re.fullmatch(r"[0-9]{7}", cand):
        return (cand, None) if cand in codes else (None, "unknown")
    if re.fullmatch(r"[0-9]{6}", cand):
        hits = [c for c in codes if c.startswith(cand)]
        return (hits[0], None) if len(hits) == 1 else (None, "unknown")
    return None, "malformed"


def parse_date(raw):
    t = trim(raw)
    if t is None:
        return None
    for pattern, fmt in ((r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"), (r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y")):
        if re.fullmatch(pattern, t):
            try:
                return dt.datetime.strptime(t, fmt).date()
            except ValueError:
                return None
    return None


def dose_number(raw):
    f = fold(raw)
    if f is None:
        return None
    m = re.fullmatch(r"([0-9]+)[ao]? ?dose", f) or re.fullmatch(r"d([0-9]+)", f)
    if m:
        return m.group(1)
    if f == "dose unica":
        return "unica"
    if "reforco" in f:
        return "reforco"
    return None


def resolve_vaccine(code, name, schedule: pd.DataFrame):
    codes = set(schedule["vaccine_code"])
    up = None if code is None else trim(code).upper()
    if up in codes:
        return up
    folded = fold(name)
    hits = sorted(schedule.loc[schedule["vaccine_name"].map(fold) == folded, "vaccine_code"]) if folded is not None else []
    return hits[0] if hits else None


def trusted(dose_rows: pd.DataFrame, municipalities: pd.DataFrame, schedule: pd.DataFrame) -> pd.DataFrame:
    rows = [{k: none(v) for k, v in r.items()} for r in dose_rows.to_dict("records")]
    codes = set(municipalities["municipality_code"])
    out = []
    for r in latest_versions(rows).values():
        fac, _ = standardize(r["facility_municipality_code"], codes)
        res, _ = standardize(r["patient_municipality_code"], codes)
        day = parse_date(r["application_date"])
        vac = resolve_vaccine(r["vaccine_code"], r["vaccine_name"], schedule)
        t = trim(r["patient_age"])
        age = int(t) if t is not None and re.fullmatch(r"[0-9]{1,9}", t) and 0 <= int(t) <= 130 else None
        sex = None if r["patient_sex"] is None else trim(r["patient_sex"]).upper()
        raw_fac = trim(r["facility_municipality_code"])
        if raw_fac is None or raw_fac == "":
            reason = "missing_code"
        elif fac is None:
            reason = "unknown_code"
        elif day is None:
            reason = "bad_date"
        elif vac is None:
            reason = "unknown_vaccine"
        else:
            reason = None
        out.append({
            "record_id": r["record_id"], "patient_id": r["patient_id"], "municipality_code": fac,
            "residence_code": res, "dose_date": day, "ano": day.year if day else r["ano"], "vaccine_code": vac,
            "dose_number": dose_number(r["dose_description"]), "age": age,
            "sex": sex if sex in ("M", "F", "I") else None, "reject_reason": reason,
        })
    return pd.DataFrame(out)


def population_by_band(age_population: pd.DataFrame, municipalities: pd.DataFrame) -> pd.DataFrame:
    codes = set(municipalities["municipality_code"])
    rows = []
    for r in age_population.to_dict("records"):
        r = {k: none(v) for k, v in r.items()}
        code, _ = standardize(r["municipality_code"], codes)
        if code is not None:
            rows.append((code, r["ano"], r["age_min"], r["age_max"], r["population"]))
    kept = {row for row in rows if row[4] is not None}
    out: dict[tuple, list] = {}
    for code, ano, amin, amax, pop in kept:
        cell = out.setdefault((code, ano, amin), [None, 0])
        if amax is not None and (cell[0] is None or amax > cell[0]):
            cell[0] = amax
        cell[1] += pop
    return pd.DataFrame([(k[0], k[1], k[2], v[0], v[1]) for k, v in out.items()],
                        columns=["municipality_code", "ano", "age_min", "age_max", "population"])


def band_of(age, bands):
    if age is None:
        return None
    hits = [b for b in bands if b[0] <= age and (b[1] is None or age <= b[1])]
    return max(hits, key=lambda b: (b[0], -b[1] if b[1] is not None else -10**9)) if hits else None


def vaccine_target_coverage(trusted_df, pop_band, age_population, schedule, first=2020, last=2025):
    bands = {(none(a), none(b)) for a, b in zip(age_population["age_min"], age_population["age_max"])}
    sched = {r["vaccine_code"]: {k: none(v) for k, v in r.items()} for r in schedule.to_dict("records")}

    def target(vac, amin, amax):
        s = sched[vac]
        return amin >= s["target_age_min"] and (s["target_age_max"] is None or (amax is not None and amax <= s["target_age_max"]))

    completed: dict[tuple, int] = {}
    for r in trusted_df.to_dict("records"):
        r = {k: none(v) for k, v in r.items()}
        if r["reject_reason"] is not None:
            continue
        band = band_of(r["age"], bands)
        if band is None or not target(r["vaccine_code"], *band):
            continue
        n = sched[r["vaccine_code"]]["doses_in_schedule"]
        if r["dose_number"] == str(n) or (n == 1 and r["dose_number"] == "unica"):
            key = (r["municipality_code"], r["dose_date"].year, r["vaccine_code"])
            completed[key] = completed.get(key, 0) + 1
    pops: dict[tuple, int] = {}
    for r in pop_band.to_dict("records"):
        r = {k: none(v) for k, v in r.items()}
        for vac in sched:
            if first <= r["ano"] <= last and target(vac, r["age_min"], r["age_max"]):
                key = (r["municipality_code"], r["ano"], vac)
                pops[key] = pops.get(key, 0) + r["population"]
    out = []
    for code in set(pop_band["municipality_code"]):
        for ano in range(first, last + 1):
            for vac in sched:
                pop = pops.get((code, ano, vac))
                done = completed.get((code, ano, vac), 0)
                cov = None if not pop else done / pop
                met = None if cov is None else cov >= sched[vac]["coverage_goal"]
                out.append((code, ano, vac, pop, done, cov, met))
    return pd.DataFrame(out, columns=["municipality_code", "ano", "vaccine_code", "population", "completed", "coverage",
                                      "goal_met"])
