"""Nowcasts, silent months, overdue doses, completion and areas against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from vaxcover.operators import areas, follow_up

DOSES = "record_id string, patient_id string, municipality_code string, residence_code string, vaccine_code string, dose_number string, dose_date date"
SCHEDULE = "vaccine_code string, doses_in_schedule int"
END = dt.date(2025, 12, 31)


@pytest.fixture(scope="module")
def doses():
    rng = random.Random(5)
    return [(f"r{i}", f"p{rng.randrange(250)}", f"m{rng.randrange(6)}", rng.choice(["m0", "m1", "m2", None]), rng.choice(["V1", "V2"]),
             rng.choice(["1", "1", "2", "3", "unica", "reforco", None]), dt.date(2020, 1, 1) + dt.timedelta(rng.randrange(2250))) for i in range(900)]


def test_nowcast_equals_a_plain_triangle(spark, doses):
    rng = random.Random(6)
    months = {r[0]: (r[6].year * 12 + r[6].month - 1, r[6].year * 12 + r[6].month - 1 + int(rng.expovariate(0.5)) - rng.randrange(2)) for r in doses}
    now = 2025 * 12 + 7
    known = [r for r in doses if months[r[0]][1] <= now]
    arrivals = [(k, dt.datetime(m // 12, m % 12 + 1, 3)) for k, (_, m) in months.items()]
    count = defaultdict(int)
    for r in known:
        m, came = months[r[0]]
        if m <= now:
            for d in range(max(came - m, 0), 100):
                count[m, d] += 1
    factor = []
    for d in range(90):
        old = [m for m in range(2020 * 12, now + 1) if m <= now - d - 1]
        below = sum(count[m, d] for m in old)
        factor.append(sum(count[m, d + 1] for m in old) / below if below else 1)
    found = follow_up.nowcast_doses(spark.createDataFrame(known, DOSES), spark.createDataFrame(arrivals, "record_id string, arrived_at timestamp"), dt.date(2025, 8, 1)).collect()
    assert sum(r.doses for r in found) == sum(months[r[0]][0] <= now for r in known) > 500
    for r in found:
        share = 1 / math.prod(factor[now - (r.month.year * 12 + r.month.month - 1):])
        assert r.completeness == pytest.approx(share) and r.expected == pytest.approx(max(r.doses, r.doses / share))
    assert min(r.completeness for r in found) < 0.9


def test_gaps_cover_all_silent_months(spark, doses):
    places = [f"m{i}" for i in range(8)]
    found = follow_up.reporting_gaps(spark.createDataFrame(doses, DOSES), spark.createDataFrame([(p,) for p in places], "municipality_code string")).collect()
    silent = defaultdict(set)
    for r in found:
        first, last = (d.year * 12 + d.month - 1 for d in (r.first_month, r.last_month))
        assert last - first + 1 == r.months and not silent[r.municipality_code] & set(range(first - 1, last + 2))
        silent[r.municipality_code] |= set(range(first, last + 1))
    heard = {(r[2], r[6].year * 12 + r[6].month - 1) for r in doses}
    for p in places:
        assert silent[p] == {m for m in range(2020 * 12, 2026 * 12) if (p, m) not in heard}
    assert [r.months for r in found if r.municipality_code == "m7"] == [72]


def people(doses):
    groups = defaultdict(list)
    for r in doses:
        if r[4] == "V2" and r[6] <= END:
            groups[r[1]].append(r)
    return groups


def is_final(r):
    return r[5] in ("unica", "reforco", "3")


def test_overdue_people(spark, doses):
    want = set()
    for person, rows in people(doses).items():
        numbers, last = [int(r[5]) for r in rows if r[5] in ("1", "2", "3")], max(rows, key=lambda r: (r[6], r[0]))
        if numbers and not any(map(is_final, rows)) and (END - last[6]).days > 90:
            want.add((person, "V2", last[3], max(numbers) + 1, last[6], (END - last[6]).days))
    schedule = spark.createDataFrame([("V1", 1), ("V2", 3)], SCHEDULE)
    assert {tuple(r) for r in follow_up.overdue_doses(spark.createDataFrame(doses, DOSES), schedule, END).collect()} == want and len(want) > 20


def test_completion_counts_people_still_on_their_way(spark, doses):
    times = defaultdict(list)
    state = {"m0": "AA", "m1": "AA", "m2": "BB"}
    for rows in people(doses).values():
        first = [r for r in rows if r[5] == "1"]
        if first:
            day = min(r[6] for r in first)
            begun = max((r for r in first if r[6] == day), key=lambda r: r[0])
            ends = [r[6] for r in rows if is_final(r)]
            times[state.get(begun[3])].append((max(0, ((min(ends) if ends else END) - day).days), bool(ends)))
    want = {}
    for uf, spans in times.items():
        going_on = 1.0
        for days in sorted({d for d, done in spans if done}):
            risk, completed = sum(d >= days for d, _ in spans), sum(s == (days, True) for s in spans)
            going_on *= 1 - completed / risk
            want[uf, days] = (risk, completed, pytest.approx(1 - going_on, abs=1e-9))
    places = spark.createDataFrame([*state.items()], "municipality_code string, uf string")
    found = follow_up.completion_times(spark.createDataFrame(doses, DOSES), spark.createDataFrame([("V1", 1), ("V2", 3)], SCHEDULE), places, END)
    assert {(r.uf, r.days): (r.at_risk, r.completed, r.share) for r in found.collect()} == want and len(want) > 10


def apart(a, b):
    (p, q), (r, s) = ((math.radians(x) for x in c) for c in (a, b))
    return math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2


def test_areas_equal_brute_force_on_the_sphere(spark):
    rng = random.Random(9)
    at = {f"c{i:02d}": (rng.gauss(-10, 3), rng.gauss(-50, 3)) for i in range(45)}
    # places with equal coordinates, far ones, and neighbours across the date line
    at |= {"d1": (5.0, 5.0), "d2": (5.0, 5.0), "d3": (5.0, 5.0), "d4": (5.0, 5.0), "e1": (60.0, 179.9), "e2": (60.0, -179.9), "e3": (-85.0, 10.0)}
    near = {a: sorted((b for b in at if b != a), key=lambda b: (apart(at[a], at[b]), b))[:3] for a in at}
    places = spark.createDataFrame([(k, *v) for k, v in at.items()], "municipality_code string, latitude double, longitude double")
    assert {(r.a, r.b) for r in areas.nearest_places(places, 3).collect()} == {(a, b) for a in at for b in near[a]}
    low = {(p, v): rng.random() < 0.7 for p in at for v in ("V1", "V2")}
    rows = [(p, 2024, v, 100 + i, i, i / (100 + i), None if i % 17 == 0 else not x) for i, ((p, v), x) in enumerate(low.items())]
    found = areas.low_coverage_areas(spark.createDataFrame(
        rows, "municipality_code string, ano int, vaccine_code string, population long, completed long, coverage double, goal_met boolean"), places).collect()
    below = {(r[0], r[2]): r for r in rows if r[6] is False}
    label = {k: k[0] for k in below}
    for _ in at:
        for p, v in below:
            for q in at:
                if (q, v) in below and (q in near[p] or p in near[q]):
                    label[p, v] = label[q, v] = min(label[p, v], label[q, v])
    assert {(r.municipality_code, r.vaccine_code): r.area for r in found} == label
    for r in found:
        area = [row for k, row in below.items() if k[1] == r.vaccine_code and label[k] == r.area]
        assert (r.municipalities, r.population, r.completed) == (len(area), sum(x[3] for x in area), sum(x[4] for x in area))


@pytest.mark.parametrize("km, k", [(250, 4), (0, 3), (30000, 5)])
def test_bases_are_chosen_as_one_by_one_search_does(spark, km, k):
    rng = random.Random(11)
    at = {f"c{i:02d}": (rng.gauss(-10, 3), rng.gauss(-50, 3)) for i in range(40)} | {"e1": (60.0, 179.9), "e2": (60.0, -179.9), "f1": (5.0, 5.0), "f2": (5.0, 5.0)}
    near = {a: {b for b in at if 2 * 6371 * math.asin(math.sqrt(apart(at[a], at[b]))) <= km} for a in at}
    # equal needs, places without a population, with more completed than people, and without a row
    rows = [(p, v, None if i % 9 == 0 else 100 * rng.randrange(1, 4), rng.choice([0, 0, 50, 400])) for i, p in enumerate(at) for v in ("V1", "V2") if i % 7] + [("c00", "V3", 10, 10)]
    want = []
    for v in ("V1", "V2"):
        left = {r[0]: r[2] - r[3] for r in rows if r[1] == v and r[2] and r[2] > r[3]}
        for position in range(1, k + 1):
            gain, base = min((-sum(left.get(q, 0) for q in near[p]), p) for p in at)
            if gain:
                want.append((v, position, base, f"name {base}", "AA", len(near[base] & left.keys()), -gain))
                left = {p: n for p, n in left.items() if p not in near[base]}
    places = spark.createDataFrame([(p, *c, f"name {p}", "AA") for p, c in at.items()], "municipality_code string, latitude double, longitude double, name string, uf string")
    found = areas.campaign_bases(spark.createDataFrame(rows, "municipality_code string, vaccine_code string, population long, completed long"), places, k, km)
    assert sorted(map(tuple, found.collect())) == want and want
