"""Stays in port, decisions around departures and near spellings against brute force, on made-up rows."""

import random
from decimal import Decimal

from msgflow.plans import corrections
from msgflow.plans.corrections import near_numbers
from msgflow.plans.voyages import decisions_around, unit_changes


def test_weight_of_overlapping_stays(spark):
    rng = random.Random(5)
    stays = {}
    for _ in range(300):  # one unit is declared for very many stays, short and long ones
        start = rng.randrange(400)
        stays["busy", start, start + rng.choice([1, 2, 7, 64, 300, 5_000_000_000])] = Decimal(rng.randrange(5))
    for n in range(30):
        start = rng.randrange(1, 50)
        stays[None if n % 7 == 0 else f"u{n % 10}", start, start + rng.randrange(1, 30)] = Decimal(n)
    rows = [((unit,), start, end, weight) for (unit, start, end), weight in stays.items()]
    found = unit_changes(spark.createDataFrame(rows, "unit struct<name: string>, start long, end long, weight decimal(38,2)")).collect()

    def held(unit, minute):
        covering = [w for (u, a, b), w in stays.items() if u == unit and a <= minute < b]
        return (len(covering) > 0, max(covering, default=Decimal(0)))

    expected = set()
    for unit, minute in {(u, m) for u, a, b in stays for m in (a, b)}:
        now, before = held(unit, minute), held(unit, minute - 1)
        expected.add((unit, minute, now[0] - before[0], now[1] - before[1]))
    changed = lambda rows: sorted((r for r in rows if r[2] or r[3]), key=str)
    assert changed((r.unit.name, r.minute, r.units, r.weight) for r in found) == changed(expected)


def test_decisions_before_and_after(spark):
    rng, day = random.Random(3), 86_400_000_000
    times = [d * day + t for d in (0, 1, 2, 5) for t in (0, 1, 2, day - 1)]
    decisions = [(rng.choice("ab"), rng.choice(times), rng.random() < 0.6) for _ in range(14)] + [("b", times[3], False), ("b", times[3], True)]
    asked = [(number, at) for number in "abc" for at in times]
    found = decisions_around(spark.createDataFrame(asked, "number string, at long"), spark.createDataFrame(decisions, "number string, at long, refused boolean"))
    expected = []
    for number, at in asked:
        mine = [(t, refused) for n, t, refused in decisions if n == number]
        expected.append((number, at, max((m for m in mine if m[0] <= at), default=None), min((t for t, refused in mine if t > at and not refused), default=None)))
    assert sorted(((r.number, r.at, r.last and tuple(r.last), r.approved_at) for r in found.collect()), key=str) == sorted(expected, key=str)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_spellings(spark):
    rng = random.Random(1)
    short = ["".join(rng.choice("AB\n") for _ in range(rng.randrange(5))) for _ in range(24)]
    long = ["AB" * 30 + end for end in ("", "A", "AB", "ABA", "ABAB", "BBAB", "ABABAB")] + ["B" + "AB" * 30, "A" + "AB" * 32, "X" * 200, "X" * 201]
    numbers = sorted({(a, rng.choice(short)) for a in short + long + short} | {(rng.choice(short), b) for b in long})
    table = spark.createDataFrame(numbers, "container string, certificate string")
    found = near_numbers(table, table).collect()
    expected = {(a, b, distance(a[0], b[0]) + distance(a[1], b[1])) for a in numbers for b in numbers}
    assert sorted((tuple(r.wanted), tuple(r.offered), r.mistakes) for r in found) == sorted(e for e in expected if e[2] <= 1)


def test_search_for_certificates_parses_messages_once(spark, sf001):
    plan = corrections.suggest_certificates(spark, sf001)._jdf.queryExecution().toString()
    assert "from_json" not in plan and "LeftSemi" in plan
