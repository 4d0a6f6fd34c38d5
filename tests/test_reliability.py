"""The estimated reliability of sources against a plain computation, on made-up reports."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest

from concord.plans.reliability import CODES, source_reliability

REPORTS = "participant_id string, ethnicity_code string, source string, source_date date"


def _plain(rows: list, rounds: int) -> dict:
    people: dict = {}
    for person, code, source, _ in set(rows):
        if code in CODES and source:
            people.setdefault(person, []).append((source, code))
    weights = {p: {t: Counter(c for _, c in r)[t] / len(r) for t in CODES} for p, r in people.items()}
    sources = {s for r in people.values() for s, _ in r}
    for _ in range(rounds):
        share = {t: sum(w[t] for w in weights.values()) / len(weights) for t in CODES}
        rates = {}
        for s in sources:
            for t in CODES:
                sums = dict.fromkeys(CODES, 0.0)
                for p, reports in people.items():
                    for source, c in reports:
                        if source == s:
                            sums[c] += weights[p][t]
                for c in CODES:
                    rates[s, t, c] = (1 + sums[c]) / (len(CODES) + sum(sums.values()))
        for p, reports in people.items():
            new = {t: share[t] * math.prod(rates[s, t, c] for s, c in reports) for t in CODES}
            weights[p] = {t: w / sum(new.values()) for t, w in new.items()}
    return rates


def test_rates_equal_a_plain_computation(spark, tmp_path):
    draw = random.Random(4)
    rows = []
    for person in range(40):
        true = draw.choice("AAABH")
        for day in range(draw.randrange(1, 7)):
            source = draw.choice(["dams", "hes_apc", "hes_op"])
            code = draw.choice("ABHZ") if source == "hes_op" and draw.random() < .5 else true
            rows.append((f"p{person}", code, source, dt.date(2001, 1, 1 + day)))
    rows += [("p0", "A", None, dt.date(2001, 1, 1)), ("p99", "S", "dams", dt.date(2001, 1, 1))]
    decoded = spark.createDataFrame(rows, REPORTS)
    got = {tuple(r[:3]): r[3] for r in source_reliability(decoded, str(tmp_path / "w")).collect()}
    assert len(got) == 3 * 225 and got == pytest.approx(_plain(rows, 10), abs=1e-9)
    assert got["dams", "A", "A"] > got["hes_op", "A", "A"]


def test_without_usable_reports_there_is_nothing_to_estimate(spark, tmp_path):
    decoded = spark.createDataFrame([("p1", "S", "dams", None)], REPORTS)
    assert source_reliability(decoded, str(tmp_path / "w")).count() == 0
