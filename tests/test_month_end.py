"""Resubmission of rejected events, respelled declarations, and the laws of the month-end reports."""

import re
from collections import defaultdict

import pytest

from folhacheck import jobs

from .test_reconciliation_bruteforce import parse, table


def test_respelled_declarations_equal_brute_force(spark, sf001):
    got = sorted(map(tuple, jobs.respelled_declarations(spark, sf001).collect()))
    key = lambda t: (t or "").strip(" ").upper()
    loans = defaultdict(list)
    for r in table(sf001, "worker_credit"):
        if (r["Year"], r["Month"]) == (2025, 1):
            loans[key(r["Matricula"]), key(r["Contrato"])].append(r)
    want = set()
    for d in jobs.declarations_without_loan(spark, sf001).collect():
        if key(d.BusinessKey) and key(d.Contrato):
            for r in loans[key(d.BusinessKey), key(d.Contrato)]:
                a, b = d.BusinessKey != r["Matricula"], d.Contrato != r["Contrato"]
                want.add((d.EventId, r["Id"], d.BusinessKey, d.Contrato, r["Matricula"], r["Contrato"], "both" if a and b else "matricula" if a else "contrato"))
    assert got == sorted(want) and got


def test_forecast_never_rises(spark, sf001):
    months = defaultdict(list)
    for r in jobs.instalment_forecast(spark, sf001).collect():
        months[r.MainEntityCode, r.Lender].append((r.Year * 12 + r.Month, r.Loans, r.Workers))
    for rows in months.values():
        rows.sort()
        assert rows[0][0] == 2025 * 12 + 2 and all(a[1] >= b[1] and a[0] + 1 == b[0] and a[2] <= a[1] for a, b in zip(rows, rows[1:]))
