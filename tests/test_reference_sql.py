"""Each job with a plain-SQL statement of its result returns the same rows as
that statement run on an independent SQL engine over the same tables."""

import pytest

from folhacheck import jobs
from folhacheck.plans import reference_sql

from .helpers import duck, rows_of, sql_rows

EXACT = [n for n in reference_sql.names() if n != "approx_workers_per_entity_month"]


@pytest.mark.parametrize("name", EXACT)
def test_job_matches_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    got = rows_of(df)
    want = sql_rows(duck(sf001), reference_sql.load(name), df.columns)
    assert len(got) == len(want)
    assert got == want


def test_approx_workers_within_tolerance(spark, sf001):
    df = jobs.approx_workers_per_entity_month(spark, sf001)
    got = {r[:3]: r[3] for r in df.collect()}
    want = {r[:3]: r[3] for r in duck(sf001).execute(reference_sql.load("approx_workers_per_entity_month")).fetchall()}
    assert got.keys() == want.keys()
    for k, exact in want.items():
        assert abs(got[k] - exact) <= max(1, 0.05 * exact)


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    """Each reported percentile is a value of its group whose rank lies within
    1% of the group size of the exact rank; row counts are exact."""
    df = jobs.approx_instalment_quantiles(spark, sf001)
    got = {tuple(r[:3]): r for r in df.collect()}
    sql = """SELECT IfConcessoraCodigo, "Year", "Month", list(ValorParcela ORDER BY ValorParcela)
             FROM (SELECT *, row_number() OVER (PARTITION BY MainEntityCode, Cpf, "Year", "Month", Contrato
                                                ORDER BY Id) AS rn FROM worker_credit) q
             WHERE rn = 1 AND ValorParcela IS NOT NULL GROUP BY 1, 2, 3"""
    want = {tuple(r[:3]): r[3] for r in duck(sf001).execute(sql).fetchall()}
    assert got.keys() == want.keys()
    for k, values in want.items():
        n = len(values)
        assert got[k].Rows == n
        for q, v in ((0.5, got[k].P50), (0.9, got[k].P90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (k, q, v)
            exact = q * n
            assert min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n) + 1
