"""Why rows of the reconciliation diverge."""

from decimal import Decimal

from folhacheck import jobs
from folhacheck.operators.reconcile import DIVERGENT
from folhacheck.plans.reconciliation import explain_divergent_rows


def test_details_name_missing_values_before_different_ones(spark):
    d = Decimal
    cases = [(("001", "A", d("1.00")), ("002", "A", d("1.02")), "Divergente (financeira, valor)"),
             (("001", "A", d("1.00")), ("001", "B", d("1.01")), "Divergente (contrato)"),
             (("001", None, d("1.00")), (None, "B", None), "Consignado sem (contrato)"),
             (("001", "", d("1.00")), (None, "B", None), "eSocial sem (financeira, valor)")]
    rows = [(i, "e", "k", a[0], e[0], a[1], e[1], a[2], e[2], DIVERGENT) for i, (a, e, _) in enumerate(cases)]
    rows.append((9, "e", "k", None, None, None, None, None, None, "OK"))
    df = spark.createDataFrame(rows, "EventId long, EntityCode string, BusinessKey string, A_Financeira string, E_Financeira string, "
                                     "A_Contrato string, E_Contrato string, A_Parcela decimal(15,2), E_Parcela decimal(15,2), Status string")
    assert {r.EventId: r.Detalhe for r in explain_divergent_rows(df).collect()} == {i: c[2] for i, c in enumerate(cases)}


def test_every_divergent_row_has_a_reason(spark, sf001):
    rows = jobs.explain_divergent_rows(spark, sf001).collect()
    assert rows and all("()" not in r.Detalhe for r in rows)
