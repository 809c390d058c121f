"""Reconciliation on small made-up tables: one loan per status rule, odd rows
(null contract, unregistered establishment, malformed document, declaration
without loan), and the job that writes results and sets bad documents aside.

Every name, number and document below is made up for the test.
"""

import datetime as dt
import os
import re
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from folhacheck.plans import reconciliation as Rc

from .helpers import rows_of, shuffled_bytes

T0 = dt.datetime(2025, 2, 5, 10, 0, 0)
EST = "12345000199"          # establishment number as the loans store it (no leading zeros)
EST_PADDED = "000" + EST     # as registration events store it


def pay_doc(cpf, matricula, items):
    """Pay document; ``items`` are (rubric, amount, lender, contract)."""
    body = "".join(
        f"<itensRemun><codRubr>{r}</codRubr><vrRubr>{v}</vrRubr>"
        f"<descFolha><tpDesc>1</tpDesc><instFinanc>{f}</instFinanc><nrDoc>{c}</nrDoc></descFolha></itensRemun>"
        for r, v, f, c in items)
    return (f"<eSocial><evtRemun><ideTrabalhador><cpfTrab>{cpf}</cpfTrab></ideTrabalhador><dmDev><infoPerApur>"
            f"<ideEstabLot><nrInsc>{EST_PADDED}</nrInsc><remunPerApur><matricula>{matricula}</matricula>{body}"
            f"</remunPerApur></ideEstabLot></infoPerApur></dmDev></evtRemun></eSocial>")


def termination_doc(matricula, transfer=False, items=()):
    succ = "<sucessaoVinc><tpInsc>1</tpInsc><nrInsc>99999999000100</nrInsc></sucessaoVinc>" if transfer else ""
    det = "".join(
        f"<detVerbas><codRubr>{r}</codRubr><vrRubr>{v}</vrRubr>"
        f"<descFolha><instFinanc>{f}</instFinanc><nrDoc>{c}</nrDoc></descFolha></detVerbas>"
        for r, v, f, c in items)
    verbas = (f"<verbasResc><dmDev><infoPerApur><ideEstabLot><nrInsc>{EST_PADDED}</nrInsc>{det}</ideEstabLot>"
              f"</infoPerApur></dmDev></verbasResc>") if items else ""
    return (f"<eSocial><evtDeslig><ideVinculo><cpfTrab>1</cpfTrab><matricula>{matricula}</matricula></ideVinculo>"
            f"<infoDeslig>{succ}{verbas}</infoDeslig></evtDeslig></eSocial>")


def fund_doc(matricula, credits):
    c = "".join(f"<eConsignado><instFinanc>{f}</instFinanc><nrContrato>{n}</nrContrato>"
                f"<vreConsignado>{v}</vreConsignado></eConsignado>" for f, n, v in credits)
    return (f'<eSocial xmlns="http://example.invalid/evtBasesFGTS"><evtBasesFGTS><ideTrabalhador><cpfTrab>1'
            f"</cpfTrab></ideTrabalhador><infoFGTS><ideEstab><nrInsc>{EST_PADDED}</nrInsc><ideLotacao><infoTrabFGTS>"
            f"<matricula>{matricula}</matricula>{c}</infoTrabFGTS></ideLotacao></ideEstab></infoFGTS>"
            f"</evtBasesFGTS></eSocial>")


LOAN_SCHEMA = ("Id long, MainEntityCode string, Year int, Month int, Competencia string, IfConcessoraCodigo int, "
               "Contrato string, Cpf string, Matricula string, NomeTrabalhador string, "
               "NumeroInscricaoEstabelecimento string, Rubrica string, ValorParcela decimal(15,2)")
EVENT_SCHEMA = ("Id long, EventTypeEnum int, EventStatusEnum int, EntityCode string, BusinessKey string, "
                "RelatedYear int, RelatedMonth int, ClientReceivedDate timestamp, LegalEntityDocument string")


def loan(i, mat, contract, lender, value, est=EST, year=2025, month=1):
    return (i, "HQ", year, month, f"{month:02d}/{year}", lender, contract, "123", mat, f"Worker {i}", est, "16965",
            Decimal(value))


@pytest.fixture(scope="module")
def tables(spark):
    loans = spark.createDataFrame([
        loan(1, "M1", "C1", 1, "100.00"),     # OK
        loan(2, "M2", "C2", 1, "100.00"),     # declared less: loan larger
        loan(3, "M3", "C3", 1, "100.00"),     # declared more
        loan(4, "M4", "C4", 2, "100.00"),     # other lender declared
        loan(5, "M5", "C5", 1, "100.00"),     # no declaration, terminated 11/2024 and 12/2024
        loan(6, "M6", "C6", 1, "100.00"),     # no declaration at all
        loan(7, "M7", "C7", 1, "100.00"),     # transfer termination in the period
        loan(8, "M8", None, 1, "100.00"),     # null contract never matches
        loan(10, "M10", "C10", 1, "100.00"),  # its document is malformed
        loan(11, "M11", "C11", 1, "100.00", est="777"),  # establishment not registered: dropped
        loan(12, "M12", "C12", 1, "50.00"),   # declared within one cent
        loan(13, "M1", "C1", 1, "100.00", year=2024, month=12),  # previous period, declared 1.00
    ], LOAN_SCHEMA)
    ev = [
        (100, 1, 6, "OTHER", EST, None, None, T0 - dt.timedelta(days=30), "12345000"),   # older registration, raw key
        (101, 1, 6, "E1", EST_PADDED, None, None, T0, "12345000"),                       # latest registration
        (102, 1, 7, "E9", EST_PADDED, None, None, T0 + dt.timedelta(days=1), "12345000"),  # rejected: ignored
        (201, 8, 6, "E1", "M1", 2025, 1, T0, "12345000"),
        (202, 8, 6, "E1", "M2", 2025, 1, T0, "12345000"),
        (203, 8, 0, "E1", "M3", 2025, 1, T0, "12345000"),
        (204, 8, 7, "E1", "M4", 2025, 1, T0, "12345000"),
        (209, 8, 6, "E1", "M9", 2025, 1, T0, "12345000"),
        (210, 8, 6, "E1", "M10", 2025, 1, T0, "12345000"),
        (212, 8, 6, "E1", "M12", 2025, 1, T0, "12345000"),
        (213, 8, 8, "E1", "M6", 2025, 1, T0, "12345000"),   # status above 7: not read
        (214, 8, 6, "E1", "M1", 2024, 12, T0, "12345000"),  # other period: not read
        (301, 25, 6, "E1", "M5", 2024, 11, T0, "12345000"),
        (302, 25, 6, "E1", "M5", 2024, 12, T0, "12345000"),
        (303, 25, 6, "E1", "M7", 2025, 1, T0, "12345000"),
        (401, 47, 6, "E1", "M1", 2025, 1, T0, "12345000"),
        (402, 47, 6, "E1", "M1", 2025, 1, T0 + dt.timedelta(days=2), "12345000"),  # latest for M1
        (403, 47, 6, "E1", "M2", 2025, 1, T0, "12345000"),
    ]
    events = spark.createDataFrame(ev, EVENT_SCHEMA)
    docs = [
        (201, 0, pay_doc("123", "M1", [("16965", "100.00", "001", "C1")])),
        (202, 0, pay_doc("123", "M2", [("16965", "90.00", "001", "C2")])),
        (203, 0, pay_doc("123", "M3", [("16965", "110.00", "001", "C3")])),
        (204, 0, pay_doc("123", "M4", [("16965", "100.00", "003", "C4")])),
        (209, 0, pay_doc("123", "M9", [("16965", "10.00", "001", "C9")])),
        (210, 0, pay_doc("123", "M10", [("16965", "100.00", "001", "C10")])[:150]),
        (212, 0, pay_doc("123", "M12", [("16965", "50.01", "001", "C12")])),
        (213, 0, pay_doc("123", "M6", [("16965", "100.00", "001", "C6")])),
        (214, 0, pay_doc("123", "M1", [("16965", "1.00", "001", "C1")])),
        (201, 1, "<retorno>receipt</retorno>"),
        (301, 0, termination_doc("M5")),
        (302, 0, termination_doc("M5")),
        (303, 0, termination_doc("M7", transfer=True)),
        (401, 0, fund_doc("M1", [("001", "C1", "1.00")])),
        (402, 0, fund_doc("M1", [("001", "C1", "100.00")])),
        (403, 0, fund_doc("M2", [("001", "C2", "100.00")])),
    ]
    contents = spark.createDataFrame(docs, "ReferenceId long, ContentReferenceEnum int, Content string")
    return loans, events, contents


def by_contract(df):
    return {(r.A_Contrato or r.E_Contrato or f"loan-without-contract-{r.BusinessKey}"): r for r in df.collect()}


def test_pay_statuses(tables):
    loans, events, contents = tables
    out = Rc.reconcile_pay_vs_loans(loans, events, contents, 2025, 1)
    assert tuple(out.columns) == Rc.SIX_STATUS_COLUMNS
    got = by_contract(out)
    # M5 has two earlier terminations, and its loan a row for each.
    assert sorted(r.Status for r in out.collect() if r.A_Contrato == "C5") == ["Inativo desde: 11/2024", "Inativo desde: 12/2024"]
    status = {k: r.Status for k, r in got.items() if k != "C5"}
    assert status == {
        "C1": "OK", "C2": "OK com diferença de valor", "C3": "Erro no valor parcela", "C4": "Dados Divergente",
        "C6": "Sem informação do APS", "C7": "Inativo – Transferência",
        "loan-without-contract-M8": "Sem informação do APS", "C10": "Sem informação do APS",
        "C9": "Dados Divergente", "C12": "OK",
    }
    assert got["C1"].EntityCode == "E1" and got["C1"].EventId == 201
    assert got["C2"].DiferencaValor == Decimal("-10.00")
    assert got["C9"].A_Parcela is None and got["C9"].E_Parcela == Decimal("10.00")
    assert got["C6"].EventId is None


def test_fund_base_statuses_use_latest_document(tables):
    loans, events, contents = tables
    out = Rc.reconcile_fund_bases_vs_loans(loans, events, contents, 2025, 1)
    got = by_contract(out)
    assert got["C1"].Status == "OK" and got["C1"].EventId == 402
    assert got["C2"].Status == "OK"
    assert got["C3"].Status == "Sem informação do APS"
    assert sorted(r.Status for r in out.collect() if r.A_Contrato == "C5") == ["Inativo desde: 11/2024", "Inativo desde: 12/2024"]
    assert got["C7"].Status == "Inativo – Transferência"
    assert got["C1"].Rubrica == "16965"


def test_job_writes_results_by_period_and_sets_bad_documents_aside(spark, tables):
    loans, events, contents = tables
    out = tempfile.mkdtemp(prefix="reconcile-", dir="/tmp")
    res = Rc.reconcile_and_write(loans, events, contents, out, 2025, 1)
    want = Rc.reconcile_pay_vs_loans(loans, events, contents, 2025, 1)
    assert res.exceptAll(want).count() == 0 and want.exceptAll(res).count() == 0
    assert os.path.isdir(os.path.join(out, "results", "RelatedYear=2025", "RelatedMonth=1"))
    rejected = spark.read.parquet(os.path.join(out, "rejected_documents")).collect()
    assert [(r.EventId, r.Reason) for r in rejected] == [(210, "malformed")]


def test_status_counts_add_up(tables):
    loans, events, contents = tables
    counts = Rc.reconciliation_status_counts(loans, events, contents).collect()
    jan = [r for r in counts if (r.RelatedYear, r.RelatedMonth) == (2025, 1)]
    loan_rows = 11  # 10 loans of the period with a registered establishment, one of them with two terminations
    assert sum(r.Matched + r.LoanOnly for r in jan) == loan_rows
    assert sum(r.Rows for r in jan) == sum(r.Matched + r.LoanOnly + r.EventOnly for r in jan)


def test_all_periods_restart_repeats_no_period(spark, tables):
    loans, events, contents = tables
    out = tempfile.mkdtemp(prefix="all-periods-", dir="/tmp")
    # A first run that stopped after December: only that period was written.
    first = Rc.reconcile_all_periods(loans.filter("Month = 12"), events, contents, out, periods_per_job=1)
    assert {(r.RelatedYear, r.RelatedMonth) for r in first.collect()} == {(2024, 12)}
    full = Rc.reconcile_all_periods(loans, events, contents, out, periods_per_job=1)
    again = Rc.reconcile_all_periods(loans, events, contents, out, periods_per_job=1)
    assert tuple(full.columns) == Rc.ALL_PERIODS_COLUMNS
    for y, m in [(2024, 12), (2025, 1)]:
        want = Rc.reconcile_pay_vs_loans(loans, events, contents, y, m).select(*Rc.ALL_PERIODS_COLUMNS)
        got = full.filter(f"RelatedYear = {y} AND RelatedMonth = {m}")
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert full.count() == again.count()
    dec = full.filter("RelatedYear = 2024").collect()
    assert [(r.A_Contrato, r.Status) for r in dec] == [("C1", "OK com diferença de valor")]


def three(df):
    return {(r.A_Contrato or r.E_Contrato or f"none-{r.BusinessKey}"): (r.StatusFinanceira, r.StatusContrato,
                                                                      r.StatusValor) for r in df.collect()}


def test_three_status_pay(tables):
    loans, events, contents = tables
    got = three(Rc.reconcile_three_status_pay(loans, events, contents, 2025, 1))
    no_aps = ("SEM APS", "SEM APS", "SEM APS")
    assert got == {
        "C1": ("OK", "OK", "OK"), "C2": ("OK", "OK", "ABM MAIOR"), "C3": ("OK", "OK", "APS MAIOR"),
        "C4": ("DIVERGENTE", "OK", "OK"), "C5": no_aps, "C6": no_aps, "C7": no_aps, "C10": no_aps,
        "none-M8": ("SEM APS", "SEM ABM", "SEM APS"), "C9": ("SEM ABM", "SEM ABM", "SEM ABM"),
        "C12": ("OK", "OK", "OK"),
    }


def test_entity_scope_inactivity_overrides_all_statuses(spark, tables):
    loans, events, contents = tables
    got = three(Rc.reconcile_entity_scope_inactivity(loans, events, contents, "E1", 2025, 1))
    assert got["C5"] == ("Inativo desde: 11/2024",) * 3
    assert got["C1"] == ("OK", "OK", "OK") and got["C2"] == ("OK", "OK", "ABM MAIOR")
    assert got["C6"] == ("SEM APS", "SEM APS", "SEM APS")


def test_validation_inactivity_splits_missing_declarations(tables):
    loans, events, contents = tables
    rows = Rc.reconcile_validation_inactivity(loans, events, contents).collect()
    by = {}
    for r in rows:
        by.setdefault((r.Year, r.Month, r.A_Contrato or r.E_Contrato), []).append(r.Validacao)
    assert by[(2025, 1, "C1")] == ["OK"] and by[(2025, 1, "C2")] == ["OK"]
    assert sorted(by[(2025, 1, "C5")]) == ["Inativo desde: 11-2024", "Inativo desde: 12-2024"]
    assert by[(2025, 1, "C7")] == ["?????"]
    assert by[(2025, 1, "C3")] == ["Sem informação do APS"]
    assert by[(2024, 12, "C1")] == ["Sem informação do APS"]


def test_validation_fund_bases_amount_status(tables):
    loans, events, contents = tables
    rows = Rc.reconcile_validation_fund_bases(loans, events, contents).collect()
    c1 = [r for r in rows if (r.Year, r.Month, r.A_Contrato) == (2025, 1, "C1")]
    assert [(r.Validacao, r.StatusValor, r.E_Parcela) for r in c1] == [("OK", "OK", Decimal("100.00"))]
    c6 = [r for r in rows if r.A_Contrato == "C6"]
    assert [(r.Validacao, r.StatusValor) for r in c6] == [("Sem informação do APS", "eSocial sem valor")]


def test_validation_fund_bases_shuffles_only_texts_with_credits(spark, tables):
    loans, events, contents = tables
    want = rows_of(Rc.reconcile_validation_fund_bases(loans, events, contents))
    long = spark.createDataFrame([(1000 + i, 0, f"<eSocial>{'x' * 100_000}</eSocial>") for i in range(5)] + [(1, 0, None)], contents.schema)
    rows, shuffled = shuffled_bytes(Rc.reconcile_validation_fund_bases(loans, events, contents.union(long)))
    assert len(rows) == len(want) and shuffled < 100_000
    # Element names count in any case.
    upper = contents.withColumn("Content", F.replace("Content", F.lit("eConsignado"), F.lit("ECONSIGNADO")))
    assert rows_of(Rc.reconcile_validation_fund_bases(loans, events, upper)) == want


def test_text_read_only_for_reporting_adds_no_rows(spark, tables):
    """A parseable termination document without the literal tags, admitted only
    because its closing tag looks unusual, is neither reported nor shredded."""
    loans, events, contents = tables
    long_prefix = ('<averyveryverylongprefix:eSocial xmlns:averyveryverylongprefix="http://example.invalid/x">'
                   "<averyveryverylongprefix:evtDeslig><averyveryverylongprefix:ideVinculo>"
                   "<averyveryverylongprefix:matricula>M2</averyveryverylongprefix:matricula>"
                   "</averyveryverylongprefix:ideVinculo><averyveryverylongprefix:infoDeslig>"
                   "<averyveryverylongprefix:verbasResc><averyveryverylongprefix:dmDev>"
                   "<averyveryverylongprefix:infoPerApur><averyveryverylongprefix:ideEstabLot>"
                   "<averyveryverylongprefix:detVerbas><averyveryverylongprefix:codRubr>16965"
                   "</averyveryverylongprefix:codRubr><averyveryverylongprefix:vrRubr>5.00"
                   "</averyveryverylongprefix:vrRubr></averyveryverylongprefix:detVerbas>"
                   "</averyveryverylongprefix:ideEstabLot></averyveryverylongprefix:infoPerApur>"
                   "</averyveryverylongprefix:dmDev></averyveryverylongprefix:verbasResc>"
                   "</averyveryverylongprefix:infoDeslig></averyveryverylongprefix:evtDeslig>"
                   "</averyveryverylongprefix:eSocial>")
    ev = events.unionByName(spark.createDataFrame(
        [(304, 25, 6, "E1", "M2", 2025, 1, T0, "12345000")], EVENT_SCHEMA))
    docs = contents.unionByName(spark.createDataFrame([(304, 0, long_prefix)], contents.schema))
    out = tempfile.mkdtemp(prefix="reconcile-prefix-", dir="/tmp")
    res = Rc.reconcile_and_write(loans, ev, docs, out, 2025, 1)
    want = Rc.reconcile_pay_vs_loans(loans, ev, docs, 2025, 1)
    assert res.exceptAll(want).count() == 0 and want.exceptAll(res).count() == 0
    rejected = spark.read.parquet(os.path.join(out, "rejected_documents")).collect()
    assert [r.EventId for r in rejected] == [210]
