"""Reconciliation of enrolments and contracts that are spelt differently. All rows are made up for the test."""

import datetime as dt

import pytest

from folhacheck.plans import reconciliation as Rc
from folhacheck.sources.loan_file import LOAN_COLUMNS

T = dt.datetime(2025, 1, 31)
PAY = ("<eSocial><evtRemun><ideTrabalhador><cpfTrab>1</cpfTrab></ideTrabalhador><dmDev><infoPerApur><ideEstabLot><nrInsc>7</nrInsc><remunPerApur>"
       "<matricula>{}</matricula><itensRemun><codRubr>R</codRubr><vrRubr>10.00</vrRubr><descFolha><instFinanc>001</instFinanc><nrDoc>{}</nrDoc></descFolha>"
       "</itensRemun></remunPerApur></ideEstabLot></infoPerApur></dmDev></evtRemun></eSocial>")
FUND = ("<eSocial><evtBasesFGTS><ideTrabalhador><cpfTrab>1</cpfTrab></ideTrabalhador><infoFGTS><ideEstab><nrInsc>7</nrInsc><ideLotacao><infoTrabFGTS>"
        "<matricula>{}</matricula><eConsignado><instFinanc>001</instFinanc><nrContrato>{}</nrContrato><vreConsignado>10.00</vreConsignado></eConsignado>"
        "</infoTrabFGTS></ideLotacao></ideEstab></infoFGTS></evtBasesFGTS></eSocial>")


@pytest.fixture(scope="module")
def tables(spark):
    loan = dict(MainEntityCode="H", Year=2025, Month=1, IfConcessoraCodigo=1, Cpf="1", NumeroInscricaoEstabelecimento="7", ValorParcela=10)
    rows = [{**loan, "Id": 1, "Matricula": "Abc", "Contrato": "x1 "}, {**loan, "Id": 2, "Matricula": "DEF", "Contrato": "X2"}, {**loan, "Id": 3, "Matricula": "gone", "Contrato": "X3"}]
    loans = spark.createDataFrame([tuple(str(r[c]) if c in r else None for c in LOAN_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in LOAN_COLUMNS))
    loans = loans.selectExpr(*[f"cast({c} as {t}) {c}" for c, t in LOAN_COLUMNS.items()])
    events = spark.createDataFrame(
        [(1, 1, 6, "E", "7", "7", T), (2, 8, 6, "E", None, "ABC", T), (3, 8, 6, "E", None, "DEF", T), (4, 25, 6, "E", None, "GONE ", T),
         (5, 47, 6, "E", None, "abc", T), (6, 47, 6, "E", None, "ABC", T + dt.timedelta(1))],
        "Id long, EventTypeEnum int, EventStatusEnum int, EntityCode string, LegalEntityDocument string, BusinessKey string, ClientReceivedDate timestamp")
    events = events.selectExpr("*", "2025 RelatedYear", "if(Id = 4, 0, 1) RelatedMonth")
    contents = spark.createDataFrame([(2, 0, PAY.format("ABC", "X1")), (3, 0, PAY.format("DEF", "X2")), (5, 0, FUND.format("abc", "X1")), (6, 0, FUND.format("ABC", "X1"))],
                                     "ReferenceId long, ContentReferenceEnum int, Content string")
    return loans, events, contents


def statuses(df):
    return sorted((r.EventId or 0, r.A_Contrato, r.E_Contrato, r.Status) for r in df.collect())


def test_keys_match_as_written_by_default(tables):
    got = statuses(Rc.reconcile_pay_vs_loans(*tables, 2025, 1))
    assert ("OK" in {g[3] for g in got}) and (0, "x1 ", None, "Sem informação do APS") in got and len(got) == 4


def test_collation_ignores_case_and_trailing_blanks(tables, tmp_path):
    want = [(0, "X3", None), (2, "x1 ", "X1"), (3, "X2", "X2")]
    rows = Rc.reconcile_declarations(*tables, 2025, 1, collation="UTF8_LCASE_RTRIM")
    got = statuses(rows)
    assert [g[:3] for g in got] == want and [g[3] for g in got[1:]] == ["OK", "OK"] and got[0][3].startswith("Inativo")
    assert all("collate" not in t for _, t in rows.dtypes)
    written = Rc.reconcile_and_write(*tables, str(tmp_path), 2025, 1, collation="UTF8_LCASE_RTRIM")
    assert statuses(written) == got


def test_collation_decides_which_fund_bases_are_outdated(tables):
    rows = Rc.reconcile_declarations(*tables, 2025, 1, source="fund_base", collation="UTF8_LCASE_RTRIM")
    assert [g[:3] for g in statuses(rows) if g[0]] == [(6, "x1 ", "X1")]
