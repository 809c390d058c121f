"""Document jobs at sf0.01 against brute-force versions written with the
standard library only (ElementTree, dictionaries): item counts, repeated
deductions, transfers and contribution totals."""

from collections import Counter, defaultdict
from decimal import Decimal

from folhacheck import jobs

from .test_reconciliation_bruteforce import kids, money, parse, table, text


def documents(root, event_type, statuses=None, year=None):
    events = {e["Id"]: e for e in table(root, "declared_event") if e["EventTypeEnum"] == event_type
              and (statuses is None or e["EventStatusEnum"] in statuses)
              and (year is None or e["RelatedYear"] == year)}
    for c in table(root, "xml_content"):
        if c["ContentReferenceEnum"] == 0 and c["ReferenceId"] in events:
            doc = parse(c["Content"])
            if doc is not None:
                yield events[c["ReferenceId"]], doc


def test_deduction_item_counts(spark, sf001):
    want = Counter()
    for ev, doc in documents(sf001, 8):
        items = kids(doc, "evtRemun", "dmDev", "infoPerApur", "ideEstabLot", "remunPerApur", "itensRemun")
        desc = [len(kids(i, "descFolha")) for i in items]
        want[(ev["Id"], len(items), sum(1 for n in desc if n), sum(desc), len(kids(doc, "evtRemun", "dmDev")))] += 1
    got = Counter(tuple(r) for r in jobs.deduction_item_counts(spark, sf001).collect())
    assert got == want


def test_find_repeated_deductions(spark, sf001):
    want = {}
    for ev, doc in documents(sf001, 8):
        items = kids(doc, "evtRemun", "dmDev", "infoPerApur", "ideEstabLot", "remunPerApur", "itensRemun")
        most = max([len(kids(i, "descFolha")) for i in items], default=0)
        if most >= 2:
            want[ev["Id"]] = (ev["EntityCode"], ev["RelatedYear"], ev["RelatedMonth"], most)
    got = {r.EventId: (r.EntityCode, r.RelatedYear, r.RelatedMonth, r.MaxDeductions)
           for r in jobs.find_repeated_deductions(spark, sf001).collect()}
    assert got == want and len(got) > 0


def test_transfer_terminations(spark, sf001):
    want = set()
    for ev, doc in documents(sf001, 25, statuses={6}):
        succ = [e for e in doc.iter() if e.tag == "sucessaoVinc"]
        if succ:
            want.add((ev["Id"], ev["BusinessKey"], text(succ[0], "nrInsc", 10 ** 6)))
    got = {(r.EventId, r.BusinessKey, r.SuccessorInsc) for r in jobs.transfer_terminations(spark, sf001).collect()}
    assert got == want


def test_contribution_totals(spark, sf001):
    credits, bases = set(), defaultdict(Decimal)
    keys = set()
    for ev, doc in documents(sf001, 43, statuses={6}, year=2025):
        ind = [text(e, "indApuracao", 10 ** 6) for e in kids(doc, "evtCS", "ideEvento")]
        ind = ind[0] if ind else None
        k = (ev["EntityCode"], ind)
        keys.add(k)
        entries = kids(doc, "evtCS", "infoCS", "infoCRContrib")
        for c in entries or [None]:
            credits.add((k, text(c, "tpCR", 10 ** 6), money(text(c, "vrCR", 10 ** 6)),
                         money(text(c, "vrCRSusp", 10 ** 6))))
        for b in kids(doc, "evtCS", "infoCS", "ideEstab", "ideLotacao", "basesRemun", "basesCp"):
            bases[k] += (money(text(b, "vrSalFam", 10 ** 6)) or 0) + (money(text(b, "vrSalMat", 10 ** 6)) or 0)
    contributions = defaultdict(Decimal)
    for k, _, cr, susp in credits:
        contributions[k] += (cr or 0) + (susp or 0)
    want = {k: (contributions[k], bases[k]) for k in keys}
    got = {(r.EntityCode, r.indApuracao): (r.Contributions, r.FamilyMaternity)
           for r in jobs.contribution_totals_per_entity(spark, sf001).collect()}
    assert got == want and len(got) > 0


def declared_rows(root, year, month):
    """(pay rows, fund-base rows) of the period from documents of events with status <= 7."""
    pay, fund = [], []
    for event_type in (8, 47):
        for ev, doc in documents(root, event_type, statuses=set(range(8)), year=year):
            if ev["RelatedMonth"] != month:
                continue
            if event_type == 8:
                for est in kids(doc, "evtRemun", "dmDev", "infoPerApur", "ideEstabLot"):
                    for rem in kids(est, "remunPerApur"):
                        for item in kids(rem, "itensRemun"):
                            for d in kids(item, "descFolha"):
                                pay.append((ev["Id"], text(rem, "matricula", 50), text(item, "codRubr", 10),
                                            text(d, "nrDoc", 50), text(d, "instFinanc", 10),
                                            money(text(item, "vrRubr", 10 ** 6))))
            else:
                for wk in kids(doc, "evtBasesFGTS", "infoFGTS", "ideEstab", "ideLotacao", "infoTrabFGTS"):
                    for c in kids(wk, "eConsignado"):
                        fund.append((text(wk, "matricula", 50), text(c, "nrContrato", 50)))
    return pay, fund


def test_one_sided_rows_of_a_period(spark, sf001):
    pay, fund = declared_rows(sf001, 2025, 1)
    loans = [r for r in table(sf001, "worker_credit") if (r["Year"], r["Month"]) == (2025, 1)]
    declared = {(m, c) for _, m, _, c, _, _ in pay} | set(fund)
    want_loans = Counter((r["Id"], r["MainEntityCode"], r["Matricula"], r["Contrato"], r["ValorParcela"])
                         for r in loans if r["Contrato"] is None or (r["Matricula"], r["Contrato"]) not in declared)
    got_loans = Counter(tuple(r) for r in jobs.loans_without_declaration(spark, sf001).collect())
    assert got_loans == want_loans and len(want_loans) > 0
    held = {(r["Matricula"], r["Contrato"]) for r in loans}
    want_decl = Counter((e, m, rub, c, f, v) for e, m, rub, c, f, v in pay
                        if m is None or c is None or (m, c) not in held)
    got_decl = Counter(tuple(r) for r in jobs.declarations_without_loan(spark, sf001).collect())
    assert got_decl == want_decl and len(want_decl) > 0
