"""The pay and fund-base reconciliations of every period at sf0.01 against a brute-force
version written with the standard library only: documents read with
ElementTree (namespaces ignored, document type declarations never expanded),
rows joined and given their statuses with dictionaries and loops.
"""

import os
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from folhacheck.plans import reconciliation as Rc
from folhacheck.sources.tables import Tables

RUBRICS = {"16965", "16966", "16967", "16968", "16969", "16975", "16976", "16977", "16978"}
_DOCTYPE = re.compile(r"^\s*(<\?xml[^>]*\?>\s*)?<!DOCTYPE[^\[>]*(\[[^\]]*\])?\s*>", re.S)


def table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def parse(text):
    if text is None or not text.strip():
        return None
    text = _DOCTYPE.sub(lambda m: m.group(1) or "", text, count=1)
    try:
        el = ET.fromstring(text)
    except ET.ParseError:
        return None
    for e in el.iter():
        e.tag = e.tag.rsplit("}", 1)[-1].split(":")[-1]
    return el


def kids(el, *path):
    level = [el]
    for p in path:
        level = [k for n in level for k in n if k.tag == p]
    return level


def text(el, name, width):
    found = [k for k in el if k.tag == name] if el is not None else []
    if not found:
        return None
    t = found[0].text or ""
    return t[:width] if t != "" else None


def money(t):
    if t is None:
        return None
    try:
        return Decimal(t.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


def pad(s, n):
    return None if s is None else ("0" * n + s)[-n:]


def brute_force(root, source="pay", transfer_status=True):
    loans = table(root, "worker_credit")
    events = table(root, "declared_event")
    docs = defaultdict(list)
    for c in table(root, "xml_content"):
        if c["ContentReferenceEnum"] == 0:
            docs[c["ReferenceId"]].append(c["Content"])

    def order(e):
        return (e["ClientReceivedDate"] is not None, e["ClientReceivedDate"] or 0, e["Id"])

    reg = {}
    for e in events:
        if e["EventTypeEnum"] == 1 and e["EventStatusEnum"] == 6 and e["BusinessKey"] is not None:
            k = pad(e["BusinessKey"], 14)
            if k not in reg or order(e) > order(reg[k]):
                reg[k] = e
    w = []
    for r in loans:
        est = reg.get(pad(r["NumeroInscricaoEstabelecimento"], 14))
        if est is not None:
            w.append(dict(r, EntityCode=est["EntityCode"], Fin=str(r["IfConcessoraCodigo"]).zfill(3)))
    scope = {(r["Year"], r["Month"], r["EntityCode"]) for r in w}

    latest = {}
    for ev in events:
        if (ev["EventTypeEnum"] == 47 and ev["EventStatusEnum"] <= 7
                and (ev["RelatedYear"], ev["RelatedMonth"], ev["EntityCode"]) in scope):
            k = (ev["BusinessKey"], ev["RelatedYear"], ev["RelatedMonth"])
            if k not in latest or order(ev) > order(latest[k]):
                latest[k] = ev
    latest_fund = {ev["Id"] for ev in latest.values()}

    e_rows, transfers = [], set()
    for ev in events:
        period = (ev["RelatedYear"], ev["RelatedMonth"], ev["EntityCode"])
        if period not in scope:
            continue
        pay = source == "pay" and ev["EventTypeEnum"] == 8 and ev["EventStatusEnum"] <= 7
        fund = source == "fund_base" and ev["Id"] in latest_fund
        term = ev["EventTypeEnum"] == 25 and ev["EventStatusEnum"] == 6
        for content in docs.get(ev["Id"], []) if (pay or fund or term) else []:
            if pay and "descFolha" not in content:
                continue
            if term and transfer_status and "<descFolha>" not in content and "<sucessaoVinc>" not in content:
                continue
            doc = parse(content)
            if doc is None:
                continue
            base = dict(EventId=ev["Id"], EntityCode=ev["EntityCode"], Year=ev["RelatedYear"],
                        Month=ev["RelatedMonth"])
            if fund:
                cpf = [text(t, "cpfTrab", 11) for t in kids(doc, "evtBasesFGTS", "ideTrabalhador")]
                for est in kids(doc, "evtBasesFGTS", "infoFGTS", "ideEstab"):
                    for wk in kids(est, "ideLotacao", "infoTrabFGTS"):
                        for c in kids(wk, "eConsignado"):
                            e_rows.append(dict(base, Cpf=cpf[0] if cpf else None, Key=text(wk, "matricula", 50),
                                               Rub="", Val=money(text(c, "vreConsignado", 10 ** 6)),
                                               Fin=text(c, "instFinanc", 10), Con=text(c, "nrContrato", 50)))
            elif pay:
                cpf = [text(t, "cpfTrab", 11) for t in kids(doc, "evtRemun", "ideTrabalhador")]
                for est in kids(doc, "evtRemun", "dmDev", "infoPerApur", "ideEstabLot"):
                    for rem in kids(est, "remunPerApur"):
                        for item in kids(rem, "itensRemun"):
                            for d in kids(item, "descFolha"):
                                e_rows.append(dict(base, Cpf=cpf[0] if cpf else None,
                                                   Key=text(rem, "matricula", 50), Rub=text(item, "codRubr", 10),
                                                   Val=money(text(item, "vrRubr", 10 ** 6)),
                                                   Fin=text(d, "instFinanc", 10), Con=text(d, "nrDoc", 50)))
            else:
                vin = kids(doc, "evtDeslig", "ideVinculo")
                cpf = text(vin[0], "cpfTrab", 11) if vin else None
                mat = text(vin[0], "matricula", 50) if vin else None
                succession = any(e.tag == "sucessaoVinc" for e in doc.iter())
                if transfer_status and succession and ev["BusinessKey"] is not None:
                    transfers.add((ev["RelatedYear"], ev["RelatedMonth"], ev["BusinessKey"]))
                for est in kids(doc, "evtDeslig", "infoDeslig", "verbasResc", "dmDev", "infoPerApur", "ideEstabLot"):
                    for v in kids(est, "detVerbas"):
                        rub = text(v, "codRubr", 10)
                        if rub not in RUBRICS:
                            continue
                        d = kids(v, "descFolha")
                        e_rows.append(dict(base, Cpf=cpf, Key=mat, Rub=rub, Val=money(text(v, "vrRubr", 10 ** 6)),
                                           Fin=text(d[0], "instFinanc", 10) if d else None,
                                           Con=text(d[0], "nrDoc", 50) if d else None))

    terms = defaultdict(list)
    for ev in events:
        if ev["EventTypeEnum"] == 25 and ev["EventStatusEnum"] == 6:
            terms[ev["BusinessKey"]].append((ev["RelatedYear"], ev["RelatedMonth"], ev["EntityCode"]))

    by_key = defaultdict(list)
    for i, e in enumerate(e_rows):
        if e["Key"] is not None and e["Con"] is not None:
            by_key[(e["Key"], e["Con"], e["Year"], e["Month"])].append(i)
    matched_events, out = set(), []
    for r in w:
        hits = []
        if r["Matricula"] is not None and r["Contrato"] is not None:
            hits = by_key.get((r["Matricula"], r["Contrato"], r["Year"], r["Month"]), [])
        ended = [t for t in terms.get(r["Matricula"], []) if (r["Year"], r["Month"], t[2]) in scope]
        transfer = (r["Year"], r["Month"], r["Matricula"]) in transfers
        for i in hits or [None]:
            e = e_rows[i] if i is not None else None
            matched_events.add(i)
            for y, m, _ in ended or [(None, None, None)]:
                earlier = y is not None and m is not None and y * 12 + m < r["Year"] * 12 + r["Month"]
                out.append(row(r, e, transfer, f"Inativo desde: {m:02d}/{y}" if earlier else None, source))
    for i, e in enumerate(e_rows):
        if i not in matched_events:
            out.append(row(None, e, False, None, source))
    return out


def row(r, e, transfer, inactive, source):
    a_val = r["ValorParcela"] if r else None
    e_val = e["Val"] if e else None
    same = r is not None and e is not None and r["Fin"] == e["Fin"] and r["Contrato"] == e["Con"]
    if transfer:
        status = "Inativo – Transferência"
    elif e is None:
        status = inactive or "Sem informação do APS"
    elif same and a_val is not None and e_val is not None and abs(a_val - e_val) <= Decimal("0.01"):
        status = "OK"
    elif same and a_val is not None and e_val is not None and a_val > e_val:
        status = "OK com diferença de valor"
    elif same and a_val is not None and e_val is not None and a_val < e_val:
        status = "Erro no valor parcela"
    else:
        status = "Dados Divergente"
    if source == "pay":
        entity = (r["EntityCode"] if r else None) or (e["EntityCode"] if e else None)
    else:
        entity = r["EntityCode"] if r else None
    return (e["EventId"] if e else None, entity,
            e["Year"] if e else r["Year"], e["Month"] if e else r["Month"],
            (e["Key"] if e else None) or (r["Matricula"] if r else None),
            r["Contrato"] if r else None, e["Con"] if e else None, a_val, e_val, status)


@pytest.mark.parametrize("source", ["pay", "fund_base"])
def test_reconciliation_of_every_period_equals_brute_force(spark, sf001, source):
    t = Tables(spark, sf001)
    df = Rc.reconcile_declarations(t.worker_credit, t.declared_event, t.xml_content, source=source)
    got = Counter(tuple(r) for r in df.select("EventId", "EntityCode", "RelatedYear", "RelatedMonth", "BusinessKey",
                                              "A_Contrato", "E_Contrato", "A_Parcela", "E_Parcela",
                                              "Status").collect())
    want = Counter(brute_force(sf001, source))
    assert sum(got.values()) == sum(want.values())
    assert got == want, (list((got - want).items())[:5], list((want - got).items())[:5])


@pytest.mark.parametrize("source", ["pay", "fund_base"])
def test_written_job_of_one_period_equals_brute_force(spark, sf001, source):
    import tempfile

    t = Tables(spark, sf001)
    out = tempfile.mkdtemp(prefix="bruteforce-job-", dir="/tmp")
    df = Rc.reconcile_and_write(t.worker_credit, t.declared_event, t.xml_content, out, 2025, 1, source=source)
    got = Counter(tuple(r) for r in df.select("EventId", "EntityCode", "RelatedYear", "RelatedMonth", "BusinessKey",
                                              "A_Contrato", "E_Contrato", "A_Parcela", "E_Parcela",
                                              "Status").collect())
    want = Counter(r for r in brute_force(sf001, source) if (r[2], r[3]) == (2025, 1))
    assert got == want and sum(got.values()) > 0


def test_pay_reconciliation_without_transfer_equals_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    df = Rc.reconcile_declarations(t.worker_credit, t.declared_event, t.xml_content, source="pay",
                                   transfer_status=False)
    got = Counter(tuple(r) for r in df.select("EventId", "EntityCode", "RelatedYear", "RelatedMonth", "BusinessKey",
                                              "A_Contrato", "E_Contrato", "A_Parcela", "E_Parcela",
                                              "Status").collect())
    want = Counter(brute_force(sf001, "pay", transfer_status=False))
    assert got == want and sum(got.values()) > 0
    assert "Inativo – Transferência" not in {k[-1] for k in got}


def validation_brute_force(root, with_amount=False):
    """Rows of the all-period validation reconciliation: with the inactivity text,
    or (``with_amount``) with the termination period, a plain validation and the amount status."""
    loans = table(root, "worker_credit")
    events = table(root, "declared_event")
    docs = defaultdict(list)
    for c in table(root, "xml_content"):
        if c["ContentReferenceEnum"] == 0:
            docs[c["ReferenceId"]].append(c["Content"])

    def order(e):
        return (e["ClientReceivedDate"] is not None, e["ClientReceivedDate"] or 0, e["Id"])

    latest = {}
    for ev in events:
        if ev["EventTypeEnum"] == 47 and ev["EventStatusEnum"] == 6 and ev["BusinessKey"] is not None:
            k = (ev["BusinessKey"], ev["RelatedYear"], ev["RelatedMonth"])
            if k not in latest or order(ev) > order(latest[k]):
                latest[k] = ev
    e_rows = []
    for ev in latest.values():
        for content in docs.get(ev["Id"], []):
            doc = parse(content)
            if doc is None:
                continue
            for wk in kids(doc, "evtBasesFGTS", "infoFGTS", "ideEstab", "ideLotacao", "infoTrabFGTS"):
                for c in kids(wk, "eConsignado"):
                    e_rows.append(dict(Key=text(wk, "matricula", 50), Con=text(c, "nrContrato", 50),
                                       Fin=text(c, "instFinanc", 10), Val=money(text(c, "vreConsignado", 10 ** 6)),
                                       Year=ev["RelatedYear"], Month=ev["RelatedMonth"]))
    terms = defaultdict(list)
    for ev in events:
        if ev["EventTypeEnum"] == 25 and ev["EventStatusEnum"] == 6:
            terms[ev["BusinessKey"]].append((ev["RelatedYear"], ev["RelatedMonth"]))
    by_key = defaultdict(list)
    for i, e in enumerate(e_rows):
        if e["Key"] is not None and e["Con"] is not None:
            by_key[(e["Key"], e["Con"], e["Year"], e["Month"])].append(i)

    def status(r, e, ty, tm):
        if r is not None and e is not None and r["Fin"] == e["Fin"] and r["Contrato"] == e["Con"]:
            return "OK"
        if e is not None:
            return "Divergente ABM"
        if ty is None:
            return "Sem informação do APS"
        if tm is not None and ty * 12 + tm < r["Year"] * 12 + r["Month"]:
            return f"Inativo desde: {tm:02d}-{ty}"
        return "?????"

    out, matched = [], set()
    for r in loans:
        r = dict(r, Fin=str(r["IfConcessoraCodigo"]).zfill(3))
        hits = []
        if r["Matricula"] is not None and r["Contrato"] is not None:
            hits = by_key.get((r["Matricula"], r["Contrato"], r["Year"], r["Month"]), [])
        for ty, tm in terms.get(r["Matricula"], []) or [(None, None)]:
            for i in hits or [None]:
                e = e_rows[i] if i is not None else None
                matched.add(i)
                base = (r["Year"], r["Month"], (e["Key"] if e else None) or r["Matricula"], r["Fin"],
                        e["Fin"] if e else None, r["Contrato"], e["Con"] if e else None, r["ValorParcela"],
                        e["Val"] if e else None)
                out.append(base + ((ty, tm, plain(r, e), amount(r, e)) if with_amount else (status(r, e, ty, tm),)))
    for i, e in enumerate(e_rows):
        if i not in matched:
            base = (e["Year"], e["Month"], e["Key"], None, e["Fin"], None, e["Con"], None, e["Val"])
            out.append(base + ((None, None, plain(None, e), amount(None, e)) if with_amount
                               else (status(None, e, None, None),)))
    return out


def plain(r, e):
    if r is not None and e is not None and r["Fin"] == e["Fin"] and r["Contrato"] == e["Con"]:
        return "OK"
    return "Sem informação do APS" if e is None else "Divergente ABM"


def amount(r, e):
    if r is None or r["ValorParcela"] is None:
        return "Consignado sem valor"
    if e is None or e["Val"] is None:
        return "eSocial sem valor"
    if abs(e["Val"] - r["ValorParcela"]) <= Decimal("0.01"):
        return "OK"
    return "Valor maior no consignado" if r["ValorParcela"] > e["Val"] else "Valor maior no eSocial"


def test_validation_inactivity_equals_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    df = Rc.reconcile_validation_inactivity(t.worker_credit, t.declared_event, t.xml_content)
    got = Counter(tuple(r) for r in df.collect())
    want = Counter(validation_brute_force(sf001))
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def three_status_brute_force(root, year, month, source="pay"):
    loans = table(root, "worker_credit")
    events = table(root, "declared_event")
    docs = defaultdict(list)
    for c in table(root, "xml_content"):
        if c["ContentReferenceEnum"] == 0:
            docs[c["ReferenceId"]].append(c["Content"])

    def order(e):
        return (e["ClientReceivedDate"] is not None, e["ClientReceivedDate"] or 0, e["Id"])

    reg = {}
    for e in events:
        if e["EventTypeEnum"] == 1 and e["EventStatusEnum"] == 6 and e["BusinessKey"] is not None:
            k = pad(e["BusinessKey"], 14)
            if k not in reg or order(e) > order(reg[k]):
                reg[k] = e
    w = [dict(r, Fin=str(r["IfConcessoraCodigo"]).zfill(3)) for r in loans
         if (r["Year"], r["Month"]) == (year, month) and pad(r["NumeroInscricaoEstabelecimento"], 14) in reg]
    entities = {reg[pad(r["NumeroInscricaoEstabelecimento"], 14)]["EntityCode"] for r in w}
    e_rows = []
    holders = {r["Matricula"] for r in loans if (r["Year"], r["Month"]) == (year, month)}
    for ev in events:
        if (source == "fund_base" and ev["EventTypeEnum"] == 47 and ev["EventStatusEnum"] in (0, 6, 7)
                and ev["BusinessKey"] in holders and (ev["RelatedYear"], ev["RelatedMonth"]) == (year, month)):
            for content in docs.get(ev["Id"], []):
                doc = parse(content)
                if doc is None:
                    continue
                for wk in kids(doc, "evtBasesFGTS", "infoFGTS", "ideEstab", "ideLotacao", "infoTrabFGTS"):
                    for c in kids(wk, "eConsignado"):
                        e_rows.append(dict(EventId=ev["Id"], Key=text(wk, "matricula", 50),
                                           Con=text(c, "nrContrato", 50), Fin=text(c, "instFinanc", 10),
                                           Val=money(text(c, "vreConsignado", 10 ** 6))))
        if (source == "pay" and ev["EventTypeEnum"] == 8 and ev["EventStatusEnum"] in (0, 6, 7)
                and ev["EntityCode"] in entities and (ev["RelatedYear"], ev["RelatedMonth"]) == (year, month)):
            for content in docs.get(ev["Id"], []):
                doc = parse(content) if "descFolha" in content else None
                if doc is None:
                    continue
                for rem in kids(doc, "evtRemun", "dmDev", "infoPerApur", "ideEstabLot", "remunPerApur"):
                    for item in kids(rem, "itensRemun"):
                        for d in kids(item, "descFolha"):
                            e_rows.append(dict(EventId=ev["Id"], Key=text(rem, "matricula", 50),
                                               Con=text(d, "nrDoc", 50), Fin=text(d, "instFinanc", 10),
                                               Val=money(text(item, "vrRubr", 10 ** 6))))

    def side(a, e):
        return "OK" if a is not None and a == e else "SEM ABM" if a is None else "SEM APS" if e is None \
            else "DIVERGENTE"

    def value(a, e):
        if a is not None and e is not None and abs(e - a) <= Decimal("0.01"):
            return "OK"
        return "SEM ABM" if a is None else "SEM APS" if e is None else "ABM MAIOR" if a > e else "APS MAIOR"

    by_key = defaultdict(list)
    for i, e in enumerate(e_rows):
        if e["Key"] is not None and e["Con"] is not None:
            by_key[(e["Key"], e["Con"])].append(i)
    out, matched = [], set()
    for r in w:
        hits = by_key.get((r["Matricula"], r["Contrato"]), []) if r["Contrato"] is not None else []
        for i in hits or [None]:
            e = e_rows[i] if i is not None else {}
            matched.add(i)
            out.append((e.get("EventId"), r["Id"], e.get("Key") or r["Matricula"], r["Fin"], e.get("Fin"),
                        r["Contrato"], e.get("Con"), r["ValorParcela"], e.get("Val"), side(r["Fin"], e.get("Fin")),
                        side(r["Contrato"], e.get("Con")), value(r["ValorParcela"], e.get("Val"))))
    for i, e in enumerate(e_rows):
        if i not in matched:
            out.append((e["EventId"], None, e["Key"], None, e["Fin"], None, e["Con"], None, e["Val"],
                        side(None, e["Fin"]), side(None, e["Con"]), value(None, e["Val"])))
    return out


def test_three_status_pay_equals_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    df = Rc.reconcile_three_status_pay(t.worker_credit, t.declared_event, t.xml_content, 2025, 1)
    got = Counter(tuple(r) for r in df.collect())
    want = Counter(three_status_brute_force(sf001, 2025, 1))
    assert got == want and sum(got.values()) > 0, (list((got - want).items())[:3], list((want - got).items())[:3])


def head_office_brute_force(root, main_entity, year, month):
    loans = table(root, "worker_credit")
    events = table(root, "declared_event")
    docs = defaultdict(list)
    for c in table(root, "xml_content"):
        if c["ContentReferenceEnum"] == 0:
            docs[c["ReferenceId"]].append(c["Content"])

    def order(e):
        return (e["ClientReceivedDate"] is not None, e["ClientReceivedDate"] or 0, e["Id"])

    own = [e for e in events if e["EntityCode"] == main_entity and e["LegalEntityDocument"] is not None]
    if not own:
        return []
    employer = max(own, key=order)["LegalEntityDocument"]
    reg = {}
    for e in events:
        if e["EventTypeEnum"] == 1 and e["EventStatusEnum"] == 6 and e["BusinessKey"] is not None:
            k = pad(e["BusinessKey"], 14)
            if k not in reg or order(e) > order(reg[k]):
                reg[k] = e
    est = {k: e["EntityCode"] for k, e in reg.items() if e["LegalEntityDocument"] == employer}
    w = []
    for r in loans:
        n = r["NumeroInscricaoEstabelecimento"]
        if (r["Year"], r["Month"]) != (year, month) or r["MainEntityCode"] != main_entity or n is None \
                or not n.strip() or len(n) > 14:
            continue
        hits = sorted((ent, k) for k, ent in est.items() if k.endswith(n))
        if hits:
            w.append(dict(r, EntityCode=hits[0][0], Fin=str(r["IfConcessoraCodigo"]).zfill(3)))
    holders = {r["Matricula"] for r in w}
    entities = set(est.values())
    latest = {}
    for ev in events:
        if (ev["EventTypeEnum"] == 47 and ev["EventStatusEnum"] <= 7 and ev["EntityCode"] in entities
                and (ev["RelatedYear"], ev["RelatedMonth"]) == (year, month)):
            k = (ev["BusinessKey"], ev["RelatedYear"], ev["RelatedMonth"])
            if k not in latest or order(ev) > order(latest[k]):
                latest[k] = ev
    e_rows = []
    for ev in latest.values():
        if ev["BusinessKey"] not in holders:
            continue
        for content in docs.get(ev["Id"], []):
            doc = parse(content)
            if doc is None:
                continue
            for wk in kids(doc, "evtBasesFGTS", "infoFGTS", "ideEstab", "ideLotacao", "infoTrabFGTS"):
                for c in kids(wk, "eConsignado"):
                    key = text(wk, "matricula", 50)
                    if key in holders:
                        e_rows.append(dict(Key=key, Con=text(c, "nrContrato", 50), Fin=text(c, "instFinanc", 10),
                                           Val=money(text(c, "vreConsignado", 10 ** 6)), Entity=ev["EntityCode"],
                                           Year=year, Month=month))
    terms = defaultdict(list)
    for ev in events:
        if ev["EventTypeEnum"] == 25 and ev["EventStatusEnum"] == 6:
            terms[ev["BusinessKey"]].append((ev["RelatedYear"], ev["RelatedMonth"]))
    by_key = defaultdict(list)
    for i, e in enumerate(e_rows):
        if e["Con"] is not None:
            by_key[(e["Key"], e["Con"])].append(i)

    def status(r, e, ty, tm):
        if r is not None and e is not None and r["Fin"] == e["Fin"] and r["Contrato"] == e["Con"]:
            return "OK"
        if e is not None:
            return "Divergente ABM"
        if ty is None:
            return "Sem informação do APS"
        if tm is not None and ty * 12 + tm < r["Year"] * 12 + r["Month"]:
            return f"Inativo desde: {tm:02d}-{ty}"
        return "?????"

    out, matched = [], set()
    for r in w:
        hits = by_key.get((r["Matricula"], r["Contrato"]), []) if r["Contrato"] is not None else []
        for ty, tm in terms.get(r["Matricula"], []) or [(None, None)]:
            for i in hits or [None]:
                e = e_rows[i] if i is not None else None
                matched.add(i)
                out.append((r["Year"], r["Month"], e["Entity"] if e else r["EntityCode"],
                            (e["Key"] if e else None) or r["Matricula"], r["Fin"], e["Fin"] if e else None,
                            r["Contrato"], e["Con"] if e else None, r["ValorParcela"], e["Val"] if e else None,
                            status(r, e, ty, tm)))
    for i, e in enumerate(e_rows):
        if i not in matched:
            out.append((e["Year"], e["Month"], e["Entity"], e["Key"], None, e["Fin"], None, e["Con"], None,
                        e["Val"], status(None, e, None, None)))
    return out


def test_head_office_fund_bases_equals_brute_force(spark, sf001):
    from folhacheck import jobs

    got = Counter(tuple(r) for r in jobs.reconcile_head_office_fund_bases(spark, sf001).collect())
    want = Counter(head_office_brute_force(sf001, jobs.HEAD_OFFICE, jobs.YEAR, jobs.MONTH))
    assert got == want and sum(got.values()) > 0, (list((got - want).items())[:3], list((want - got).items())[:3])


def entity_scope_brute_force(root, entity, year, month):
    loans = table(root, "worker_credit")
    events = table(root, "declared_event")
    docs = defaultdict(list)
    for c in table(root, "xml_content"):
        if c["ContentReferenceEnum"] == 0:
            docs[c["ReferenceId"]].append(c["Content"])

    def order(e):
        return (e["ClientReceivedDate"] is not None, e["ClientReceivedDate"] or 0, e["Id"])

    reg = {}
    for e in events:
        if e["EventTypeEnum"] == 1 and e["EventStatusEnum"] == 6 and e["BusinessKey"] is not None:
            k = pad(e["BusinessKey"], 14)
            if k not in reg or order(e) > order(reg[k]):
                reg[k] = e
    head = any(r["MainEntityCode"] == entity for r in loans)
    w = []
    for r in loans:
        est = reg.get(pad(r["NumeroInscricaoEstabelecimento"], 14))
        if est is None or (r["Year"], r["Month"]) != (year, month):
            continue
        if (head and r["MainEntityCode"] == entity) or (not head and est["EntityCode"] == entity):
            w.append(dict(r, Fin=str(r["IfConcessoraCodigo"]).zfill(3)))
    if head:
        own = [e for e in events if e["EntityCode"] == entity and e["LegalEntityDocument"] is not None]
        employer = max(own, key=order)["LegalEntityDocument"] if own else None
        in_scope = [e for e in events if employer is not None and e["LegalEntityDocument"] == employer]
    else:
        in_scope = [e for e in events if e["EntityCode"] == entity]
    e_rows = []
    for ev in in_scope:
        if ev["EventTypeEnum"] == 8 and ev["EventStatusEnum"] in (0, 6, 7) \
                and (ev["RelatedYear"], ev["RelatedMonth"]) == (year, month):
            for content in docs.get(ev["Id"], []):
                doc = parse(content) if "descFolha" in content else None
                if doc is None:
                    continue
                for rem in kids(doc, "evtRemun", "dmDev", "infoPerApur", "ideEstabLot", "remunPerApur"):
                    for item in kids(rem, "itensRemun"):
                        for d in kids(item, "descFolha"):
                            e_rows.append(dict(EventId=ev["Id"], Key=text(rem, "matricula", 50),
                                               Con=text(d, "nrDoc", 50), Fin=text(d, "instFinanc", 10),
                                               Val=money(text(item, "vrRubr", 10 ** 6))))
    terms = defaultdict(list)
    for ev in events:
        if ev["EventTypeEnum"] == 25 and ev["EventStatusEnum"] == 6 and ev["RelatedYear"] is not None \
                and ev["RelatedMonth"] is not None:
            terms[ev["BusinessKey"]].append((ev["RelatedYear"], ev["RelatedMonth"]))

    def side(a, e):
        return "OK" if a is not None and a == e else "SEM ABM" if a is None else "SEM APS" if e is None \
            else "DIVERGENTE"

    def value(a, e):
        if a is not None and e is not None and abs(e - a) <= Decimal("0.01"):
            return "OK"
        return "SEM ABM" if a is None else "SEM APS" if e is None else "ABM MAIOR" if a > e else "APS MAIOR"

    by_key = defaultdict(list)
    for i, e in enumerate(e_rows):
        if e["Key"] is not None and e["Con"] is not None:
            by_key[(e["Key"], e["Con"])].append(i)
    out, matched = [], set()
    for r in w:
        before = [t for t in terms.get(r["Matricula"], []) if t[0] * 12 + t[1] < r["Year"] * 12 + r["Month"]]
        inactive = None
        if before:
            y, m = min(before, key=lambda t: t[0] * 12 + t[1])
            inactive = f"Inativo desde: {m:02d}/{y}"
        hits = by_key.get((r["Matricula"], r["Contrato"]), []) if r["Contrato"] is not None else []
        for i in hits or [None]:
            e = e_rows[i] if i is not None else {}
            matched.add(i)
            st = (side(r["Fin"], e.get("Fin")), side(r["Contrato"], e.get("Con")),
                  value(r["ValorParcela"], e.get("Val")))
            out.append((e.get("EventId"), r["Id"], e.get("Key") or r["Matricula"], r["Fin"], e.get("Fin"),
                        r["Contrato"], e.get("Con"), r["ValorParcela"], e.get("Val"),
                        *((inactive,) * 3 if inactive else st)))
    for i, e in enumerate(e_rows):
        if i not in matched:
            out.append((e["EventId"], None, e["Key"], None, e["Fin"], None, e["Con"], None, e["Val"],
                        side(None, e["Fin"]), side(None, e["Con"]), value(None, e["Val"])))
    return out


@pytest.mark.parametrize("head_office", [True, False])
def test_entity_scope_inactivity_equals_brute_force(spark, sf001, head_office):
    t = Tables(spark, sf001)
    entity = "10007"
    if not head_office:
        # The entity holding the most loans of the period through its establishments without being a head office.
        from folhacheck.operators import reconcile as R

        heads = {r.MainEntityCode for r in t.worker_credit.select("MainEntityCode").distinct().collect()}
        held = R.loan_side(t.worker_credit, t.declared_event, 2025, 1).groupBy("EntityCode").count().collect()
        entity = max((r["count"], r.EntityCode) for r in held if r.EntityCode not in heads)[1]
    df = Rc.reconcile_entity_scope_inactivity(t.worker_credit, t.declared_event, t.xml_content, entity, 2025, 1)
    got = Counter(tuple(r) for r in df.collect())
    want = Counter(entity_scope_brute_force(sf001, entity, 2025, 1))
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def test_validation_fund_bases_equals_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    df = Rc.reconcile_validation_fund_bases(t.worker_credit, t.declared_event, t.xml_content)
    got = Counter(tuple(r) for r in df.collect())
    want = Counter(validation_brute_force(sf001, with_amount=True))
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def test_status_counts_equal_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    got = {tuple(r[:4]): tuple(r[4:]) for r in Rc.reconciliation_status_counts(
        t.worker_credit, t.declared_event, t.xml_content).collect()}
    want = defaultdict(lambda: [0, 0, 0, 0])
    for ev, entity, y, m, _, a_con, _, a_val, _, st in brute_force(sf001, "pay"):
        c = want[(y, m, entity, st)]
        loan_only, event_only = ev is None, a_con is None and a_val is None and ev is not None
        c[0] += 1
        c[1] += not loan_only and not event_only
        c[2] += loan_only
        c[3] += event_only
    assert got == {k: tuple(v) for k, v in want.items()}


def test_three_status_fund_bases_equals_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    df = Rc.reconcile_three_status_fund_bases(t.worker_credit, t.declared_event, t.xml_content, 2025, 1)
    got = Counter(tuple(r) for r in df.collect())
    want = Counter(three_status_brute_force(sf001, 2025, 1, "fund_base"))
    assert got == want and sum(got.values()) > 0, (list((got - want).items())[:3], list((want - got).items())[:3])
