"""Shredding of parsed event documents into flat rows.

Every repeating level is modelled as an array. Instead of a chain of nested
``explode`` generators, the levels are flattened with higher-order functions
(``transform`` + ``flatten``) into one array of row structs that carries the
parent values down, and that array is exploded once. This keeps the work in
one projection per document and gives exact outer semantics: a document with
no row node yields one all-null row with ``explode_outer`` and nothing with
``explode``.

Input frames carry ``EventId`` and ``Content`` (plus any other columns, which
are kept); output columns are listed per function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folhacheck.functions import documents as D
from folhacheck.functions.text import LOAN_RUBRICS


def _cut(c: Column, n: int) -> Column:
    return F.substring(c, 1, n)


def _money(c: Column, precision: int = 15) -> Column:
    return c.try_cast(f"decimal({precision},2)")


def _parsed(docs: DataFrame, schema: str, keep_bad: bool = False, strict: bool = False) -> DataFrame:
    """Parse once; keep only well-formed documents unless ``keep_bad``. With ``strict``, the first other one stops the job, which names its event."""
    return D.with_parsed(docs, schema, keep_bad=keep_bad, strict="EventId" if strict else None)


def _explode_rows(rows: str, keep_bad: bool) -> list[Column]:
    """The exploded row struct ``r`` and, with ``keep_bad``, a ``ParseError`` column.

    With ``keep_bad`` a document that does not parse yields exactly one row
    (``r`` null, ``ParseError`` 'blank' or 'malformed') so that it can be set
    aside with its event id by the caller from the same pass over the text;
    ``_drop_empty`` then removes the null rows of well-formed documents.
    """
    if not keep_bad:
        return [F.explode(F.expr(rows)).alias("r")]
    ok = D.parsed_ok(F.col("doc"))
    blank = F.col("Content").isNull() | (F.trim(F.col("Content")) == "")
    error = F.when(~ok, F.when(blank, F.lit("blank")).otherwise(F.lit("malformed")))
    return [error.alias("ParseError"), F.explode_outer(F.when(ok, F.expr(rows))).alias("r")]


def _drop_empty(rows: DataFrame, keep_bad: bool) -> DataFrame:
    return rows.filter(F.col("r").isNotNull() | F.col("ParseError").isNotNull()) if keep_bad else rows


def _error_col(keep_bad: bool) -> list[str]:
    return ["ParseError"] if keep_bad else []


PAY_ROWS = """
flatten(transform(coalesce(doc.evtRemun.dmDev, array()), d ->
  flatten(transform(coalesce(d.infoPerApur.ideEstabLot, array()), e ->
    flatten(transform(coalesce(e.remunPerApur, array()), r ->
      flatten(transform(coalesce(r.itensRemun, array()), i ->
        transform(coalesce(i.descFolha, array()), f ->
          named_struct('nrInsc', e.nrInsc, 'matricula', r.matricula, 'codRubr', i.codRubr,
                       'vrRubr', i.vrRubr, 'instFinanc', f.instFinanc, 'nrDoc', f.nrDoc,
                       'observacao', f.observacao))))))))))
"""


def pay_deductions(docs: DataFrame, keep: list[str] | None = None, keep_bad: bool = False, strict: bool = False) -> DataFrame:
    """One row per descFolha of pay documents (evtRemun).

    Columns: EventId, Cpf, BusinessKey, CnpjCno, Rubrica, ValorParcela,
    Financeira, Contrato, Observacao (+ ``keep``; + ParseError with
    ``keep_bad``, see ``_explode_rows``). Text is cut to the widths the
    declarations allow; an empty amount is null.
    """
    keep = keep or []
    p = _parsed(docs, D.PAY_SCHEMA, keep_bad, strict)
    rows = p.select("EventId", *keep, F.col("doc.evtRemun.ideTrabalhador.cpfTrab").alias("cpf"),
                    *_explode_rows(PAY_ROWS, keep_bad))
    return _drop_empty(rows, keep_bad).select(
        "EventId",
        _cut(F.col("cpf"), 11).alias("Cpf"),
        _cut(F.col("r.matricula"), 50).alias("BusinessKey"),
        _cut(F.col("r.nrInsc"), 14).alias("CnpjCno"),
        _cut(F.col("r.codRubr"), 10).alias("Rubrica"),
        _money(F.col("r.vrRubr")).alias("ValorParcela"),
        _cut(F.col("r.instFinanc"), 10).alias("Financeira"),
        _cut(F.col("r.nrDoc"), 50).alias("Contrato"),
        _cut(F.col("r.observacao"), 255).alias("Observacao"),
        *keep, *_error_col(keep_bad),
    )


TERMINATION_ROWS = """
flatten(transform(coalesce(doc.evtDeslig.infoDeslig.verbasResc.dmDev, array()), d ->
  flatten(transform(coalesce(d.infoPerApur.ideEstabLot, array()), e ->
    transform(coalesce(e.detVerbas, array()), v ->
      named_struct('nrInsc', e.nrInsc, 'codRubr', v.codRubr, 'vrRubr', v.vrRubr,
                   'instFinanc', v.descFolha[0].instFinanc, 'nrDoc', v.descFolha[0].nrDoc))))))
"""


def termination_items(docs: DataFrame, rubrics: tuple[str, ...] | None = LOAN_RUBRICS,
                      keep: list[str] | None = None, keep_bad: bool = False, strict: bool = False) -> DataFrame:
    """One row per detVerbas of termination documents (evtDeslig).

    Only items whose rubric is in ``rubrics`` (all when None). Lender and
    contract come from the item's first descFolha. Transfer is true when the
    document records a succession of employment (sucessaoVinc).
    Columns: EventId, Cpf, BusinessKey, CnpjCno, Rubrica, ValorParcela,
    Financeira, Contrato, Transfer (+ ``keep``; + ParseError with ``keep_bad``).
    """
    keep = keep or []
    p = _parsed(docs, D.TERMINATION_SCHEMA, keep_bad, strict)
    rows = p.select(
        "EventId", *keep,
        F.col("doc.evtDeslig.ideVinculo.cpfTrab").alias("cpf"),
        F.col("doc.evtDeslig.ideVinculo.matricula").alias("mat"),
        has_succession(F.col("Content")).alias("Transfer"),
        *_explode_rows(TERMINATION_ROWS, keep_bad),
    )
    rows = _drop_empty(rows, keep_bad)
    if rubrics is not None:
        in_rubrics = F.col("r.codRubr").isin(list(rubrics))
        rows = rows.filter(in_rubrics | F.col("ParseError").isNotNull() if keep_bad else in_rubrics)
    return rows.select(
        "EventId",
        F.col("cpf").alias("Cpf"),
        F.col("mat").alias("BusinessKey"),
        F.col("r.nrInsc").alias("CnpjCno"),
        F.col("r.codRubr").alias("Rubrica"),
        _money(F.col("r.vrRubr")).alias("ValorParcela"),
        F.col("r.instFinanc").alias("Financeira"),
        F.col("r.nrDoc").alias("Contrato"),
        "Transfer",
        *keep, *_error_col(keep_bad),
    )


def has_succession(content: Column) -> Column:
    """A well-formed document holds a sucessaoVinc element at any depth."""
    return F.size(D.elements_named(content, "sucessaoVinc")) > 0


FUND_BASE_ROWS = """
flatten(transform(coalesce(doc.evtBasesFGTS.infoFGTS.ideEstab, array()), e ->
  flatten(transform(coalesce(e.ideLotacao, array()), l ->
    flatten(transform(coalesce(l.infoTrabFGTS, array()), w ->
      transform(coalesce(w.eConsignado, array()), c ->
        named_struct('nrInsc', e.nrInsc, 'matricula', w.matricula, 'instFinanc', c.instFinanc,
                     'nrContrato', c.nrContrato, 'vreConsignado', c.vreConsignado))))))))
"""


def fund_base_credits(docs: DataFrame, keep: list[str] | None = None, keep_bad: bool = False, strict: bool = False) -> DataFrame:
    """One row per eConsignado of fund-base documents (evtBasesFGTS).

    Columns: EventId, Cpf, BusinessKey, CnpjCno, Financeira, Contrato,
    ValorParcela (+ ``keep``; + ParseError with ``keep_bad``).
    """
    keep = keep or []
    p = _parsed(docs, D.FUND_BASE_SCHEMA, keep_bad, strict)
    rows = p.select("EventId", *keep, F.col("doc.evtBasesFGTS.ideTrabalhador.cpfTrab").alias("cpf"),
                    *_explode_rows(FUND_BASE_ROWS, keep_bad))
    return _drop_empty(rows, keep_bad).select(
        "EventId",
        F.col("cpf").alias("Cpf"),
        F.col("r.matricula").alias("BusinessKey"),
        F.col("r.nrInsc").alias("CnpjCno"),
        F.col("r.instFinanc").alias("Financeira"),
        F.col("r.nrContrato").alias("Contrato"),
        _money(F.col("r.vreConsignado")).alias("ValorParcela"),
        *keep, *_error_col(keep_bad),
    )


BASES_ROWS = """
flatten(transform(coalesce(doc.evtCS.infoCS.ideEstab, array()), e ->
  flatten(transform(coalesce(e.ideLotacao, array()), l ->
    flatten(transform(coalesce(l.basesRemun, array()), b ->
      transform(coalesce(b.basesCp, array()), c ->
        named_struct('nrInsc', e.nrInsc, 'vrSalFam', c.vrSalFam, 'vrSalMat', c.vrSalMat))))))))
"""


def contribution_bases(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per basesCp of contribution-total documents (evtCS).

    A document without any basesCp gives exactly one row with null
    establishment and values. Columns: EventId, nrInsc, indApuracao,
    vrSalFam, vrSalMat (+ ``keep``).
    """
    keep = keep or []
    p = _parsed(docs, D.TOTALS_SCHEMA)
    rows = p.select("EventId", *keep, F.col("doc.evtCS.ideEvento.indApuracao").alias("indApuracao"),
                    F.explode_outer(F.expr(BASES_ROWS)).alias("r"))
    return rows.select(
        "EventId",
        F.col("r.nrInsc").alias("nrInsc"),
        "indApuracao",
        _money(F.col("r.vrSalFam"), 18).alias("vrSalFam"),
        _money(F.col("r.vrSalMat"), 18).alias("vrSalMat"),
        *keep,
    )


def contribution_credits(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per infoCRContrib of contribution-total documents (evtCS).

    A document without entries gives one all-null row (indApuracao stays).
    Columns: EventId, indApuracao, tpCR, vrCR, vrCRSusp (+ ``keep``).
    """
    keep = keep or []
    p = _parsed(docs, D.TOTALS_SCHEMA)
    rows = p.select("EventId", *keep, F.col("doc.evtCS.ideEvento.indApuracao").alias("indApuracao"),
                    F.explode_outer(F.col("doc.evtCS.infoCS.infoCRContrib")).alias("r"))
    return rows.select(
        "EventId",
        "indApuracao",
        F.col("r.tpCR").alias("tpCR"),
        _money(F.col("r.vrCR"), 18).alias("vrCR"),
        _money(F.col("r.vrCRSusp"), 18).alias("vrCRSusp"),
        *keep,
    )


# One row shape for everything a reconciliation reads from declarations.
_DECLARED = ("named_struct('Kind', {kind}, 'cpf', {cpf}, 'matricula', {mat}, 'nrInsc', {insc}, 'codRubr', {rubr}, "
             "'vrRubr', {val}, 'instFinanc', {fin}, 'nrDoc', {doc})")


def _declared(kind, cpf, mat, insc, rubr, val, fin, doc) -> str:
    return _DECLARED.format(kind=f"'{kind}'", cpf=cpf, mat=mat, insc=insc, rubr=rubr, val=val, fin=fin, doc=doc)


def _declared_rows_expr(rubrics: tuple[str, ...]) -> str:
    rub = ", ".join(f"'{r}'" for r in rubrics)
    pay_cpf = "doc.evtRemun.ideTrabalhador.cpfTrab"
    term_cpf, term_mat = "doc.evtDeslig.ideVinculo.cpfTrab", "doc.evtDeslig.ideVinculo.matricula"
    fund_cpf = "doc.evtBasesFGTS.ideTrabalhador.cpfTrab"
    pay = f"transform({PAY_ROWS}, x -> " + _declared(
        "deduction", *[f"left({value}, {width})" for value, width in (
            (pay_cpf, 11), ("x.matricula", 50), ("x.nrInsc", 14), ("x.codRubr", 10))], "x.vrRubr", "left(x.instFinanc, 10)", "left(x.nrDoc, 50)") + ")"
    term = f"transform(filter({TERMINATION_ROWS}, x -> x.codRubr IN ({rub})), x -> " + _declared(
        "termination", term_cpf, term_mat, "x.nrInsc", "x.codRubr", "x.vrRubr", "x.instFinanc", "x.nrDoc") + ")"
    transfer = "array(" + _declared(
        "transfer", term_cpf, term_mat, "CAST(NULL AS STRING)", "CAST(NULL AS STRING)", "CAST(NULL AS STRING)",
        "CAST(NULL AS STRING)", "CAST(NULL AS STRING)") + ")"
    fund = f"transform({FUND_BASE_ROWS}, x -> " + _declared(
        "deduction", fund_cpf, "x.matricula", "x.nrInsc", "''", "x.vreConsignado", "x.instFinanc",
        "x.nrContrato") + ")"
    return (f"concat(IF(EventTypeEnum = 8, {pay}, array()), "
            f"IF(EventTypeEnum = 25, {term}, array()), "
            f"IF(EventTypeEnum = 25 AND _transfer, {transfer}, array()), "
            f"IF(EventTypeEnum = 47, {fund}, array()))")


def declaration_rows(docs: DataFrame, keep: list[str] | None = None, keep_bad: bool = False,
                     rubrics: tuple[str, ...] = LOAN_RUBRICS) -> DataFrame:
    """Every row a reconciliation reads from declarations, from one parse per document.

    ``docs`` carries EventId, EventTypeEnum and Content. Each document is
    parsed once with the combined schema and yields, by its event type:
    8 (pay) one ``deduction`` row per descFolha; 47 (fund base) one
    ``deduction`` row per eConsignado (Rubrica ''); 25 (termination) one
    ``termination`` row per detVerbas whose rubric is in ``rubrics`` (lender
    and contract of its first descFolha) and, when the document records a
    succession of employment, one ``transfer`` row. With ``keep_bad`` a
    document that does not parse yields one row with its ``ParseError``. Texts of
    pay documents are cut to the widths that ``pay_deductions`` gives them.

    Columns: EventId, Kind, Cpf, BusinessKey, CnpjCno, Rubrica, ValorParcela,
    Financeira, Contrato (+ ``keep``; + ParseError with ``keep_bad``).
    """
    keep = keep or []
    p = _parsed(docs, D.DECLARATIONS_SCHEMA, keep_bad)
    p = p.withColumn("_transfer", (F.col("EventTypeEnum") == 25) & has_succession(F.col("Content")))
    rows = p.select("EventId", *keep, *_explode_rows(_declared_rows_expr(rubrics), keep_bad))
    return _drop_empty(rows, keep_bad).select(
        "EventId",
        F.col("r.Kind").alias("Kind"),
        F.col("r.cpf").alias("Cpf"),
        F.col("r.matricula").alias("BusinessKey"),
        F.col("r.nrInsc").alias("CnpjCno"),
        F.col("r.codRubr").alias("Rubrica"),
        _money(F.col("r.vrRubr")).alias("ValorParcela"),
        F.col("r.instFinanc").alias("Financeira"),
        F.col("r.nrDoc").alias("Contrato"),
        *keep, *_error_col(keep_bad),
    )
