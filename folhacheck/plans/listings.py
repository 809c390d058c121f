"""Listings of payroll entries and operator access, joined to their lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Report label of each kind of pay slip (exact, case-sensitive names).
PAYMENT_LABELS = {
    "CONTRA_CHEQUE": "Salário Mensal",
    "CONTRA_CHEQUE_RETROATIVO": "Salário Mensal",
    "CONTRA_CHEQUE_INTERMITENTE": "Salário Mensal",
    "AUXILIO_MANUTENCAO_RELIGIOSO": "Salário Mensal",
    "FERIAS": "Férias",
    "DESCANSO_ANUAL_RELIGIOSO": "Férias",
    "RESCISAO": "Rescisão",
    "AJUSTE_FINAL_RELIGIOSO": "Rescisão",
    "DECIMO_TERCEIRO": "Décimo Terceiro",
    "ADIANTAMENTO": "Ajuda de Custo",
    "RPA": "RPS",
    "ADIANTAMENTO_SALARIO": "Adiantamento Salário",
    "Reembolso_Despesa_Viagem": "Reembolso viagem",
    "MOBILIDADE": "Mobilidade",
}


def payment_label(c) -> F.Column:
    m = F.create_map(*[F.lit(x) for kv in PAYMENT_LABELS.items() for x in kv])
    return m[c]


def payroll_entry_listing(entries: DataFrame, allowances: DataFrame, employees: DataFrame,
                          payment_types: DataFrame, since) -> DataFrame:
    """Payroll entries adjusted since a date, with enrolment, employee, payment
    kind label, rubric text and inclusion flag.

    The three lookups are small next to the entry table; Spark chooses the
    join strategy from their measured size at run time.
    """
    e = entries.filter(F.col("datetime_1") >= F.lit(since).cast("timestamp_ntz"))
    j = (e.join(allowances, "id_allowance")
         .join(employees, e["pk"] == employees["id_enrollment"])
         .join(payment_types.withColumnRenamed("object", "_pt"), "id_type_payment"))
    verba = F.concat(F.coalesce("code", F.lit("")), F.lit("-"), F.coalesce("name", F.lit("")))
    inc = F.when(F.col("type") == 0, F.lit("Exclusão")).otherwise(F.lit("Inclusão"))
    return j.select("id_allowance_object", "matricula", "id_enrollment", "enrollment_code", "name_first",
                    payment_label(F.col("_pt")).alias("tipo_pagamento"), verba.alias("verba"), inc.alias("inc_exc"),
                    F.col("money_1").alias("referencia"), F.col("money_2").alias("value"),
                    F.col("datetime_1").alias("data_reajuste"), F.col("char_1").alias("fixado_por"))


def payroll_entries_of_enrolment(entries: DataFrame, allowances: DataFrame, employees: DataFrame,
                                 payment_types: DataFrame, objects: DataFrame, matricula: str) -> DataFrame:
    """Payroll entries of one enrolment with rubric, payment kind and attachment object."""
    emp = employees.filter(F.col("matricula") == F.lit(matricula)).select("id_enrollment")
    j = (entries.join(emp, entries["pk"] == emp["id_enrollment"])
         .join(allowances, "id_allowance")
         .join(payment_types.select("id_type_payment", F.col("object").alias("payment_object")), "id_type_payment")
         .join(objects.select("id_object", F.col("object").alias("attached_to")), "id_object"))
    return j.select("id_allowance_object", "id_enrollment", "code", "name", "payment_object", "attached_to", "type",
                    "money_2", "datetime_1")


def user_access_listing(links: DataFrame, users: DataFrame, entities: DataFrame, fragment: str = "|") -> DataFrame:
    """Access links of operators whose user name contains ``fragment`` (case sensitive)."""
    u = users.filter(F.col("UserName").contains(fragment)).select(F.col("Id").alias("UserId"), "UserName")
    e = entities.select(F.col("Id").alias("EntityId"), "Code", "Description")
    return links.join(u, "UserId").join(e, "EntityId").select("UserId", "UserName", "EntityId", "Code", "Description")
