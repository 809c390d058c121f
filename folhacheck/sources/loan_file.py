"""Loading of loan exports (JSON arrays of row objects) into the loan table.

A file is split among tasks (see ``json_array``), and its objects are parsed with
an explicit all-text schema, so a value of the wrong type never fails the read; each field is then converted with ``try_cast`` and
rows whose required fields are missing or do not convert go to a quarantine
with their text and a reason. The loaded rows are written under a batch
folder named from the input path, so loading the same file again replaces
that batch and leaves the table as it was.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folhacheck.sources.json_array import array_objects

LOAN_COLUMNS = {
    "Id": "bigint", "MainEntityCode": "string", "Year": "int", "Month": "int", "Competencia": "string",
    "IfConcessoraCodigo": "int", "IfConcessoraDescricao": "string", "Contrato": "string", "Cpf": "string",
    "Matricula": "string", "NomeTrabalhador": "string", "InscricaoEmpregadorCodigo": "int",
    "NumeroInscricaoEmpregador": "string", "InscricaoEstabelecimentoCodigo": "int",
    "NumeroInscricaoEstabelecimento": "string", "TotalParcelas": "int", "ValorParcela": "decimal(15,2)",
    "ValorEmprestimo": "decimal(15,2)", "ValorLiberado": "decimal(15,2)", "DataInicioContrato": "timestamp_ntz",
    "DataFimContrato": "timestamp_ntz", "DataCadastro": "timestamp_ntz", "DataAlteracao": "timestamp_ntz",
    "CompetenciaInicioDesconto": "string", "CompetenciaFimDesconto": "string", "Rubrica": "string",
    "QtdPagamentos": "int", "QtdEscrituracoes": "int", "Usuario": "string",
}
REQUIRED = ("Id", "Year", "Month", "Matricula", "Cpf", "ValorParcela")
RAW = "_raw"


def raw_schema() -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in LOAN_COLUMNS]
                        + [T.StructField(RAW, T.StringType())])


def _convert(c: str, dtype: str) -> Column:
    raw = F.col(c)
    if dtype.startswith("timestamp"):
        return F.regexp_replace(F.trim(raw), "T", " ").try_cast(dtype)
    if dtype.startswith("decimal"):
        return F.trim(raw).try_cast(dtype)
    if dtype == "string":
        return raw
    return F.trim(raw).try_cast(dtype)


def read_loan_file(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(loaded rows, quarantined rows) of a loan export.

    Quarantine columns: Text (the object as read, or the malformed text) and Reason.
    The checked rows are kept in the session's checkpoint folder, so each object is
    parsed once however often the two results are used.
    """
    # The parse is produced by a generator, which the optimizer doesn't repeat for every field.
    parsed = F.from_json(F.when(F.col("whole"), F.col("text")), raw_schema(), {"columnNameOfCorruptRecord": RAW})
    raw = array_objects(spark, path).select("text", "whole", F.explode(F.array(parsed)).alias("o")).select("text", "whole", "o.*")
    conv = raw.select(*[_convert(c, t).alias(c) for c, t in LOAN_COLUMNS.items()],
                      *[F.col(c).alias(f"_s_{c}") for c in REQUIRED], F.col("text").alias("Text"),
                      (~F.col("whole") | F.col(RAW).isNotNull()).alias("_bad"))
    reason = F.when(F.col("_bad"), F.lit("malformed object"))
    for c in REQUIRED:
        reason = reason.when(F.col(f"_s_{c}").isNull() | (F.trim(F.col(f"_s_{c}")) == ""), F.lit(f"missing {c}"))
        reason = reason.when(F.col(c).isNull(), F.lit(f"bad {c}"))
    reason = reason.otherwise(F.lit(None))
    text = F.when(reason.isNotNull(), F.col("Text"))
    staged = conv.select(*LOAN_COLUMNS, text.alias("Text"), reason.alias("Reason")).checkpoint()
    return staged.filter(F.col("Reason").isNull()).select(*LOAN_COLUMNS), staged.filter(F.col("Reason").isNotNull()).select("Text", "Reason")


def batch_name(path: str) -> str:
    """Stable name of the batch a file loads into: the same file always maps to the same batch."""
    return hashlib.sha1(path.encode()).hexdigest()[:16]


def load_loan_file(spark: SparkSession, path: str, table_root: str, quarantine_root: str) -> DataFrame:
    """Load one export into the loan table folder; returns the loaded batch as stored."""
    loaded, quarantined = read_loan_file(spark, path)
    batch = batch_name(path)
    target = os.path.join(table_root, f"batch={batch}")
    # Rebalancing brings a period's rows together, so that it gets few files.
    loaded.hint("rebalance", "Year", "Month").write.mode("overwrite").partitionBy("Year", "Month").parquet(target)
    quarantined.write.mode("overwrite").parquet(os.path.join(quarantine_root, f"batch={batch}"))
    return spark.read.parquet(target)
