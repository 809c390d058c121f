"""Access to the project's tables, stored as Parquet under one folder or in a database of the catalog.

Each table is read lazily with ``spark.read.parquet``; Catalyst prunes columns
and pushes filters into the scan, so jobs select from the full tables and let
the optimizer read only what they use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "worker_credit", "declared_event", "xml_content", "employee", "allowance_object", "allowance",
    "payment_type", "payroll_object", "entity", "app_user", "user_entity",
)


#: Before the name of a database that is given in place of a folder.
CATALOG = "catalog:"


class Tables:
    """Lazy handle on the tables of one folder, or of a database: ``Tables(spark, "catalog:payroll").worker_credit``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        if self.root.startswith(CATALOG):
            return self.spark.table(f"`{self.root.removeprefix(CATALOG)}`.{name}")
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.read(name)
        raise AttributeError(name)
