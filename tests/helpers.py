import datetime as dt
import decimal
import os

import duckdb

TABLES = ("worker_credit", "declared_event", "xml_content", "employee", "allowance_object", "allowance",
          "payment_type", "payroll_object", "entity", "app_user", "user_entity")


def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


def norm(v):
    if isinstance(v, float):
        return decimal.Decimal(str(round(v, 6))).normalize()
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=key)


def sql_rows(con, sql, columns):
    cur = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql}) q")
    return sorted((tuple(norm(v) for v in r) for r in cur.fetchall()), key=key)


def shuffled_bytes(df):
    """Rows of a query whose joins are not broadcast unless it says so, and the bytes that its shuffles wrote."""
    conf, plain = df.sparkSession.conf, {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    kept = {k: conf.get(k) for k in plain}

    def written(node):
        own = node.metrics().apply("dataSize").value() if node.nodeName() == "Exchange" else 0
        return own + sum(written(node.children().apply(i)) for i in range(node.children().size()))

    try:
        for k, v in plain.items():
            conf.set(k, v)
        return df.collect(), written(df._jdf.queryExecution().executedPlan())
    finally:
        for k, v in kept.items():
            conf.set(k, v)
