"""The current-version stream on made-up event and document files: a late row
replaces an earlier version only when it is later, ties go to the higher id,
a restart resumes from the checkpoints, compaction changes nothing, and a
document arriving after its event is seen. All rows are made up for the test."""

import datetime as dt
import os
import tempfile

from folhacheck.streaming import current_events as S

T = dt.datetime(2025, 2, 1)


def events(spark, rows):
    full = [(i, t, 6 if s is None else s, "E", k, 2025, 1, ts, "1", "1", None) for i, t, k, ts, s in rows]
    return spark.createDataFrame(full, S.EVENT_SCHEMA)


def drop(spark, df, folder, name):
    df.write.mode("overwrite").parquet(os.path.join(folder, name))


def test_stream_keeps_latest_version_across_restart_and_compaction(spark):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    ev_in, doc_in = os.path.join(base, "events"), os.path.join(base, "documents")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "checkpoint")
    drop(spark, events(spark, [(1, 8, "A", T, 6), (2, 8, "B", T, 7), (3, 8, None, T, 6)]), ev_in, "f1")
    drop(spark, spark.createDataFrame([(1, 0, "<eSocial><x/></eSocial>"), (2, 0, "<eSocial><x>"),
                                       (1, 1, "<recibo/>")], S.CONTENT_SCHEMA), doc_in, "d1")
    first = {r.BusinessKey: (r.EventId, r.EventStatusEnum, r.DocumentValid)
             for r in S.run(spark, os.path.join(ev_in, "*"), os.path.join(doc_in, "*"), out, ckpt).collect()}
    assert first == {"A": (1, 6, True), "B": (2, 7, False)}
    assert S.compact(spark, out) >= 0
    # Later: a newer A, an older B that must not win, a tie on B's date with a higher id, and A's document.
    drop(spark, events(spark, [(4, 8, "A", T + dt.timedelta(days=1), 0), (5, 8, "B", T - dt.timedelta(days=1), 6),
                               (6, 8, "B", T, 6)]), ev_in, "f2")
    drop(spark, spark.createDataFrame([(4, 0, "<eSocial/>")], S.CONTENT_SCHEMA), doc_in, "d2")
    second = {r.BusinessKey: (r.EventId, r.EventStatusEnum, r.DocumentValid)
              for r in S.run(spark, os.path.join(ev_in, "*"), os.path.join(doc_in, "*"), out, ckpt).collect()}
    assert second == {"A": (4, 0, True), "B": (6, 6, None)}
    S.compact(spark, out)
    again = {r.BusinessKey: (r.EventId, r.EventStatusEnum, r.DocumentValid)
             for r in S.current_table(spark, out).collect()}
    assert again == second
    # Right after a compaction the snapshot is the answer, so versions are not compared again.
    assert "max(struct(ClientReceivedDate" not in S.current_table(spark, out)._jdf.queryExecution().executedPlan().toString()


def test_finding_the_newest_snapshot_scans_no_older_one(spark, tmp_path):
    out = str(tmp_path / "out")
    checked = spark.createDataFrame([(1, True)], "ReferenceId long, Valid boolean")
    drop(spark, checked, out, "document_checks")

    def write(batch, rows):
        full = [(8, k, 2025, 1, T, i, 6) for i, k in rows]
        drop(spark, spark.createDataFrame(full, "EventTypeEnum int, BusinessKey string, RelatedYear int, RelatedMonth int, ClientReceivedDate timestamp_ntz, "
                                                "EventId long, EventStatusEnum int"), os.path.join(out, "changes"), f"batch={batch}")

    current = lambda: {(r.BusinessKey, r.EventId, r.DocumentValid) for r in S.current_table(spark, out).collect()}
    write(0, [(1, "A")])
    assert S.compact(spark, out) == 0
    write(1, [(2, "B")])
    write(2, [])
    assert current() == {("A", 1, True), ("B", 2, None)}
    assert S.compact(spark, out) == 1  # a batch without rows is passed over
    # A damaged file, made up for the test, in the older snapshot.
    (tmp_path / "out" / "snapshots" / "upto=0" / "part-99999.parquet").write_text("damaged")
    assert current() == {("A", 1, True), ("B", 2, None)}
    assert S.compact(spark, out) == 1
