"""CSV upload, typed CSV import and the report archive, on rows the tests write."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import types as T

from bankpulse.sources import archive, csv_import


def _write(path: str, text: str) -> str:
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write(text)
    return path


def test_type_inference_and_values_as_written(spark, scratch_dir):
    # Made-up upload with odd fields: blanks, a NULL text, slashes, a mixed column.
    text = (
        "user_ref,created_date,age,score,flag,note,mixed\n"
        "u1,2024-01-05,31,1.5,true,a/b,1\n"
        "u2,2024-02-06,,2,False,NULL,x\n"
        "u3,2024-03-07,45,3e2,,,2\n"
    )
    path = _write(f"{scratch_dir}/upload", text)
    loaded = csv_import.load_csv_to_table(spark, path, "upload_case")
    types = {f.name: f.dataType for f in loaded.schema.fields}
    assert types == {
        "user_ref": T.StringType(),
        "created_date": T.StringType(),
        "age": T.LongType(),
        "score": T.DoubleType(),
        "flag": T.BooleanType(),
        "note": T.StringType(),
        "mixed": T.StringType(),
    }
    rows = {r.user_ref: r for r in loaded.collect()}
    assert rows["u1"].note == "a/b" and rows["u2"].note == "NULL" and rows["u3"].note is None
    assert rows["u2"].age is None and rows["u3"].score == 300.0 and rows["u2"].flag is False
    assert csv_import.loaded_row_report(loaded).count() == 1


def test_reload_replaces_table(spark, scratch_dir):
    first = _write(f"{scratch_dir}/a", "k,v\nx,1\ny,2\n")
    second = _write(f"{scratch_dir}/b", "k,v\nz,3\n")
    csv_import.load_csv_to_table(spark, first, "replace_case")
    again = csv_import.load_csv_to_table(spark, second, "replace_case")
    assert [tuple(r) for r in again.collect()] == [("z", 3)]


def test_typed_import_quarantines_bad_lines(spark, scratch_dir):
    # Made-up export with a bad timestamp, a bad score and a short line .
    text = (
        ",user_ref,recorded_ts,nps\n"
        "0,u1,2024-03-01T12:34:56.123456,100\n"
        "1,u1,2024-03-01T12:34:56.123456,100\n"
        "2,u2,not-a-time,0\n"
        "3,u3,2024-03-02T00:00:00,abc\n"
        "4,u4,2024-03-03T08:00:00,\n"
        "5,u5\n"
    )
    path = _write(f"{scratch_dir}/export", text)
    quarantine = f"{scratch_dir}/quarantine"
    rows = csv_import.read_typed_csv(spark, path, csv_import.NPS_EXPORT_SCHEMA, quarantine_path=quarantine).collect()
    assert sorted((r.user_ref, r.nps) for r in rows) == [("u1", 100), ("u1", 100), ("u4", None)]
    assert rows[0].recorded_ts == dt.datetime(2024, 3, 1, 12, 34, 56, 123456)
    bad = spark.read.parquet(quarantine).select("user_ref").collect()
    assert all(r.source_file for r in spark.read.parquet(quarantine).select("source_file").collect())
    assert sorted(r.user_ref for r in bad) == ["u2", "u3", "u5"]


def test_archive_replaces_only_its_snapshot(spark, scratch_dir):
    path = f"{scratch_dir}/archive"
    def report(n):
        return spark.createDataFrame([(dt.date(2024, 12, 1), n)], "month date, customer_count long")

    archive.archive_report(report(1), path, "2025-01-01")
    archive.archive_report(report(2), path, "2025-02-01")
    archive.archive_report(report(3), path, "2025-01-01")
    assert archive.stored_dates(spark, path) == [dt.date(2025, 1, 1), dt.date(2025, 2, 1)]
    assert archive.read_snapshot(spark, path, "2025-01-01").first().customer_count == 3
    assert archive.read_snapshot(spark, path, "2025-02-01").first().customer_count == 2
    calls = []
    replay = archive.replay_or_compute(spark, path, "2025-02-01", lambda: calls.append(1) or report(9))
    assert calls == [] and replay.first().customer_count == 2
    assert replay.columns == ["snapshot_date", "month", "customer_count"]
    fresh = archive.replay_or_compute(spark, path, "2025-03-01", lambda: report(7))
    assert fresh.first().customer_count == 7
