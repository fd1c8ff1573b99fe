"""Lines of growing files arrive once and in full, wherever the appends were cut. All lines are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import cyclewatch.sources.growing_logs as source
import cyclewatch.streaming.files as job
from cyclewatch.sources.text_logs import read_log_files

TEXT = "première ligne\r\n\n🔄 redémarrage\n" + "long " * 300 + "\n  tail\t\n".replace("\t", " ") + "end ✓\n"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_appends_cut_at_any_byte(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(source, "BACK_BYTES", 7)
    logs, out = tmp_path / "logs", str(tmp_path / "out")
    logs.mkdir()
    draw = random.Random(3)
    files = {f"job {i}.log": (TEXT * (i + 1)).encode() for i in range(4)}
    done = dict.fromkeys(files, 0)
    seen = []
    for turn in range(5):
        for i, (name, data) in enumerate(files.items()):
            if i > turn:  # appears later
                continue
            end = len(data) if turn == 4 else draw.randint(done[name], len(data))
            with open(logs / name, "ab") as file:
                file.write(data[done[name]:end])
            done[name] = end
        rows = _rows(job.read_followed_lines(spark, job.follow_log_files(spark, str(logs), out)))
        assert set(seen) <= set(rows) and len(rows) == len(set(rows))  # delivered rows never change
        seen = rows
    assert seen == _rows(read_log_files(spark, str(logs)))
    assert _rows(job.read_followed_lines(spark, job.follow_log_files(spark, str(logs), out))) == seen


@pytest.mark.parametrize("stopped_at", ["counts", "lines"])
def test_a_repeated_batch_writes_the_same_rows(spark, tmp_path, monkeypatch, stopped_at):
    logs, out = tmp_path / "logs", str(tmp_path / "out")
    logs.mkdir()
    (logs / "a.log").write_bytes(b"one\ntw")
    job.follow_log_files(spark, str(logs), out)
    with open(logs / "a.log", "ab") as file:
        file.write(b"o\nthree\nfo")
    write = job.write_batch

    def stop(rows, table, batch_id):
        if table.endswith(stopped_at):
            raise OSError("stopped")
        return write(rows, table, batch_id)

    monkeypatch.setattr(job, "write_batch", stop)
    with pytest.raises(Exception, match="stopped"):
        job.follow_log_files(spark, str(logs), out)
    monkeypatch.setattr(job, "write_batch", write)
    with open(logs / "a.log", "ab") as file:
        file.write(b"ur\n")
    table = job.follow_log_files(spark, str(logs), out)
    assert _rows(job.read_followed_lines(spark, table)) == [
        ("a", i + 1, text) for i, text in enumerate(("one", "two", "three", "four"))]


def test_a_batch_is_counted_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(source, "PIECE_BYTES", 11)
    logs, out = tmp_path / "logs", str(tmp_path / "out")
    logs.mkdir()
    (logs / "a.log").write_bytes(b"one\ntwo\nthree\nfour\n")
    (logs / "b.log").write_bytes(b"other\n")
    write, plans = job.write_batch, []

    def spy(rows, table, batch_id):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return write(rows, table, batch_id)

    monkeypatch.setattr(job, "write_batch", spy)
    job.follow_log_files(spark, str(logs), out)
    assert len(plans) == 2 and sum(plan.count("max(n#") for plan in plans) == 1
    # Counts stored with these two columns only are taken up as well.
    totals = spark.read.parquet(f"{out}/counts/version=0").groupBy("source").agg(F.max("lines").alias("lines"))
    spark.createDataFrame(totals.collect(), totals.schema).write.mode("overwrite").parquet(f"{out}/counts/version=0")
    with open(logs / "a.log", "ab") as file:
        file.write(b"five\nsix\nseven\n")
    rows = _rows(job.read_followed_lines(spark, job.follow_log_files(spark, str(logs), out)))
    assert rows == sorted([("b", 1, "other"), *[("a", n, text) for n, text in enumerate(
        ("one", "two", "three", "four", "five", "six", "seven"), 1)]])


def test_large_files_are_read_in_pieces(tmp_path, monkeypatch):
    monkeypatch.setattr(source, "PIECE_BYTES", 11)
    (tmp_path / "a.log").write_bytes(TEXT.encode() + b"unfinished")
    reader = source.GrowingLogsReader({"path": f"file:{tmp_path}"})
    pieces = reader.partitions(reader.initialOffset(), reader.latestOffset())
    lines = [line for piece in pieces for batch in reader.read(piece) for line in batch["line"].to_pylist()]
    assert len(pieces) > 100 and lines == [x.removesuffix("\r") for x in TEXT.split("\n")[:-1]]


def test_small_files_share_tasks(tmp_path):
    for i in range(300):
        (tmp_path / f"{i}.log").write_bytes(f"line of {i}\nanother\n".encode())
    reader = source.GrowingLogsReader({"path": f"file:{tmp_path}"})
    tasks = reader.partitions(reader.initialOffset(), reader.latestOffset())
    lines = [tuple(row.values()) for task in tasks for batch in reader.read(task) for row in batch.to_pylist()]
    assert len(tasks) < 5
    assert sorted(lines) == sorted((str(i), 0, n, line) for i in range(300)
                                   for n, line in ((1, f"line of {i}"), (2, "another")))
