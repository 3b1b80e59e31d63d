"""Streams over order-line files: a stopped and restarted stream ends with
the same tables as one batch computation, with out-of-order versions and
repeated rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotwise.sources.line_table import CurrentLinesTable
from lotwise.sources.schemas import SCHEMAS
from lotwise.streaming import order_lines as streams
from lotwise.streaming import outages
from tests.conftest import scale_dir


def split_feed(folder: str, parts: int):
    """The order-line rows in ``parts`` pieces.  Rows go to pieces by a hash
    of (line_id, updated_at), so versions of one line arrive in any order."""
    table = pq.read_table(os.path.join(folder, "order_lines.parquet"))
    frame = table.to_pandas()
    stamps = frame["updated_at"].astype("int64") // 1_000_000
    bucket = (frame["line_id"].astype("int64") * 7919 + stamps) % parts
    return table.schema, [frame[bucket == i] for i in range(parts)]


def write_piece(schema, piece, folder, index):
    import pyarrow as pa

    pq.write_table(pa.Table.from_pandas(piece, schema=schema, preserve_index=False),
                   os.path.join(folder, f"part-{index:03d}.parquet"))


def newest_versions(frame):
    best = {}
    for r in frame.to_dict("records"):
        if r["line_id"] not in best or r["updated_at"] > best[r["line_id"]]["updated_at"]:
            best[r["line_id"]] = r
    return best


def stamp(value):
    """A comparable UTC time without zone."""
    import pandas as pd

    value = pd.Timestamp(value)
    return value.tz_convert(None) if value.tzinfo is not None else value


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restarted_stream_matches_batch(spark, scale):
    import pandas as pd

    schema, pieces = split_feed(scale_dir(scale), 4)
    src = tempfile.mkdtemp(prefix="lotwise-src-")
    root = tempfile.mkdtemp(prefix="lotwise-stream-")
    for i in (0, 1):
        write_piece(schema, pieces[i], src, i)
    streams.follow_order_lines(spark, src, root, files_per_batch=1)
    # The stream stops here; more files arrive, one of them for the second
    # time, and it is started again from its checkpoint.
    for i, piece in ((2, 2), (3, 3), (4, 0)):
        write_piece(schema, pieces[piece], src, i)
    streams.follow_order_lines(spark, src, root)
    table = streams.follow_order_lines(spark, src, root)

    newest = newest_versions(pd.concat(pieces))
    units, lines = defaultdict(int), defaultdict(int)
    for r in newest.values():
        if r["payment_mode"] == "F":
            key = (r["sku"], None if pd.isna(r["org_id"]) else int(r["org_id"]), r["order_day"])
            units[key] += int(r["quantity"])
            lines[key] += 1
    daily = {(r["sku"], r["org_id"], r["order_day"]): (r["units"], r["lines"]) for r in table.daily_units().collect()}
    assert daily == {k: (units[k], lines[k]) for k in lines}
    got = [(r["line_id"], stamp(r["updated_at"])) for r in table.read().select("line_id", "updated_at").collect()]
    assert sorted(got) == sorted((k, stamp(v["updated_at"])) for k, v in newest.items())


def line(spark, line_id, units, version, mode="F"):
    """One version of an order line, made up for the test."""
    day = dt.date(2022, 7, 20)
    at = dt.datetime(2022, 7, 20, version, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(line_id, 1, 1, 5, None, day, None, units, mode, None, None, at, at)],
                                 SCHEMAS["order_lines"])


def test_repeated_batches_and_corrections_move_units_once(spark):
    table = CurrentLinesTable(spark, tempfile.mkdtemp(prefix="lotwise-lines-"), n_parts=4)
    assert table.read().count() == table.daily_units().count() == 0

    def units():
        return [(r["units"], r["lines"]) for r in table.daily_units().collect()]

    table.merge(line(spark, 1, 3, 2), 0)
    table.merge(line(spark, 1, 9, 1), 1)  # an older version comes late
    assert units() == [(3, 1)]
    table.merge(line(spark, 1, 4, 3), 2)
    table.merge(line(spark, 1, 7, 4), 2)  # batch 2 is already in the table
    assert units() == [(4, 1)]
    table.merge(line(spark, 1, 4, 5, "R"), 3)
    assert units() == [] and table.read().first()["payment_mode"] == "R"


def test_merge_records_only_what_changed(spark):
    """A line that the batch leaves as it was changes no units."""
    table = CurrentLinesTable(spark, tempfile.mkdtemp(prefix="lotwise-lines-"), n_parts=1)
    table.merge(line(spark, 1, 3, 2).union(line(spark, 2, 5, 2)))
    table.merge(line(spark, 2, 6, 3))
    changes = spark.read.parquet(f"{table.base}/changes")
    assert sorted((r["units"], r["lines"]) for r in changes.collect()) == [(1, 0), (8, 2)]


def test_merge_rewrites_only_the_parts_it_touches(spark):
    table = CurrentLinesTable(spark, tempfile.mkdtemp(prefix="lotwise-lines-"), n_parts=8)
    first = line(spark, 0, 1, 1)
    for i in range(1, 40):
        first = first.union(line(spark, i, 1, 1))
    table.merge(first.coalesce(1))
    files = set(table.read().inputFiles())
    table.merge(line(spark, 7, 2, 2))
    now = set(table.read().inputFiles())
    assert len(files - now) == len(now - files) == 1 and len(files & now) == len(files) - 1
    assert table.read().count() == 40


def test_late_snapshots_and_lines_change_earlier_outages(spark):
    """Made-up snapshots and lines: the outage ends sooner, and sold more before it, once all rows are in."""
    source, root = tempfile.mkdtemp(prefix="lotwise-src-"), tempfile.mkdtemp(prefix="lotwise-stream-")

    def at(day, hour):
        return dt.datetime(2022, 7, day, hour, tzinfo=dt.timezone.utc)

    def snapshots(name, *rows):
        spark.createDataFrame([(5, 1, at(21, h), a) for h, a in rows], SCHEMAS["availability_log"]).coalesce(1).write.parquet(f"{source}/availability_log-{name}.parquet")

    def found():
        return [(r["out_at"].hour, r["back_at"] and r["back_at"].hour, r["units_before"], r["units_during"], r["lost_units"])
                for r in outages.outage_losses_stream(spark, source, root).collect()]

    snapshots(1, (2, 0), (20, 1))
    line(spark, 1, 8, 4).withColumn("org_id", F.lit(1)).write.parquet(f"{source}/order_lines-1.parquet")
    assert found() == [(2, 20, 8, 0, 6.0)]
    assert found() == [(2, 20, 8, 0, 6.0)]
    snapshots(2, (14, 1), (14, 0), (8, None), (5, 0))
    line(spark, 1, 16, 5).withColumn("org_id", F.lit(1)).write.parquet(f"{source}/order_lines-2.parquet")
    assert found() == [(2, 14, 16, 0, 8.0)]
