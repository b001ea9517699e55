"""The change log of a keyed topic and the progress of readers, through stops and resumes."""

from __future__ import annotations

import os
import random

from kestrel.operators.records import compact_records
from kestrel.streaming import changelog, progress
from test_streams import batch_of, land, stream_of


def plain_changes(rows):
    live, found = {}, []
    for offset, key, value in sorted(rows, key=lambda row: row[0]):
        if key is None:
            continue
        old = live.get(key)
        if value is not None or old is not None:
            found.append((offset, key, "delete" if value is None else "insert" if old is None else "update", old, value))
        live[key] = value
    return found


def test_changes_survive_stops_and_lead_to_the_live_view(spark, scratch_dir):
    landing, sink, checkpoint = (os.path.join(scratch_dir, name) for name in ("landing", "sink", "checkpoint"))
    draw = random.Random(4)
    rows = [(offset * 3, draw.choice(["a", "b", "c", None]), draw.choice([None, "1", "1", "2", ""])) for offset in range(60)]
    for begin in range(0, 60, 20):
        part = rows[begin:begin + 20]
        draw.shuffle(part)
        land(spark, landing, part)
        changelog.log_changes(stream_of(spark, landing), sink, checkpoint, topic="t")
    changelog.log_changes(stream_of(spark, landing), sink, checkpoint, topic="t")  # nothing new
    changes = changelog.read_changes(spark, sink)
    found = sorted((row["offset"], row["key"], row["change"], row["old_value"], row["new_value"]) for row in changes.collect())
    assert [row[:3] for row in found] == [row[:3] for row in plain_changes(rows)]
    assert found == plain_changes(rows)
    view = {(row["key"], row["value"], row["offset"], row["timestamp"]) for row in changelog.apply_changes(changes).collect()}
    live = compact_records(batch_of(spark, landing).filter("key is not null"), "t").collect()
    assert view == {(row["key"], row["value"], row["offset"], row["timestamp"]) for row in live}


def test_progress_of_two_readers(spark, scratch_dir):
    landing, notes = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "notes")
    read: list[int] = []

    def run(reader: str) -> None:
        progress.read_and_note(stream_of(spark, landing), reader, notes, os.path.join(scratch_dir, reader),
                               lambda batch: read.append(batch.count()) if reader == "stopped" else None)

    land(spark, landing, [(0, "a", "1"), (5, "a", "1")])
    run("complete")
    run("stopped")
    land(spark, landing, [(9, "a", "1"), (20, "b", None)])
    land(spark, landing, [(3, "a", "1")], partition=1)
    run("complete")
    found = {tuple(row) for row in progress.reader_progress(spark, notes, batch_of(spark, landing)).collect()}
    assert found == {("complete", "t", 0, 21, 21, 0, 0), ("complete", "t", 1, 4, 4, 0, 0),
                     ("stopped", "t", 0, 6, 21, 15, 2), ("stopped", "t", 1, 3, 4, 1, 1)}
    read.clear()
    run("stopped")
    assert sum(read) == 3
    assert progress.reader_progress(spark, notes, batch_of(spark, landing)).filter("lag <> 0 or unread <> 0").count() == 0
