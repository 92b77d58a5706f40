"""Jobs that start at the end of a topic or folder, and go on where they stopped."""

from __future__ import annotations

from collections import Counter

import pytest
from rasflow.schemas import EVENT_COLUMNS
from rasflow.sources.files import stream_log_files

NO_TIME = [c for c in EVENT_COLUMNS if c != "time"]


def bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_only_new_log_files_also_after_a_restart(spark, tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()

    def run():
        found = stream_log_files(spark, str(folder), from_head=False, checkpoint=str(tmp_path / "checkpoint"))
        (found.writeStream.format("parquet").option("path", str(tmp_path / "out"))
         .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination())

    (folder / "old file.log").write_text("old\n")  # made-up lines
    run()
    (folder / "while stopped.log").write_text("  one\n\ntwo")
    run()
    assert bag(spark.read.parquet(str(tmp_path / "out")), ["file_name", "message"]) == \
        Counter([("while stopped.log", x) for x in ("one", "", "two")])
    with pytest.raises(ValueError):
        stream_log_files(spark, str(folder), from_head=False)
