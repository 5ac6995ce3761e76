"""A user-written partitioned feed as a Structured Streaming source (Python data source API).

The feed exposes a line table ``(log_file, line_no, line)`` with one partition
per ``log_file`` and the line number as the partition's offset. Each
micro-batch advances every partition by at most ``linesPerBatch`` lines.
The end of each planned batch is saved per partition in the progress folder, so
a restarted reader steps on from there; Spark itself repeats a batch that did not finish.
Each partition reads only its own offset range from the Parquet table, pushing
the range down as a row-group filter.
"""

from __future__ import annotations

import json
import os

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

FEED_SCHEMA = "log_file string, line_no long, line string"


class LineRange(InputPartition):
    """Lines ``(start, end]`` of one log file."""

    def __init__(self, log_file: str, start: int, end: int):
        self.log_file, self.start, self.end = log_file, start, end


class LineFeed(DataSource):
    """Options: ``path`` (Parquet line table), ``ends`` (JSON: file -> last line number),
    ``progress`` (folder for the offsets reached) and ``linesPerBatch``."""

    @classmethod
    def name(cls) -> str:
        return "line_feed"

    def schema(self) -> str:
        return FEED_SCHEMA

    def streamReader(self, schema) -> "LineFeedReader":
        return LineFeedReader(self.options)


def local_path(uri: str) -> str:
    """A ``file:`` URI as a plain local path; the progress folder must be local or mounted storage."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    if "://" in uri:
        raise ValueError(f"the progress folder must be a local or mounted path, not {uri!r}")
    return uri


class LineFeedReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.ends = {k: int(v) for k, v in json.loads(options["ends"]).items()}
        self.progress = local_path(options["progress"])
        self.step = int(options.get("linesPerBatch", "500"))
        self.current = self._reached() or self.initialOffset()

    def _progress_file(self) -> str:
        return os.path.join(self.progress, "reached.json")

    def _reached(self) -> dict | None:
        try:
            with open(self._progress_file()) as fh:
                return {k: int(v) for k, v in json.load(fh).items()}
        except FileNotFoundError:
            return None

    def initialOffset(self) -> dict:
        return {f: 0 for f in self.ends}

    def latestOffset(self) -> dict:
        self.current = {f: min(self.ends[f], self.current.get(f, 0) + self.step) for f in self.ends}
        return dict(self.current)

    def partitions(self, start: dict, end: dict):
        self.current = {f: max(int(n), self.current.get(f, 0)) for f, n in end.items()}
        self._save(self.current)
        return [LineRange(f, int(start.get(f, 0)), int(end[f])) for f in sorted(end) if int(end[f]) > int(start.get(f, 0))]

    def read(self, partition: LineRange):
        import pyarrow.compute as pc
        import pyarrow.parquet as pq

        flt = (pc.field("log_file") == partition.log_file) & (pc.field("line_no") > partition.start) & (
            pc.field("line_no") <= partition.end)
        table = pq.read_table(self.path, columns=["log_file", "line_no", "line"], filters=flt)
        for row in sorted(table.to_pylist(), key=lambda r: r["line_no"]):
            yield row["log_file"], row["line_no"], row["line"]

    def _save(self, end: dict) -> None:
        os.makedirs(self.progress, exist_ok=True)
        tmp = self._progress_file() + ".tmp"
        with open(tmp, "w") as fh:
            json.dump(end, fh)
        os.replace(tmp, self._progress_file())
