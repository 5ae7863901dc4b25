"""A stream of export files as they land in a folder, empty files included.

Spark's own file sources skip files of no bytes, but an export that arrived
empty must be counted and replaced like any other corrupt one.  This source lists
the folder itself.  Each listing that finds new files writes their names to an
arrival log, and a stream's progress is a number of log entries.  A restarted
stream therefore reads exactly the files of the batch that it had begun, and a
file counts however late it lands or how old its time stamp is.

The names of the files seen are kept by the one process that lists, as Spark's file source
does.  A file that is written again under the same path is not read again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from seqlens.sources.matrix_files import file_system

SCHEMA = "path string, body string, size_bytes long, modified_at timestamp"
FILES_PER_TASK = 500


@dataclass
class Files(InputPartition):
    paths: list[str]


class ArrivalReader(DataSourceStreamReader):
    def __init__(self, folder: str, log: str):
        self.folder, self.log = folder, log
        self.seen: set[str] = set()
        self.entries = 0

    def initialOffset(self) -> dict:
        return {"entries": 0}

    def latestOffset(self) -> dict:
        """Log the files that were not there before; returns the number of entries."""
        from pyarrow.fs import FileSelector

        fs, log = file_system(self.log)
        fs.create_dir(log, recursive=True)
        while fs.get_file_info(f"{log}/{self.entries}.json").is_file:
            self.seen.update(self.entry(self.entries))
            self.entries += 1
        store, root = file_system(self.folder)
        found = store.get_file_info(FileSelector(root, allow_not_found=True, recursive=True))
        fresh = sorted({f.path[len(root) :].lstrip("/") for f in found if f.is_file} - self.seen)
        fresh = [p for p in fresh if not p.rsplit("/", 1)[-1].startswith((".", "_"))]  # files still being written, by custom
        if fresh:
            with fs.open_output_stream(f"{log}/.{self.entries}") as out:
                out.write(json.dumps(fresh).encode())
            fs.move(f"{log}/.{self.entries}", f"{log}/{self.entries}.json")
            self.seen.update(fresh)
            self.entries += 1
        return {"entries": self.entries}

    def entry(self, number: int) -> list[str]:
        fs, log = file_system(self.log)
        with fs.open_input_stream(f"{log}/{number}.json") as lines:
            return json.loads(lines.read())

    def partitions(self, start: dict, end: dict) -> list[Files]:
        paths = [p for k in range(start["entries"], end["entries"]) for p in self.entry(k)]
        return [Files(paths[k : k + FILES_PER_TASK]) for k in range(0, len(paths), FILES_PER_TASK)]

    def read(self, partition: Files) -> Iterator[tuple]:
        fs, root = file_system(self.folder)
        for path in partition.paths:
            with fs.open_input_stream(f"{root}/{path}") as content:
                body = content.read()
            changed = fs.get_file_info(f"{root}/{path}").mtime
            yield path, body.decode("utf-8", "replace"), len(body), changed


class ExportArrivals(DataSource):
    """Options: ``path``, the folder where files land, and ``log``, a shared folder for the arrival log."""

    @classmethod
    def name(cls) -> str:
        return "export_arrivals"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> ArrivalReader:
        return ArrivalReader(self.options["path"], self.options["log"])
