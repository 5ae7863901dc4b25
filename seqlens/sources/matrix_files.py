"""Writing samples as one headerless CSV file per sample.

Files go to ``{version}/{label}/{split}/{stem}.csv`` below the target folder.  A
run writes a version of its own, and the target's current version is the one whose
record was committed last: a finished run replaces the output of earlier runs
at once, and a failed run changes nothing.  Executors write the files
themselves through ``pyarrow.fs`` (local, HDFS or object-store URIs), each under a
temporary name first, so no partial file is ever seen and a task that runs twice leaves one file.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

RECORDS = "_versions"


def matrix_body(values: Column) -> Column:
    """One line per feature in index order, values comma-separated in step order, final newline.

    Doubles are written in their shortest exact form, so parsing the body
    gives back exactly the same 64 numbers.
    """
    lines = F.transform(values, lambda row: F.array_join(F.transform(row, lambda x: x.cast("string")), ","))
    return F.concat(F.array_join(lines, "\n"), F.lit("\n"))


def file_system(uri: str):
    """The file system of a URI or local path, and the path within it."""
    import pyarrow.fs as pafs

    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    return pafs.FileSystem.from_uri(uri)


@dataclass
class Written(WriterCommitMessage):
    paths: list[str]


class VersionWriter(DataSourceWriter):
    """Writes rows ``path`` and ``body`` as files of a new version."""

    def __init__(self, target: str):
        self.target = target.rstrip("/")
        self.version = f"v-{time.time_ns():020d}-{uuid.uuid4().hex}"

    def write(self, rows: Iterator) -> Written:
        fs, base = file_system(self.target)
        folders, paths = set(), []
        for row in rows:
            folder, name = f"{base}/{self.version}/{row.path}".rsplit("/", 1)
            if folder not in folders:
                fs.create_dir(folder, recursive=True)
                folders.add(folder)
            draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
            try:
                with fs.open_output_stream(draft) as out:
                    out.write(row.body.encode("utf-8"))
                fs.move(draft, f"{folder}/{name}")
            except BaseException:
                if fs.get_file_info(draft).is_file:
                    fs.delete_file(draft)
                raise
            paths.append(row.path)
        return Written(paths)

    def commit(self, messages: list[Written | None]) -> None:
        """Make this version the current one."""
        fs, base = file_system(self.target)
        fs.create_dir(f"{base}/{RECORDS}", recursive=True)
        record = {"version": self.version, "n_files": sum(len(m.paths) for m in messages if m)}
        with fs.open_output_stream(f"{base}/{RECORDS}/.{self.version}") as out:
            out.write(json.dumps(record).encode())
        fs.move(f"{base}/{RECORDS}/.{self.version}", f"{base}/{RECORDS}/{self.version}.json")

    def abort(self, messages: list[Written | None]) -> None:
        """Remove the files that this run's finished tasks wrote."""
        fs, base = file_system(self.target)
        for path in (p for m in messages if m for p in m.paths):
            if fs.get_file_info(f"{base}/{self.version}/{path}").is_file:
                fs.delete_file(f"{base}/{self.version}/{path}")


class MatrixFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "matrix_files"

    def writer(self, schema, overwrite: bool) -> VersionWriter:
        return VersionWriter(self.options["path"])


def current_version(target: str) -> str | None:
    """Folder of the version committed last below ``target``; null before the first."""
    from pyarrow.fs import FileSelector

    fs, base = file_system(target.rstrip("/"))
    records = fs.get_file_info(FileSelector(f"{base}/{RECORDS}", allow_not_found=True))
    names = [f.base_name.removesuffix(".json") for f in records if f.base_name.endswith(".json")]
    return f"{target.rstrip('/')}/{max(names)}" if names else None


def write_matrix_files(samples: DataFrame, target: str) -> DataFrame:
    """Write every sample as a CSV file and make them the current version of ``target``.

    Returns ``path`` (``{label}/{split}/{stem}.csv``, within the version) and ``body``, read back from
    the files.
    """
    spark: SparkSession = samples.sparkSession
    spark.dataSource.register(MatrixFiles)
    stem = F.element_at(F.split(F.col("sample_id"), "/"), -1)
    path = F.concat(F.concat_ws("/", F.col("label").cast("string"), F.col("split"), stem), F.lit(".csv"))
    files = samples.select(path.alias("path"), matrix_body(F.col("values")).alias("body"))
    files.write.format("matrix_files").mode("append").save(target)
    texts = spark.read.schema("value string").text(current_version(target), wholetext=True, recursiveFileLookup=True)
    name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+/[^/]+\.csv)$", 1)
    return texts.select(name.alias("path"), F.col("value").alias("body"))
