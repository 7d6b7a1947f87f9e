"""Publish text outputs as editions that readers see whole or not at all.

Tasks write files under names of their own.  When all have finished, one list
of these files is moved into place, and that makes the new edition.  Files of
failed tasks are on no list.  Earlier editions stay for those who still read
them.

    spark.dataSource.register(Editions)
    rows.select("output", "line").write.format("text-edition").mode("append").save(folder)
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage


@dataclass
class Written(WriterCommitMessage):
    """Files of one finished task, below the target folder."""

    files: list[str] = field(default_factory=list)


def _lists(store: fs.FileSystem, path: str) -> list[str]:
    found = store.get_file_info(fs.FileSelector(f"{path}/editions", allow_not_found=True))
    return sorted(info.path for info in found if info.base_name.endswith(".json"))


class EditionWriter(DataSourceArrowWriter):
    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        """Write each line to a file of its output.  Rows should come sorted by
        output: a file is closed when another output follows."""
        store, path = fs.FileSystem.from_uri(self.folder)
        done, file, current = Written(), None, None
        try:
            for batch in iterator:
                for output, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    if file is None or output != current:
                        if file is not None:
                            file.close()
                        name = f"files/output={(output or '').encode().hex()}/{uuid.uuid4().hex}.txt"
                        store.create_dir(f"{path}/{name.rsplit('/', 1)[0]}")
                        file, current = store.open_output_stream(f"{path}/{name}"), output
                        done.files.append(name)
                    file.write((line or "").encode() + b"\n")
        finally:
            if file is not None:
                file.close()
        return done

    def commit(self, messages: list[Written | None]) -> None:
        store, path = fs.FileSystem.from_uri(self.folder)
        store.create_dir(f"{path}/editions")
        number = 1 + max((int(name.rsplit("/", 1)[1].split(".")[0]) for name in _lists(store, path)), default=0)
        draft = f"{path}/editions/{uuid.uuid4().hex}.draft"
        with store.open_output_stream(draft) as file:
            file.write(json.dumps([name for message in messages if message for name in message.files]).encode())
        store.move(draft, f"{path}/editions/{number:012d}.json")

    def abort(self, messages: list[Written | None]) -> None:
        store, path = fs.FileSystem.from_uri(self.folder)
        for name in [name for message in messages if message for name in message.files]:
            store.delete_file(f"{path}/{name}")


class Editions(DataSource):
    @classmethod
    def name(cls) -> str:
        return "text-edition"

    def schema(self) -> str:
        return "output string, line string"

    def writer(self, schema, overwrite: bool) -> EditionWriter:
        return EditionWriter(self.options["path"])


def publish_edition(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` (``output``, ``line``) as the new edition of ``folder``."""
    rows.sparkSession.dataSource.register(Editions)
    rows.select("output", "line").write.format("text-edition").mode("append").save(folder)


def read_edition(spark: SparkSession, folder: str) -> DataFrame:
    """``output`` and ``line`` of the latest edition (no rows if there is none)."""
    store, path = fs.FileSystem.from_uri(folder)
    lists = _lists(store, path)
    names = []
    if lists:
        with store.open_input_stream(lists[-1]) as file:
            names = json.loads(file.read())
    if not names:
        return spark.createDataFrame([], "output string, line string")
    lines = spark.read.text([f"{folder}/{name}" for name in names], lineSep="\n")
    output = F.decode(F.unhex(F.regexp_extract("_metadata.file_path", "output(?:=|%3D)([0-9a-f]*)/", 1)), "UTF-8")
    return lines.select(output.alias("output"), F.col("value").alias("line"))
