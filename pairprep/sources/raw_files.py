"""Delivered files read byte for byte, whatever their names and encodings.

Spark's own file sources skip names that start with an underscore, drop a
byte-order mark and replace bytes that are not UTF-8. This source lists the
files itself and hands out stretches of them, so that a very large file is read
by many tasks; a line belongs to the stretch in which it starts.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from pairprep.shipping import ship_by_value
from pairprep.workspace import staged

INVALID = "invalid UTF-8"
#: Bytes of a file that a task reads, and those read at once.
STRETCH_BYTES, BLOCK_BYTES = 64 << 20, 4 << 20
#: Small files that a task reads one after another.
FILES_AT_ONCE = 200

SCHEMA = "path string, start long, place long, line string, error string, line_hex string"


@dataclass
class Stretches(InputPartition):
    """Parts of files: path, first byte, and the byte after the last (none: to the end)."""

    parts: list


def list_stretches(folder: str, stretch: int) -> list[list]:
    """All files under a folder, names with a leading underscore included, those with a leading dot not.

    Compressed files are not cut. Small files are put together until they fill a stretch.
    """
    system, root = fs.FileSystem.from_uri(folder)
    tasks, filled = [[]], 0
    for file in sorted(system.get_file_info(fs.FileSelector(root, recursive=True)), key=lambda f: f.path):
        if file.type != fs.FileType.File or file.base_name.startswith("."):
            continue
        whole = file.path.endswith((".gz", ".bz2")) or file.size <= stretch
        for start in [0] if whole else range(0, file.size, stretch):
            size = min(stretch, file.size - start)
            if tasks[-1] and (filled + size > stretch or len(tasks[-1]) >= FILES_AT_ONCE):
                tasks.append([])
                filled = 0
            tasks[-1].append((file.path, start, None if whole else start + stretch))
            filled += size
    return tasks


def stretch_lines(stream, start: int, end: int | None, block: int):
    """Lists of the lines, as bytes, that start from byte ``start`` to before ``end``.

    ``stream`` stands at ``start``, or one byte earlier if that is not 0: what
    comes before the next line feed is then the end of an earlier line.
    """
    position, data = max(0, start - 1), stream.read(block)
    if start:
        while data and b"\n" not in data:
            position, data = position + len(data), stream.read(block)
        cut = data.find(b"\n") + 1
        position, data = position + cut, data[cut:]
    held = []  # of a line whose end is not read yet; it starts at ``position``
    while end is None or position < end:
        *lines, last = data.split(b"\n")
        if lines:
            lines[0] = b"".join([*held, lines[0]])
            after = [*accumulate((len(line) + 1 for line in lines), initial=position)]
            yield lines if end is None else lines[: bisect_left(after, end)]
            position, held = after[-1], []
        held.append(last)
        data = stream.read(block)
        if not data:
            break
    if any(held) and (end is None or position < end):
        yield [b"".join(held)]


def described(lines: list[bytes]) -> tuple[list, list, list]:
    """Text, error and bytes of each line, without one carriage return at its end."""
    lines = [line.removesuffix(b"\r") for line in lines]
    try:
        texts = b"\n".join(lines).decode().split("\n")
        return texts, [None] * len(lines), [None] * len(lines)
    except UnicodeDecodeError:
        texts = []
    for line in lines:
        try:
            texts.append(line.decode())
        except UnicodeDecodeError:
            texts.append(None)
    wrong = [text is None for text in texts]
    return texts, [INVALID if w else None for w in wrong], [line.hex().upper() if w else None for line, w in zip(lines, wrong)]


class FileReader(DataSourceReader):
    def __init__(self, options):
        self.folder, self.stretch = options["path"], int(options.get("stretchBytes", STRETCH_BYTES))

    def partitions(self):
        return [Stretches(parts) for parts in list_stretches(self.folder, self.stretch)]

    def read(self, partition):
        system, _ = fs.FileSystem.from_uri(self.folder)
        for path, start, end in partition.parts:
            with system.open_input_stream(path) if end is None else system.open_input_file(path) as stream:
                if start:
                    stream.seek(start - 1)
                place = 0
                for lines in stretch_lines(stream, start, end, min(BLOCK_BYTES, self.stretch)):
                    columns = [[path] * len(lines), [start] * len(lines), range(place + 1, place + 1 + len(lines)), *described(lines)]
                    kinds = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["path", "start", "place", "line", "error", "line_hex"])
                    place += len(lines)


class RawFiles(DataSource):
    """``spark.read.format("raw_files").load(folder)``; the folder is a path or URI that pyarrow opens."""

    @classmethod
    def name(cls):
        return "raw_files"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return FileReader(self.options)


def read_raw_files(spark: SparkSession, folder: str, stretch_bytes: int = STRETCH_BYTES) -> DataFrame:
    """One row for every line of the files under ``folder``: ``path``, ``line_no`` from 1, ``line``, ``error``, ``line_hex``.

    Only a line feed ends a line; one carriage return at a line's end is
    dropped. Bytes after the last line feed are a line too. A line that is not
    UTF-8 has no ``line`` but an ``error`` and its bytes in hexadecimal. Files
    are read once; the lines are staged in the shared folder.
    """
    spark.dataSource.register(RawFiles)
    lines = staged(spark.read.format("raw_files").option("stretchBytes", stretch_bytes).load(folder), "raw-lines")
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    counts = lines.groupBy("path", "start").agg(F.max("place").alias("lines"))
    before = counts.select("path", "start", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    return lines.join(before, ["path", "start"]).select("path", (F.col("before") + F.col("place")).alias("line_no"), "line", "error", "line_hex")


ship_by_value(__name__)
