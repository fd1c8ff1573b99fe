"""A stream source for log files that keep growing.

Spark's own file stream takes each file once, so it misses what is appended later. This source
remembers how far it has read every file. A line belongs to the batch in which its line feed
arrived, whatever part of it was there before, so an unfinished last line waits.

Register it once per session, then ``spark.readStream.format("growing_logs").load(folder)``.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

#: Most bytes of a piece of a file, and bytes looked through at once for the start of a line.
PIECE_BYTES, BACK_BYTES = 32 << 20, 1 << 16
#: Smaller pieces share a task up to so many bytes; opening a file counts as some.
TASK_BYTES, OPEN_BYTES = 8 << 20, 1 << 16
ROWS_PER_BATCH = 10_000
SCHEMA = "source string, piece bigint, n bigint, line string"


def file_system(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    if path.startswith("file:"):
        return arrow_fs.LocalFileSystem(), "/" + unquote(path[5:]).lstrip("/")
    return arrow_fs.FileSystem.from_uri(path)


def source_name(path: str) -> str:
    """A log file's name without folder and extension."""
    name = unquote(posixpath.basename(path))
    return name[:name.rindex(".")] if "." in name else name


@dataclass
class Piece:
    """Bytes ``start`` to ``end`` of a file."""

    path: str
    start: int
    end: int


@dataclass
class Pieces(InputPartition):
    """What one task reads."""

    pieces: list[Piece]


def _begun_before(file: pa.NativeFile, at: int) -> bytes:
    """The part of the line at ``at`` that lies before it."""
    parts: list[bytes] = []
    while at > 0:
        first = max(0, at - BACK_BYTES)
        file.seek(first)
        part = file.read(at - first)
        parts.append(part[part.rfind(b"\n") + 1:])
        if len(parts[-1]) < len(part):
            break
        at = first
    return b"".join(reversed(parts))


class GrowingLogsReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.folder = options["path"]

    def initialOffset(self) -> dict[str, int]:
        return {}

    def latestOffset(self) -> dict[str, int]:
        """The present size of each file, by name."""
        system, folder = file_system(self.folder)
        found = system.get_file_info(arrow_fs.FileSelector(folder, allow_not_found=True))
        return {x.base_name: x.size for x in sorted(found, key=lambda x: x.base_name)
                if x.is_file and not x.base_name.startswith((".", "_"))}

    def partitions(self, start: dict[str, int], end: dict[str, int]) -> list[Pieces]:
        """The new bytes of all files: a task for each full piece, and few for all smaller ones."""
        full: list[Pieces] = []
        shared: list[Pieces] = []
        room = 0
        for name, size in end.items():
            for at in range(start.get(name, 0), size, PIECE_BYTES):
                piece = Piece(f"{self.folder.rstrip('/')}/{name}", at, min(at + PIECE_BYTES, size))
                taken = piece.end - at + OPEN_BYTES
                if piece.end - at == PIECE_BYTES:
                    full.append(Pieces([piece]))
                elif taken > room:
                    shared.append(Pieces([piece]))
                    room = TASK_BYTES - taken
                else:
                    shared[-1].pieces.append(piece)
                    room -= taken
        return full + shared

    def read(self, partition: Pieces) -> Iterator[pa.RecordBatch]:
        for piece in partition.pieces:
            yield from self.read_piece(piece)

    def read_piece(self, piece: Piece) -> Iterator[pa.RecordBatch]:
        """Lines whose line feed is in the piece, numbered from 1; ``piece`` is where it starts."""
        system, path = file_system(piece.path)
        with system.open_input_file(path) as file:
            file.seek(piece.start)
            data = file.read(piece.end - piece.start)
            last = data.rfind(b"\n")
            if last < 0:
                return
            lines = (_begun_before(file, piece.start) + data[:last]).split(b"\n")
        for first in range(0, len(lines), ROWS_PER_BATCH):
            part = [x.removesuffix(b"\r").decode(errors="replace") for x in lines[first:first + ROWS_PER_BATCH]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([source_name(path)] * len(part)), pa.array(np.full(len(part), piece.start)),
                 pa.array(first + 1 + np.arange(len(part))), pa.array(part)], ["source", "piece", "n", "line"])


class GrowingLogs(DataSource):
    @classmethod
    def name(cls) -> str:
        return "growing_logs"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema: StructType) -> GrowingLogsReader:
        return GrowingLogsReader(dict(self.options))


def stream_log_files(spark: SparkSession, folder: str):
    """All lines of the files in ``folder``, now and as they are appended.

    Files only grow: a log that is rotated goes on under a new name.
    """
    spark.dataSource.register(GrowingLogs)
    return spark.readStream.format("growing_logs").load(folder)
