"""Executor-side decompression of zip members, and a Spark data source that supports archives of any size.

    spark.dataSource.register(ZipMembers)
    spark.read.format("zip_members").option("members", '["export/ratings.dat"]').load(folder)

Each task uses buffered reads to fetch only the archive's central directory and the byte range of its
own member. Files are opened with PyArrow, which supports local paths, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import io
import json
import lzma
import os
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import batched
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_CHARACTERS = 1 << 17
CHUNKS_PER_BATCH = 128
CHUNK_SCHEMA = (
    "file_name string, member string, first_line bigint, text string, problem string"
)
ARROW_CHUNK_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "member": pa.string(),
        "first_line": pa.int64(),
        "text": pa.string(),
        "problem": pa.string(),
    }
)
READ_BYTES = 1 << 20
# Small files are packed into one task up to this size. Each file counts as at least 1/256 of it.
TASK_BYTES = 32 << 20

# Exceptions the standard library raises for corrupt, encrypted or unsupported archives.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class StorageReadError(Exception):
    """A read from storage failed. Unlike a corrupt archive, this fails the task so that Spark retries it."""


class ZipMembers(DataSource):
    """Data source that reads zip members in line-aligned chunks. See :func:`read_member_chunks` for the row format.

    Each path is a zip file or a directory of zip files. The ``members`` option is a JSON list of member
    names, and ``taskBytes`` is the size limit for packing small files into one task.
    """

    @classmethod
    def name(cls) -> str:
        return "zip_members"

    def schema(self) -> str:
        return CHUNK_SCHEMA

    def reader(self, schema: object) -> ZipMemberReader:
        return ZipMemberReader(self.options)


@dataclass
class ZipMemberPartition(InputPartition):
    """Input partition covering one member, in either one large archive or several small ones."""

    member: str
    paths: list[str] = field(default_factory=list)


class ZipMemberReader(DataSourceReader):
    """Plans partitions from the file listing without opening any archive, and reads each member in a separate task."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self._paths = (
            json.loads(options["paths"]) if "paths" in options else [options["path"]]
        )
        self._members = json.loads(options["members"])
        self._task_bytes = int(options.get("taskBytes", TASK_BYTES))

    def partitions(self) -> list[ZipMemberPartition]:
        file_groups, group_bytes = [[]], 0
        for path, size in sorted(
            entry for path in self._paths for entry in _list_zip_files(path)
        ):
            size = max(size, self._task_bytes >> 8)
            if group_bytes and group_bytes + size > self._task_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(path)
            group_bytes += size
        return [
            ZipMemberPartition(member, paths)
            for paths in file_groups
            for member in self._members
        ]

    def read(self, partition: ZipMemberPartition) -> Iterator[pa.RecordBatch]:
        def iter_rows() -> Iterator[dict]:
            for path in partition.paths:
                filesystem, fs_path = resolve_filesystem(path)
                with filesystem.open_input_file(fs_path) as file:
                    for row in read_member_chunks(
                        io.BufferedReader(RangeReader(file), READ_BYTES),
                        [partition.member],
                    ):
                        yield {"file_name": path.rpartition("/")[2], **row}

        return to_record_batches(iter_rows(), ARROW_CHUNK_SCHEMA)


class RangeReader(io.RawIOBase):
    """Seekable stream that fetches only the requested byte range on each read."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        if position < 0:
            raise OSError("a position before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        num_bytes = min(len(buffer), self._size - self._position)
        try:
            data = (
                self._file.read_at(num_bytes, self._position) if num_bytes > 0 else b""
            )
        except OSError as exc:
            raise StorageReadError(str(exc)) from exc
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def read_member_chunks(file: BinaryIO, members: Sequence[str]) -> Iterator[dict]:
    """Yield rows holding either a ``text`` chunk starting at line ``first_line``, or an error code in ``problem``.

    The code is ``missing_member`` for an absent member, or ``not_a_complete_zip`` for an unreadable archive.
    Corruption may be detected only at the end of a member, so the latter can follow some of its text chunks.
    """
    try:
        archive = zipfile.ZipFile(file)
        for member in members:
            if member in archive.namelist():
                yield from _read_text_chunks(archive, member)
            else:
                yield {"member": member, "problem": "missing_member"}
    except _ZIP_ERRORS:
        yield {"problem": "not_a_complete_zip"}


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches of at most ``CHUNKS_PER_BATCH`` rows."""
    return (
        pa.RecordBatch.from_pylist(list(batch), schema)
        for batch in batched(rows, CHUNKS_PER_BATCH)
    )


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a Spark-style path, which is not URL-encoded."""
    scheme, separator, rest = path.partition(":/")
    return fs.FileSystem.from_uri(
        f"{scheme}:/{quote(rest, safe='/:@')}" if separator else os.path.abspath(path)
    )


def _list_zip_files(path: str) -> list[tuple[str, int]]:
    filesystem, fs_path = resolve_filesystem(path)
    if (entry := filesystem.get_file_info(fs_path)).is_file:
        return [(path, entry.size)]
    entries = (
        entry
        for entry in filesystem.get_file_info(fs.FileSelector(fs_path))
        if entry.is_file
    )
    return [
        (f"{path}/{entry.base_name}", entry.size)
        for entry in entries
        if entry.extension.lower() == "zip"
    ]


def _read_text_chunks(archive: zipfile.ZipFile, member: str) -> Iterator[dict]:
    first_line = 1
    # newline=None normalizes LF, CRLF and CR line endings to LF.
    with io.TextIOWrapper(
        archive.open(member), encoding="utf-8", errors="replace", newline=None
    ) as stream:
        while text := stream.read(CHUNK_CHARACTERS) + stream.readline():
            yield {
                "member": member,
                "first_line": first_line,
                "text": text.removesuffix("\n"),
            }
            first_line += text.count("\n")
