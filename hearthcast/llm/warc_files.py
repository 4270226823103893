"""List WARC files and plan their input partitions.

A payload may itself contain WARC records, so a reader cannot safely start mid-file and scan for
the next record. The writer therefore stores a sidecar index for each large file, with the offsets
of some of its records, one per line. Indexed files are splittable; all others are read whole.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import urlparse

from pyarrow import fs

from hearthcast.sources.schemas import SourceError

INDEX_SUFFIX = ".offsets"


@dataclass(frozen=True)
class FileSplit:
    """The byte range ``[start, end)`` of a file whose total size is ``file_bytes``."""

    path: str
    start: int
    end: int
    file_bytes: int

    @property
    def n_bytes(self) -> int:
        """The approximate number of bytes to read."""
        return self.end - self.start

    def record_range(self, file_system: fs.FileSystem) -> tuple[int, int]:
        """Align both ends to the next indexed record, so each record is in exactly one split."""
        if self.n_bytes == self.file_bytes:
            return self.start, self.end
        with file_system.open_input_stream(self.path + INDEX_SUFFIX) as index:
            offsets = [0, *map(int, index.read().split()), self.file_bytes]
        return (
            offsets[bisect_left(offsets, self.start)],
            offsets[bisect_left(offsets, self.end)],
        )


def as_uri(path: str) -> str:
    """Convert a path to an Arrow file system URI, mapping Hadoop's ``s3a``/``s3n`` to ``s3``."""
    if urlparse(path).scheme:
        return re.sub("^s3[an]:", "s3:", path)
    return Path(path).absolute().as_uri()


def plan_partitions(uri: str, max_bytes: int) -> list[list[FileSplit]]:
    """Pack the archives at ``uri`` into partitions of about ``max_bytes``, using only a listing."""
    partitions: list[list[FileSplit]] = [[]]
    partition_bytes = 0
    for split in sorted(
        _generate_splits(uri, max_bytes), key=lambda s: (-s.n_bytes, s.path)
    ):
        if partition_bytes and partition_bytes + split.n_bytes > max_bytes:
            partitions.append([])
            partition_bytes = 0
        partitions[-1].append(split)
        partition_bytes += split.n_bytes
    return partitions


def _generate_splits(uri: str, max_bytes: int) -> Iterator[FileSplit]:
    file_system, path = fs.FileSystem.from_uri(uri)
    path_info = file_system.get_file_info(path)
    if path_info.type == fs.FileType.NotFound:
        raise SourceError(f"missing archive: {uri}")
    if path_info.is_file:
        archives, listing = [path_info], file_system.get_file_info(
            [path + INDEX_SUFFIX]
        )
    else:
        listing = file_system.get_file_info(fs.FileSelector(path, recursive=True))
        archives = filter(_is_archive, listing)
    paths = {file.path for file in listing if file.is_file}
    for file in archives:
        split_size = (
            max_bytes if file.path + INDEX_SUFFIX in paths else max(file.size, 1)
        )
        for start in range(0, file.size, split_size):
            yield FileSplit(
                file.path, start, min(start + split_size, file.size), file.size
            )


def _is_archive(file: fs.FileInfo) -> bool:
    name = file.base_name
    return (
        file.is_file
        and name.endswith((".warc", ".warc.gz"))
        and not name.startswith(("_", "."))
    )
