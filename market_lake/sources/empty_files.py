"""Empty files of a folder as a stream.

Spark's file stream passes over files without content, so a landing stream
would never report them. This source lists them.
"""

import re

from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition


class Found(InputPartition):
    """Names and times (milliseconds) of new empty files."""

    def __init__(self, files: list[list]):
        self.files = files


class EmptyFileReader(DataSourceStreamReader):
    """Offsets hold the empty files that lie in the folder, which are few.
    What wasn't there at the last offset is new, whatever its name or time."""

    def __init__(self, path: str, name_pattern: str):
        self.path, self.name_pattern = path, re.compile(name_pattern)

    def initialOffset(self) -> dict:
        return {"files": []}

    def latestOffset(self) -> dict:
        files, folder = FileSystem.from_uri(re.sub("^s3a:", "s3:", self.path))
        found = files.get_file_info(FileSelector(folder, allow_not_found=True))
        empty = [f for f in found if f.type == FileType.File and not f.size and self.name_pattern.search(f.base_name)]
        return {"files": sorted([f.base_name, f.mtime_ns // 1_000_000] for f in empty)}

    def partitions(self, start: dict, end: dict) -> list[Found]:
        return [Found([f for f in end["files"] if f not in start["files"]])]

    def read(self, partition: Found):
        return iter([tuple(f) for f in partition.files])


class EmptyFiles(DataSource):
    """Options: ``path``, a folder that pyarrow can list, and ``names``, a
    regular expression for file names."""

    @classmethod
    def name(cls) -> str:
        return "empty_files"

    def schema(self) -> str:
        return "source_file string, at bigint"

    def streamReader(self, schema) -> EmptyFileReader:
        return EmptyFileReader(self.options["path"], self.options["names"])
