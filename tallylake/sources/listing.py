"""List the empty and hidden files that Spark's readers silently skip."""

import re
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.sources.filesystem import Location
from tallylake.sources.inputs import from_records

_GLOB_PREFIX_PATTERN = r"[^*?\[]*(?=/|$)"
_HIDDEN_PATH_PATTERN = r"/\.|/_[^/=]*(/|$)|\._COPYING_$"
_MARKER_FILE_PATTERN = r"_SUCCESS|\..*\.crc"


def list_skipped_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return `path`, `file_name`, `size`, `landed_at` and `is_hidden` for each empty or hidden file at `paths`.

    Directories are listed on the executors. Hadoop's `_SUCCESS` markers and `.crc` checksum files are excluded.
    """
    schema = StructType.fromDDL(
        "path string, file_name string, size long, landed_at timestamp, is_hidden boolean"
    )
    arrow_type = pa.struct(to_arrow_schema(schema))

    def find_skipped_files(pattern: str) -> Iterator[tuple]:
        base_uri = re.match(_GLOB_PREFIX_PATTERN, pattern)[0]
        pattern_parts = pattern.split("/")
        filesystem, base_path = FileSystem.from_uri(
            quote(re.sub(r"^s3[an]:", "s3:", base_uri), "/:@")
        )
        file_infos = filesystem.get_file_info([base_path])
        if not file_infos[0].is_file:
            file_infos = filesystem.get_file_info(
                FileSelector(base_path, allow_not_found=True, recursive=True)
            )
        for info in file_infos:
            rel_path = info.path[len(base_path) :]
            path_parts = (base_uri + rel_path).split("/")
            is_hidden = bool(
                re.search(_HIDDEN_PATH_PATTERN, rel_path or f"/{info.base_name}")
            )
            is_skipped = (
                info.is_file
                and (is_hidden or not info.size)
                and not re.fullmatch(_MARKER_FILE_PATTERN, path_parts[-1])
            )
            if (
                is_skipped
                and len(path_parts) >= len(pattern_parts)
                and all(map(fnmatchcase, path_parts, pattern_parts))
            ):
                yield quote(
                    base_uri + rel_path, "/:@"
                ), info.base_name, info.size, info.mtime, is_hidden

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pattern in batch["pattern"].to_pylist():
                yield pa.RecordBatch.from_struct_array(
                    pa.array(find_skipped_files(pattern), arrow_type)
                )

    patterns = [
        {"pattern": expanded}
        for path in paths
        for expanded in _expand_braces(unquote(Location(spark, path).uri))
    ]
    return from_records(spark, patterns, "pattern string").mapInArrow(
        process_batches, schema
    )


def _expand_braces(pattern: str) -> list[str]:
    """Expand brace alternatives such as `{a,b}` into separate glob patterns."""
    if match := re.search(r"\{([^{}]*)\}", pattern):
        options = match[1].split(",")
        return [
            expanded
            for option in options
            for expanded in _expand_braces(pattern.replace(match[0], option, 1))
        ]
    return [pattern]
