"""List, fingerprint and parse CSV files in the landing zone.

Files in the same delivery differ in column order, and some are malformed. Spark's CSV source maps columns by
position and cannot distinguish an empty field from a missing one. The files are therefore read as text, which
still splits large files across tasks, and each file's columns are mapped using its own header.

Expected format: UTF-8 with an optional BOM, LF or CRLF line endings, and comma delimiters. Fields may be
double-quoted, with embedded quotes escaped by doubling, but cannot span lines. Empty lines are skipped.
"""

import hashlib
import io
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallylake.functions.parsing import split_csv_line, unquote, whole_number
from tallylake.operators.skew import skew_join
from tallylake.session import get_shuffle_task_count
from tallylake.sources.filesystem import Location
from tallylake.sources.inputs import SOURCE_COLUMNS
from tallylake.sources.listing import list_skipped_files
from tallylake.sources.scratch import stage

FILE_VERSION = ["path", "size", "landed_at"]
_MAX_EXPLICIT_PATHS = 1_000
_URI_SAFE_CHARACTERS = "%/:@+"


@dataclass(frozen=True)
class Landing:
    """A set of transaction files in the landing zone.

    Attributes:
        paths: The files, directories or glob patterns to scan.
        files: One row per file: `path`, `file_name`, `landed_at`, `size`, `source_sha256`, and `header`
            (an array of column names).
        listed: The number of files matched by `paths`, an upper bound on the row count of `files`.
        passed_over: The `file_name` of each hidden file that Spark skips, or None if they were not listed.
    """

    paths: Sequence[str]
    files: DataFrame
    listed: int
    passed_over: DataFrame | None = None

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        paths: Sequence[str],
        known_df: DataFrame | None = None,
    ) -> "Landing":
        """List and fingerprint the files at `paths`, using the modification time as `landed_at`.

        `known_df` holds the `files` of earlier listings. Files that match it on `FILE_VERSION` are not reread.
        Following Spark's convention, names starting with a dot or an underscore are treated as hidden and skipped.
        """
        listing_df = spark.read.load(
            list(paths), format="binaryFile", recursiveFileLookup=True
        )
        visible_df = listing_df.select(
            "_metadata.file_path", "length", "modificationTime"
        ).toDF(*FILE_VERSION)
        skipped_df = stage(list_skipped_files(spark, paths), "files")
        found_df = visible_df.unionByName(
            skipped_df.where(~F.col("is_hidden")).select(*FILE_VERSION)
        )
        if known_df is None:
            files_df = _fingerprint_files(found_df)
        else:
            files_df = _fingerprint_files(
                found_df.join(known_df, FILE_VERSION, "left_anti").repartition(
                    get_shuffle_task_count(spark), "path"
                )
            )
            files_df = stage(
                files_df.unionByName(
                    known_df.join(found_df, FILE_VERSION, "left_semi")
                ),
                "files",
            )
        return cls(
            list(paths),
            files_df,
            files_df.count(),
            skipped_df.where("is_hidden").select("file_name"),
        )

    @classmethod
    def unpack(cls, inbox_df: DataFrame, folder: str) -> "Landing":
        """Write each row of `inbox_df` (`file_name`, `landed_at`, `csv_text`) as a CSV file in a new directory.

        Valid file names vary by file system, and object stores set their own modification times. File names
        are therefore hashed, and the original metadata columns are preserved in `files`.
        """
        location = Location(inbox_df.sparkSession, folder)
        location.make_folder()
        target_path = F.concat(
            F.lit(f"{_normalise_file_uri(location.uri)}/"),
            F.sha2("file_name", 256),
            F.lit(".csv"),
        )
        written_df = inbox_df.withColumn(
            "path", _write_file(target_path, F.col("csv_text").cast("binary"))
        )
        files_df = _fingerprint_files(written_df.drop("csv_text"))
        return cls([folder], files_df, files_df.count())

    def only(self, files_df: DataFrame) -> "Landing":
        """Return a copy restricted to the given subset of `files`."""
        return replace(self, files=files_df)

    def lines(self) -> DataFrame:
        """Return one row per non-empty line, including the header line, of each file with a valid header.

        Columns: the file's `path`, `file_name` and `source_sha256`; `split`, the byte offset of the
        input split; `position`, which is consecutive within a split; `defect`, the line's validation
        error, or null if it is a valid data row; and the source columns as raw strings.
        Positions depend on how the scan is partitioned, so stage the result before reusing them.
        """
        line = F.col("value")
        non_empty_df = self._text().where(~line.isin("", "\r"))
        lines_df = non_empty_df.select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_size").alias("size"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("position"),
            F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
            .otherwise(line)
            .alias("line"),
        )
        indices = F.transform(
            F.lit(list(SOURCE_COLUMNS)),
            lambda name: F.array_position("header", name).cast("int") - 1,
        )
        layouts_df = self.files.where(header_error().isNull()).select(
            "path",
            "size",
            "file_name",
            "source_sha256",
            F.size("header").alias("width"),
            indices.alias("places"),
        )
        joined_df = skew_join(
            lines_df, layouts_df, ["path", "size"], ["split"], table_rows=self.listed
        )
        source_cols = {
            name: unquote(F.get("fields", F.col("places")[index]))
            for index, name in enumerate(SOURCE_COLUMNS.values())
        }
        row_error = F.coalesce(
            F.when(
                F.size("fields") != F.col("width"),
                "the number of fields differs from the header's",
            ),
            F.when(whole_number(F.col("step")).isNull(), "step is not a whole number"),
        )
        parsed_df = (
            joined_df.withColumn("fields", split_csv_line(F.col("line")))
            .withColumns(source_cols)
            .withColumn("defect", row_error)
        )
        return parsed_df.drop("size", "line", "fields", "width", "places")

    def _text(self) -> DataFrame:
        """Read `paths` as text. If only a few files are selected, the rest are pruned from the scan."""
        text_df = self.files.sparkSession.read.text(
            self.paths, lineSep="\n", recursiveFileLookup=True
        )
        selected_paths = [
            row.path for row in self.files.select("path").take(_MAX_EXPLICIT_PATHS + 1)
        ]
        if (
            len(selected_paths) > _MAX_EXPLICIT_PATHS
            or len(selected_paths) == self.listed
        ):
            return text_df
        return text_df.where(F.col("_metadata.file_path").isin(selected_paths))


def header_error() -> Column:
    """Return the header validation error for a row of `Landing.files`, or null if the header is valid."""
    missing_cols = F.array_except(F.lit(list(SOURCE_COLUMNS)), "header")
    return F.coalesce(
        F.when(F.col("header").isNull(), "the file has no header"),
        F.when(
            F.size(missing_cols) > 0,
            F.concat(F.lit("the header lacks "), F.array_join(missing_cols, ", ")),
        ),
    )


def _normalise_file_uri(uri: str) -> str:
    """Convert `file:///x`, as returned by a listing, to `file:/x`, as used in a scan's metadata column."""
    return uri.replace(":///", ":/", 1)


def _to_arrow_uri(uri: Column) -> Column:
    return F.regexp_replace(uri, r"\As3[an]:", "s3:")


def _fingerprint_files(files_df: DataFrame) -> DataFrame:
    """Read the file at each `path` and add any missing `Landing.files` columns.

    Files are hashed as streams because Spark's binary source loads a whole file into memory and is limited to 2 GiB.
    """

    def read_metadata(uri: str) -> dict:
        filesystem, file_path = FileSystem.from_uri(quote(uri, _URI_SAFE_CHARACTERS))
        info = filesystem.get_file_info(file_path)
        with filesystem.open_input_stream(file_path, compression=None) as stream:
            digest = hashlib.file_digest(stream, "sha256").hexdigest()
        with filesystem.open_input_stream(file_path) as stream:
            reader = io.TextIOWrapper(
                stream, encoding="utf-8-sig", errors="replace", newline="\n"
            )
            header = next(
                filter(
                    None,
                    (line.removesuffix("\n").removesuffix("\r") for line in reader),
                ),
                None,
            )
        return dict(
            file_name=info.base_name,
            landed_at=info.mtime,
            size=info.size,
            source_sha256=digest,
            header=header,
        )

    schema = StructType.fromDDL(
        "file_name string, landed_at timestamp, size long, source_sha256 string, header string"
    )
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def read_metadata_udf(uris: pa.Array) -> pa.Array:
        return pa.array([read_metadata(uri) for uri in uris.to_pylist()], arrow_type)

    metadata_df = files_df.withColumn(
        "found", read_metadata_udf.asNondeterministic()(_to_arrow_uri(F.col("path")))
    )
    enriched_df = metadata_df.select(
        *files_df.columns,
        *(f"found.{name}" for name in schema.names if name not in files_df.columns),
    )
    return stage(
        enriched_df.withColumn(
            "header", F.transform(split_csv_line(F.col("header")), unquote)
        ),
        "files",
    )


def _write_file(path: Column, content: Column) -> Column:
    """Atomically write the raw bytes of `content` to `path`, and return the path."""

    @F.arrow_udf("string")
    def write_files_udf(
        paths: pa.Array, uris: pa.Array, contents: pa.Array
    ) -> pa.Array:
        for uri, data in zip(uris.to_pylist(), contents):
            filesystem, file_path = FileSystem.from_uri(
                quote(uri, _URI_SAFE_CHARACTERS)
            )
            temp_path = f"{file_path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path) as stream:
                stream.write(data.as_buffer())
            filesystem.move(temp_path, file_path)
        return paths

    return write_files_udf.asNondeterministic()(path, _to_arrow_uri(path), content)
