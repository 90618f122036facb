"""Lossless CSV I/O that preserves decimal precision, nulls, empty strings, surrounding whitespace and line breaks."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DIALECT = {"header": True, "escape": '"', "encoding": "UTF-8"}
# Multiline CSV files are not splittable on read, so cap their size.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, output_dir: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame as CSV with a header. The output directory must not already exist.

    Nulls are written as empty fields and empty strings as `""`. For sorted input, file names follow the sort order.
    """
    writer = df.write.options(**_DIALECT, maxRecordsPerFile=_ROWS_PER_FILE).partitionBy(
        *partition_by
    )
    writer.csv(
        output_dir,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, line_breaks: bool = True
) -> DataFrame:
    """Read CSV in the `write_csv` format, failing on a malformed row or a header that does not match the schema.

    Set `line_breaks=False` if no value contains a line break, so large files can be split across tasks.
    """
    # Empty fields always read as null. A null sentinel that cannot occur in the data keeps `""` an empty string.
    reader = spark.read.schema(schema).options(**_DIALECT, nullValue=uuid.uuid4().hex)
    line_sep = "\n" if line_breaks else None
    return reader.csv(
        path,
        multiLine=line_breaks,
        lineSep=line_sep,
        enforceSchema=False,
        mode="FAILFAST",
    )


def export_csv(df: DataFrame, output_dir: str) -> DataFrame:
    """Export a DataFrame to CSV and read it back."""
    write_csv(df, output_dir)
    return read_csv(df.sparkSession, output_dir, df.schema)
