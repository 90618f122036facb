"""Load transaction files into bronze.

Files are identified by the SHA-256 of their content, so a renamed copy is a duplicate. A file's manifest is
its only commit record: it is written last and identifies the load containing its rows. Rows that no manifest
references were orphaned by a failed load or a forced reload, and `read_committed_rows` ignores them.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.dates import step_to_date
from tallylake.functions.money import zero_if_null
from tallylake.functions.parsing import whole_number
from tallylake.operators.ranking import earliest_per_key
from tallylake.operators.reshape import is_in_null_safe, union_all
from tallylake.operators.skew import skew_join
from tallylake.settings import Settings
from tallylake.sources.inputs import SCHEMAS, from_records
from tallylake.sources.lake import Lake, TableSpec
from tallylake.sources.landing import FILE_VERSION, Landing, header_error
from tallylake.sources.scratch import stage

_MANIFEST_COLUMNS = f"""{SCHEMAS["load_manifests"]}, load_id string,
    day_rows array<struct<event_date date, row_count bigint>>"""
_ATTEMPT_COLUMNS = f"{_MANIFEST_COLUMNS}, path string, defect string"
_MANIFEST_BUCKETS = 4
_FILE_LOAD_KEY = ["source_sha256", "load_id"]

# Each load writes one new partition per date, regardless of its file count, and never modifies existing rows.
BRONZE = TableSpec(
    "bronze.transactions",
    f"{SCHEMAS['raw_transactions']}, event_date date, load_id string",
    partition_by=("event_date", "load_id"),
)
LANDED_FILES = TableSpec(
    "bronze.landed_files",
    "path string, size bigint, landed_at timestamp, file_name string, source_sha256 string, header array<string>",
)
MANIFESTS = TableSpec(
    "bronze.load_manifests",
    f"{_MANIFEST_COLUMNS}, bucket int",
    partition_by=("bucket",),
)
REJECTED_FILES = TableSpec(
    "bronze.rejected_files",
    "source_sha256 string, source_file string, defect string, ingested_at timestamp",
)


class IncompleteLoad(RuntimeError):
    """Raised when a file's row count in bronze does not match the expected count."""


@dataclass(frozen=True)
class ParsedFiles:
    """The result of parsing landed files.

    Attributes:
        files: `Landing.files` plus `defect` (the validation error, if any), `total_rows` and `day_rows`.
        rows: The data rows of valid files, with `path`, `source_row` and `event_date`.
    """

    files: DataFrame
    rows: DataFrame


def discover_landed_files(paths: Sequence[str], lake: Lake) -> Landing:
    """List the files at the given paths. Digests are cached in the lake, so only new and changed files are read."""
    known_files = lake[LANDED_FILES].read()
    landing = Landing.at(lake.spark, paths, known_files)
    lake[LANDED_FILES].append(
        landing.files.join(known_files, FILE_VERSION, "left_anti")
    )
    return landing


def load_files(
    landing: Landing,
    lake: Lake,
    settings: Settings,
    force: bool = False,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Load files with new content, or all files if `force` is set, and return a load report.

    The report has one row per file. Its `status` is `broken` or `passed_over` (with a `reason`), `skipped`
    (duplicate or already loaded), `empty` or `loaded`. The remaining columns come from the stored manifest.
    An invalid file is rejected in full and recorded once in `REJECTED_FILES`.
    """
    attempts = write_rows(landing, lake, settings, force, loaded_at)
    written_files = attempts.filter(F.col("defect").isNull())
    rejected_files = attempts.filter(F.col("defect").isNotNull())
    _verify_row_counts(written_files, lake)
    _upsert_manifests(written_files, lake)
    if not rejected_files.isEmpty():
        lake[REJECTED_FILES].append(
            rejected_files.join(
                lake[REJECTED_FILES].read(), "source_sha256", "left_anti"
            )
        )
    return _build_load_report(landing, written_files, lake)


def write_rows(
    landing: Landing,
    lake: Lake,
    settings: Settings,
    force: bool = False,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Write rows to bronze without committing them. Returns a manifest or validation error for each file read."""
    pending_files = earliest_per_key(
        landing.files, ["source_sha256"], ["landed_at", "file_name", "path"]
    )
    if not force:
        pending_files = pending_files.join(
            union_all([read_manifests(lake), lake[REJECTED_FILES].read()]),
            "source_sha256",
            "left_anti",
        )
    pending_files = stage(pending_files, "files")
    if pending_files.isEmpty():
        return from_records(lake.spark, [], _ATTEMPT_COLUMNS)

    parsed = parse_files(landing.only(pending_files), settings)
    lineage = {
        "source_file": F.col("file_name"),
        "ingested_at": F.lit(loaded_at or datetime.now(UTC)),
    }
    lineage["load_id"] = _new_load_id()
    attempts = stage(parsed.files.withColumns(lineage), "files")
    lake[BRONZE].replace_partitions(parsed.rows.withColumns(lineage), clustered=True)
    return attempts


def parse_files(landing: Landing, settings: Settings) -> ParsedFiles:
    """Validate each file as a whole and number its rows in file order.

    A file is invalid if its header is missing a source column, a row's field count differs from the
    header's, or a step is not an integer.

    No file is sorted or collected into a single task. Instead, a cumulative sum of per-split line counts
    gives each split's offset within its file, which is added to each line's position in the split.
    """
    lines = stage(
        landing.lines().withColumn("event_date", raw_event_date(settings)), "lines"
    )
    split_stats = lines.groupBy("path", "split", "event_date", "defect").agg(
        F.count("*").alias("line_count"),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
    )
    file_window = Window.partitionBy("path")
    split_window = Window.partitionBy("path", "split")
    preceding_line_count = F.sum("line_count").over(
        file_window.orderBy("split").rangeBetween(Window.unboundedPreceding, -1)
    )
    invalid_line_count = F.sum(
        F.when(F.col("defect").isNotNull(), F.col("line_count"))
    ).over(file_window)
    # The header is line 0. It always fails row validation, so a valid file has exactly one invalid line.
    derived_columns = {
        "shift": zero_if_null(preceding_line_count) - F.min("first").over(split_window),
        "is_sound": invalid_line_count == 1,
    }
    split_stats = stage(split_stats.withColumns(derived_columns), "tallies")

    valid_splits = (
        split_stats.filter("is_sound").select("path", "split", "shift").distinct()
    )
    valid_rows = lines.filter(F.col("defect").isNull()).join(
        valid_splits, ["path", "split"]
    )
    numbered_rows = valid_rows.withColumn(
        "source_row", F.col("position") + F.col("shift")
    )
    return ParsedFiles(
        _summarize_files(landing.files, split_stats),
        numbered_rows.drop("split", "position", "shift", "defect"),
    )


def bootstrap_transactions(raw: DataFrame, lake: Lake, settings: Settings) -> None:
    """Import externally stored raw rows into bronze unchanged, as a single load with one manifest per file."""
    rows = raw.withColumns(
        {"event_date": raw_event_date(settings), "load_id": _new_load_id()}
    )
    lake[BRONZE].replace_partitions(rows)
    lineage_aggs = [F.min(name).alias(name) for name in ("source_file", "ingested_at")]
    daily_stats = rows.groupBy(*_FILE_LOAD_KEY, "event_date").agg(
        *lineage_aggs, F.count("*").alias("row_count")
    )
    daily_counts = F.sort_array(
        F.collect_list(F.struct("event_date", "row_count"))
    ).alias("day_rows")
    manifests = daily_stats.groupBy(*_FILE_LOAD_KEY).agg(
        *lineage_aggs, F.sum("row_count").alias("total_rows"), daily_counts
    )
    _upsert_manifests(manifests, lake)


def remove_days_from_manifests(days: Sequence[date], lake: Lake) -> None:
    """Remove dates from the manifests' `day_rows` so they can be purged from bronze. Files stay marked as loaded."""
    retained_counts = F.filter(
        "day_rows",
        lambda entry: entry["event_date"].isNull()
        | ~entry["event_date"].isin(list(days)),
    )
    updated_manifests = (
        read_manifests(lake)
        .filter(F.size(retained_counts) < F.size("day_rows"))
        .withColumn("day_rows", retained_counts)
    )
    _upsert_manifests(updated_manifests, lake)


def withdraw_file(source_sha256: str, lake: Lake) -> bool:
    """Delete a file's manifest so a corrected export can replace the file. Returns whether a manifest existed.

    The file's rows remain in bronze for auditing, but downstream builds no longer read them.
    """
    table = lake[MANIFESTS]
    is_withdrawn = F.col("source_sha256") == source_sha256
    table.recover()
    buckets = table.partitions_of(table.read().filter(is_withdrawn))
    for bucket in buckets:
        remaining_manifests = table.read_partitions([bucket]).filter(~is_withdrawn)
        if remaining_manifests.isEmpty():
            table.replace_partition(
                bucket, from_records(lake.spark, [], MANIFESTS.columns)
            )
        else:
            table.swap_in(remaining_manifests)
    return bool(buckets)


def raw_event_date(settings: Settings) -> Column:
    """Derive a raw row's event date from its `step` string."""
    return step_to_date(whole_number(F.col("step")), settings.anchor)


def filter_unusable_files(report: DataFrame) -> DataFrame:
    """Filter a load report to files that need to be re-exported because they are invalid or have no data rows."""
    return report.filter((F.col("status") == "broken") | (F.col("total_rows") == 0))


def read_manifests(lake: Lake) -> DataFrame:
    """Return one row per loaded file, with its name, ingestion time, and total and daily row counts."""
    lake[MANIFESTS].recover()
    return lake[MANIFESTS].read().drop("bucket")


def read_retained_manifests(lake: Lake) -> DataFrame:
    """Return the manifests with `total_rows` counting only retained dates. Fully purged files are excluded."""
    retained_manifests = read_manifests(lake).filter(
        (_retained_row_count() > 0) | (F.col("total_rows") == 0)
    )
    return retained_manifests.withColumn("total_rows", _retained_row_count())


def read_committed_rows(lake: Lake, verify: bool = True) -> DataFrame:
    """Read the bronze rows referenced by a manifest. With `verify`, a count mismatch raises `IncompleteLoad`."""
    bronze_rows = lake[BRONZE].read()
    mismatches = stage(
        _find_row_count_mismatches(read_manifests(lake), bronze_rows), "files"
    )
    if verify:
        _require_complete(mismatches)
    orphaned_loads = mismatches.filter(F.col("expected").isNull()).select(
        *_FILE_LOAD_KEY
    )
    if orphan_count := orphaned_loads.count():
        bronze_rows = skew_join(
            bronze_rows,
            orphaned_loads,
            _FILE_LOAD_KEY,
            ["source_row"],
            "left_anti",
            table_rows=orphan_count,
        )
    return bronze_rows.drop("load_id")


def with_stored_row_counts(load_manifests: DataFrame, raw: DataFrame) -> DataFrame:
    """Add `stored_rows` to each manifest: the number of raw rows with a matching file digest."""
    row_counts = raw.groupBy("source_sha256").agg(F.count("*").alias("stored_rows"))
    return load_manifests.join(row_counts, "source_sha256", "left").withColumn(
        "stored_rows", zero_if_null("stored_rows")
    )


def _summarize_files(files: DataFrame, split_stats: DataFrame) -> DataFrame:
    invalid_row = F.struct((F.col("last") + F.col("shift")).alias("row"), "defect")
    daily_stats = split_stats.groupBy("path", "event_date").agg(
        F.sum(F.when(F.col("defect").isNull(), F.col("line_count"))).alias("row_count"),
        F.max(
            F.when(F.col("defect").isNotNull() & ~F.col("is_sound"), invalid_row)
        ).alias("bad_row"),
    )
    daily_count = F.when(F.col("row_count") > 0, F.struct("event_date", "row_count"))
    file_stats = daily_stats.groupBy("path").agg(
        zero_if_null(F.sum("row_count")).alias("total_rows"),
        F.sort_array(F.collect_list(daily_count)).alias("day_rows"),
        F.max("bad_row").alias("bad_row"),
    )
    row_error = F.concat(
        F.lit("row "),
        F.col("bad_row.row").cast("string"),
        F.lit(": "),
        "bad_row.defect",
    )
    # If no lines were scanned, not even the header, fail rather than treat the file as empty.
    missing_file_error = F.raise_error(
        F.concat("file_name", F.lit(" has changed or gone since it was listed"))
    )
    validation_error = F.coalesce(
        header_error(),
        row_error,
        F.when(F.col("total_rows").isNull(), missing_file_error),
    )
    return (
        files.join(file_stats, "path", "left")
        .withColumn("defect", validation_error)
        .drop("bad_row")
    )


def _new_load_id() -> Column:
    return F.lit(f"{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}")


def _upsert_manifests(files: DataFrame, lake: Lake) -> None:
    bucket = F.pmod(F.xxhash64("source_sha256"), F.lit(_MANIFEST_BUCKETS))
    lake[MANIFESTS].upsert(files.withColumn("bucket", bucket), ["source_sha256"])


def _retained_row_count() -> Column:
    return F.aggregate(
        "day_rows", F.lit(0).cast("long"), lambda acc, entry: acc + entry["row_count"]
    )


def _find_row_count_mismatches(
    load_manifests: DataFrame, bronze_rows: DataFrame
) -> DataFrame:
    """Find file loads whose `stored_rows` differs from `expected`, which is null if there is no manifest."""
    expected_counts = load_manifests.select(
        *_FILE_LOAD_KEY, "source_file", _retained_row_count().alias("expected")
    )
    joined_counts = expected_counts.join(
        bronze_rows.groupBy(*_FILE_LOAD_KEY).count(), _FILE_LOAD_KEY, "full"
    )
    return joined_counts.withColumn("stored_rows", zero_if_null("count")).filter(
        ~F.col("expected").eqNullSafe(zero_if_null("count"))
    )


def _require_complete(mismatches: DataFrame) -> None:
    if mismatch := mismatches.filter(F.col("expected").isNotNull()).first():
        raise IncompleteLoad(
            f"{mismatch.source_file} has {mismatch.expected} rows but bronze holds {mismatch.stored_rows}; reload it by force"
        )


def _verify_row_counts(written_files: DataFrame, lake: Lake) -> None:
    """Verify the row counts written by a load, scanning only that load's partitions."""
    if (
        partitions := written_files.select("load_id", F.explode("day_rows.event_date"))
        .distinct()
        .collect()
    ):
        load_ids, event_dates = zip(*partitions)
        _require_complete(
            _find_row_count_mismatches(
                written_files,
                lake[BRONZE]
                .read_partitions(event_dates)
                .filter(is_in_null_safe("load_id", load_ids)),
            )
        )


def _build_load_report(
    landing: Landing, written_files: DataFrame, lake: Lake
) -> DataFrame:
    rejected_files = (
        lake[REJECTED_FILES]
        .read()
        .select("source_sha256", F.col("defect").alias("reason"))
    )
    processed_files = union_all([read_manifests(lake), rejected_files])
    files = landing.files.join(
        written_files.select("path", F.lit(True).alias("was_written")), "path", "left"
    )
    status = (
        F.when(F.col("reason").isNotNull(), "broken")
        .when(F.col("was_written").isNull(), "skipped")
        .when(F.col("total_rows") == 0, "empty")
        .otherwise("loaded")
    )
    report = skew_join(files, processed_files, ["source_sha256"], ["path"]).select(
        "file_name",
        "source_sha256",
        status.alias("status"),
        "reason",
        "source_file",
        "ingested_at",
        "total_rows",
        "day_rows",
    )
    if landing.passed_over is None:
        return report
    hidden_file_columns = {
        "status": F.lit("passed_over"),
        "reason": F.lit("the name of the file or of its folder marks it as hidden"),
    }
    return union_all([report, landing.passed_over.withColumns(hidden_file_columns)])
