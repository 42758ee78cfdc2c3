"""Readers for monthly trip files with schema drift: columns are added, dropped, reordered, renamed and retyped.

A month is published as `yellow_tripdata_YYYY-MM.parquet`, and a correction as
`yellow_tripdata_YYYY-MM.r<revision>.parquet`. Either may be a single file or a directory of part files.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabstand.operators.spreading import POSITION, with_position
from cabstand.schema import SOURCE_MONTH, TRIP_FIELDS, Field, conform
from cabstand.session import map_concurrently
from cabstand.sources.storage import StoragePath

# One or more directories of monthly files.
Source = str | Sequence[str]

# By default, a file stream silently skips files more than a week older than the newest one it has seen.
ANY_FILE_AGE = {"maxFileAge": "365000d"}

_PREFIX = "yellow_tripdata_"
_DATED = r"([0-9]{4})-(0[1-9]|1[0-2])(?:[.]r([0-9]+))?[.]parquet"


class UnreadableFileError(OSError):
    """Raised when a monthly file cannot be read as Parquet."""


@dataclass(frozen=True, order=True)
class MonthlyFile:
    """One published revision of a YYYYMM month."""

    month: int
    revision: int
    path: str


@dataclass(frozen=True)
class SchemaGroup:
    """Files that share a `schema`, and their `rows` with `source_month`, `revision` and `POSITION` columns added."""

    schema: StructType
    files: list[MonthlyFile]
    rows: DataFrame


def file_name(month: int, revision: int = 0) -> str:
    """Return the file name for a YYYYMM month and revision. The original file is revision 0."""
    suffix = f".r{revision}" if revision else ""
    return f"{_PREFIX}{month // 100:04d}-{month % 100:02d}{suffix}.parquet"


def parse_file_path(path: str, prefix: str = _PREFIX) -> MonthlyFile | None:
    """Parse the path of a monthly file or one of its part files. Return None if it does not match."""
    if match := re.search(f"/{re.escape(prefix)}{_DATED}(?:/[^/]+)?$", path):
        year, month, revision = match.groups(default="0")
        return MonthlyFile(int(year + month), int(revision), path)
    return None


def list_files(
    spark: SparkSession, source: Source, prefix: str = _PREFIX
) -> list[MonthlyFile]:
    """The monthly files directly in `source`, by name alone. Subfolders, which may hold backups, are not searched."""
    files = set()
    for source_dir in [source] if isinstance(source, str) else source:
        folder = StoragePath(spark, source_dir)
        if not folder.exists():
            raise FileNotFoundError(f"The source folder {source_dir} does not exist.")
        uri = str(folder)
        files.update(
            parse_file_path(f"{uri}/{entry}", prefix) for entry in folder.names()
        )
    return sorted(files - {None})


def list_latest_files(
    spark: SparkSession,
    source: Source,
    months: Iterable[int] | None = None,
    prefix: str = _PREFIX,
) -> list[MonthlyFile]:
    """List the latest revision of each month in `source`, optionally restricted to `months`."""
    files = list_files(spark, source, prefix)
    latest_revisions = {file.month: file.revision for file in files}
    selected_months = set(latest_revisions if months is None else months)
    return [
        file
        for file in files
        if file.month in selected_months
        and file.revision == latest_revisions[file.month]
    ]


def source_months(trips: DataFrame) -> list[int]:
    """Return the sorted distinct `source_month` values in `trips`."""
    return sorted(
        month for (month,) in trips.select("source_month").distinct().collect()
    )


def _with_source_metadata(df: DataFrame, prefix: str = _PREFIX) -> DataFrame:
    """Add `source_month` and `revision` columns parsed from each row's source file name."""
    path_suffix = f"substring_index(_metadata.file_path, '/{prefix}', -1)"
    return df.withColumns(
        {
            "source_month": F.expr(
                f"CAST(replace(left({path_suffix}, 7), '-') AS INT)"
            ),
            "revision": F.expr(
                f"CAST('0' || regexp_extract({path_suffix}, '^.{{7}}[.]r([0-9]+)') AS INT)"
            ),
        }
    )


def _read_footer_schemas(
    spark: SparkSession, files: Sequence[MonthlyFile]
) -> list[str | Exception]:
    """Return each file's Parquet footer schema, or the exception raised while reading it."""
    first_path = StoragePath(spark, files[0].path) if files else None

    def read_footer(file: MonthlyFile) -> str | Exception:
        try:
            return first_path.sibling_at(file.path).any_data_file().parquet_columns()
        except (Py4JJavaError, PySparkException, FileNotFoundError) as error:
            return error

    return map_concurrently(spark, read_footer, files)


def readable_months(spark: SparkSession, files: Sequence[MonthlyFile]) -> set[int]:
    """Return the months whose files have a valid Parquet footer."""
    return {
        file.month
        for file, schema in zip(files, _read_footer_schemas(spark, files))
        if isinstance(schema, str)
    }


def read_schema_groups(
    spark: SparkSession, files: Sequence[MonthlyFile], prefix: str = _PREFIX
) -> list[SchemaGroup]:
    """Read the raw files, grouped by Parquet footer schema.

    A single Parquet scan cannot mix these schemas, so there is one scan per schema regardless of file count.
    A corrupt or missing file raises an error, even if the session is configured to ignore it.
    """

    def read_group(group: list[MonthlyFile]) -> SchemaGroup:
        reader = spark.read.options(
            mergeSchema=True, ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        df = reader.parquet(*(file.path for file in group))
        return SchemaGroup(
            df.schema, group, _with_source_metadata(with_position(df), prefix)
        )

    files_by_schema = defaultdict(list)
    for file, schema in zip(files, _read_footer_schemas(spark, files), strict=True):
        if isinstance(schema, Exception):
            raise UnreadableFileError(
                f"{file.path} cannot be read as Parquet."
            ) from schema
        files_by_schema[schema].append(file)
    return map_concurrently(spark, read_group, files_by_schema.values())


def read_files(
    spark: SparkSession,
    files: Sequence[MonthlyFile],
    fields: Sequence[Field] = TRIP_FIELDS,
    keep: Sequence[str] = (),
    prefix: str = _PREFIX,
) -> DataFrame:
    """Conform and union files of any schema. The output columns are `keep`, `source_month`, then `fields`."""
    scans = [group.rows for group in read_schema_groups(spark, files, prefix)] or [
        spark.range(0).toDF(POSITION)
    ]
    return reduce(
        DataFrame.union,
        (conform(scan, (SOURCE_MONTH, *fields), keep) for scan in scans),
    )


def file_fingerprints(
    spark: SparkSession, files: Sequence[MonthlyFile]
) -> dict[int, int]:
    """Return a metadata hash per month that changes when its file is revised or rewritten. No file is opened."""
    if not files:
        return {}
    part_files = _with_source_metadata(
        spark.read.format("binaryFile").load([file.path for file in files])
    )
    fingerprint = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return dict(part_files.groupBy("source_month").agg(fingerprint).collect())


def stream_files(
    spark: SparkSession, source: str, schema: StructType | str
) -> DataFrame:
    """Stream files with the given schema as they arrive in `source`, adding source metadata columns.

    Each micro-batch includes all available files, so a month renamed into the directory is read in one batch.
    """
    reader = spark.readStream.schema(schema).options(**ANY_FILE_AGE)
    return _with_source_metadata(
        with_position(reader.parquet(f"{source}/{_PREFIX}[0-9]*.parquet"))
    )


def stream_file_paths(spark: SparkSession, source: str) -> DataFrame:
    """Stream the `path` of each monthly file or part file as it arrives in `source`, regardless of schema.

    No file is opened. Use `collect_batch_files` to convert a micro-batch into a list of files to read.
    """
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = (
        spark.readStream.format("binaryFile").schema(schema).options(**ANY_FILE_AGE)
    )
    return reader.load(f"{source}/{_PREFIX}[0-9]*.parquet").select("path")


def collect_batch_files(batch: DataFrame) -> list[MonthlyFile]:
    return sorted(filter(None, (parse_file_path(path) for (path,) in batch.collect())))
