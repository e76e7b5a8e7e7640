"""A table partitioned by snapshot date that supports atomically overwriting any set of months."""

import json
import logging
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom import files
from creditloom.concurrency import run_concurrently
from creditloom.functions.dates import is_in_dates
from creditloom.functions.parsing import day_in_path
from creditloom.months import Months, parse_date
from creditloom.operators.schema import quoted
from creditloom.schemas import TEXT, filter_extra_columns, make_schema, get_column_types
from creditloom.sources import csv_files
from creditloom.sources.manifest import WRITE, Draft, Manifest, Month, Part, StoreMonths
from creditloom.sources.month_figures import (
    MonthStats,
    MonthObserver,
    compute_month_stats,
)
from creditloom.workspace import estimate_largest_input_bytes, create_small_df

log = logging.getLogger(__name__)

# Limits CSV file size. Values may span lines, so a file is not splittable and is read by a single task.
MAX_CSV_ROWS_PER_FILE = 1_000_000

# Inputs up to this size are repartitioned by month before they are written.
MAX_REGROUPED_BYTES = 8 * 2**20

# A month is compacted once appends and upserts have given it more parts than this.
MAX_PARTS = 12

# The streaming file sink's log of committed files. Spark only uses it when reading from the table root.
_STREAM_METADATA_DIR = "_spark_metadata"

# Stored alongside the data files it describes, so that the keys are deleted together with their rows.
_FREQUENT_KEYS_FILE = "_frequent_keys.json"

_FOLDER_DATE_PATTERN = r"([0-9]{4}[-_][0-9]{2}[-_][0-9]{2})[^/]*/[^/]*\z"


class MissingMonthsError(LookupError):
    """Raised when the requested months have never been built in a store."""


@dataclass(frozen=True, eq=False)
class MonthlyStore:
    """A table stored under ``<path>/write=<id>/<date_column>=<day>/``, as Parquet or as CSV with a header.

    Every write goes to a new directory, and a :class:`Manifest` then commits its months atomically. The store
    has its own manifest unless ``listed_in`` is set to that of a parent directory. An empty month is distinct
    from one that was never built, which must not be used as input downstream.

    In addition to the schema's columns, a month retains the extra columns it was written with (see
    :func:`schemas.filter_extra_columns`). Frequent values of ``join_key`` are counted during the write. Files are
    sorted by ``lookup_column``, so that filters on it can skip most of each file. ``compression`` sets the codec
    and defaults to zstd for Parquet and none for CSV.
    """

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"
    date_column: str = "snapshot_date"
    listed_in: Manifest | None = None
    join_key: Column | None = None
    lookup_column: str | None = None
    compression: str | None = None

    @cached_property
    def manifest(self) -> Manifest:
        """The manifest that tracks this store's versions."""
        return self.listed_in or Manifest(self.spark, self.path)

    def built(self) -> StoreMonths:
        """Return the metadata of each built month in the current version."""
        return self.manifest.current().stores.get(self._name, {})

    def months(self) -> list[date]:
        """Return the months that have been built, in ascending order."""
        return sorted(self.built() or self._streamed_months())

    def folders(self, months: Months | None = None) -> list[str]:
        """Return the current data directories of the given months, or of all months.

        External tools must read these directories rather than the table root.
        """
        return [
            f"{self.path}/{part.folder}" for part in self._parts(self.built(), months)
        ]

    def unneeded_folders(self) -> list[str]:
        """Return :meth:`Manifest.unneeded_folders` for this store."""
        return self.manifest.unneeded_folders(self.path)

    def read(self, months: Months | None = None, extras: bool = False) -> DataFrame:
        """Read the given months, or the whole store, as a DataFrame pinned to the current version.

        With ``extras``, include the extra columns of all these months, filled with null where a month lacks them.
        """
        if months is not None and not months:
            return create_small_df(self.spark, [], self.schema)
        built_months = self.built()
        if not built_months and self._is_streamed():
            self._require(self._streamed_months(), months or ())
            df = self._scan([self.path]).drop(WRITE)
            return (
                df
                if months is None
                else df.filter(is_in_dates(months, self.date_column))
            )
        return self._merged(self._parts(built_months, months), extras)

    def row_counts(self, months: Months) -> dict[date, int]:
        """Return the row count per month, using the manifest unless a month's rows may have been superseded."""
        built_months = self.built()
        counted_months = {
            day for day, month in built_months.items() if not month.parts[-1].supersedes
        }
        counts = {
            day: built_months[day].rows if day in counted_months else 0
            for day in months
        }
        if months_to_scan := sorted(set(months) - counted_months):
            counts.update(
                self.read(months_to_scan).groupBy(self.date_column).count().collect()
            )
        return counts

    def frequent_keys(self, months: Months) -> Counter | None:
        """Return the estimated row count of each frequent ``(join key, day)``, or None if keys were not counted."""
        built_months, counts = self.built(), Counter()
        if self.join_key is None or not built_months:
            return None
        for day in set(months):
            for part in self._parts(built_months, [day]):
                if part.has_frequent_keys:
                    key_counts = json.loads(
                        files.read_text(
                            self.spark,
                            f"{self.path}/{part.folder}/{_FREQUENT_KEYS_FILE}",
                        )
                    )
                    counts.update(
                        {(key, day): row_count for key, row_count in key_counts}
                    )
        return counts

    def changed_months(self, rows: DataFrame, months: Months) -> list[date]:
        """Return the ``months`` that :meth:`replace` would change or create. Scans only ``rows``, at most once."""
        built_months = self.built()
        extra_columns = tuple(filter_extra_columns(rows.columns))
        existing_months = [day for day in set(months) if day in built_months]
        stats_by_month = (
            compute_month_stats(self._selected(rows, existing_months), self.date_column)
            if existing_months
            else {}
        )

        def is_unchanged(day: date) -> bool:
            stats = stats_by_month.get(day, MonthStats())
            return (
                Month(
                    (Part("", stats.rows, stats.checksum, extra_columns),)
                ).fingerprint
                == built_months[day].fingerprint
            )

        return sorted(set(months).difference(filter(is_unchanged, existing_months)))

    def replace(
        self, rows: DataFrame, months: Months, lineage: Mapping[date, str] | None = None
    ) -> dict[date, int]:
        """Overwrite ``months`` with the matching ``rows`` and return the row count per month.

        Other months are unchanged. A single pass writes all months and collects their statistics. It is safe for
        ``rows`` to be read from the months being overwritten.
        """
        if not months:
            return {}
        lineage_by_month = lineage or {}
        with self.manifest.writing(
            f"{self._name}: {len(set(months))} months replaced"
        ) as draft:
            parts = self._write(draft, rows, months)
            run_concurrently(
                self.spark,
                [
                    partial(self._write_empty, part)
                    for part in parts.values()
                    if not part.rows
                ],
            )
            draft.switch(
                self._name,
                {
                    day: Month((part,), lineage_by_month.get(day))
                    for day, part in parts.items()
                },
            )
        log.info(
            "%s: %s",
            self.path,
            ", ".join(f"{day} has {part.rows} rows" for day, part in parts.items()),
        )
        return {day: part.rows for day, part in parts.items()}

    def append(
        self, rows: DataFrame, months: Months, superseding: str | None = None
    ) -> list[date]:
        """Append the matching ``rows`` to ``months`` and return the months that received any.

        Existing files are not modified. If ``superseding`` names a key column, this is an upsert: new rows replace
        the rows of the same month that have the same key. Null keys never match. Upserts are merged on read until
        :meth:`compact` rewrites the parts.
        """
        if not months:
            return []
        with self.manifest.writing(f"{self._name}: rows added") as draft:
            built_months = draft.current().stores.get(self._name, {})
            updated_months = {
                day: _append_part(
                    built_months.get(day, Month()).parts,
                    replace(part, supersedes=superseding),
                )
                for day, part in self._write(draft, rows, months).items()
                if part.rows
            }
            draft.switch(self._name, updated_months)
        return list(updated_months)

    def compact(self) -> list[date]:
        """Merge the latest parts of each month that has more than ``MAX_PARTS``, and return those months.

        An older part is included only if it is at most twice as large as all later parts combined. Small appends
        therefore don't rewrite the bulk of a month, and each row is rewritten a logarithmic number of times.
        """
        fragmented_months = {
            day: month.parts
            for day, month in self.built().items()
            if len(month.parts) > MAX_PARTS
        }
        if not fragmented_months:
            return []
        start_indices = {
            day: _find_compaction_start([part.rows for part in parts])
            for day, parts in fragmented_months.items()
        }
        df = self._merged(
            [
                part
                for day, parts in fragmented_months.items()
                for part in parts[start_indices[day] :]
            ],
            extras=True,
        )
        with self.manifest.writing(
            f"{self._name}: {len(fragmented_months)} months compacted"
        ) as draft:
            merged_parts = self._write(
                draft, df.hint("rebalance", self.date_column), list(fragmented_months)
            )
            compacted_months = {
                day: _append_part(
                    parts[: start_indices[day]],
                    replace(merged_parts[day], supersedes=parts[-1].supersedes),
                )
                for day, parts in fragmented_months.items()
            }
            draft.switch(self._name, compacted_months)
        return sorted(fragmented_months)

    @property
    def _name(self) -> str:
        return self.path.removeprefix(self.manifest.root).strip("/") or "."

    def _is_streamed(self) -> bool:
        return files.exists(self.spark, f"{self.path}/{_STREAM_METADATA_DIR}")

    def _streamed_months(self) -> list[date]:
        partition_dirs = (
            files.glob_paths(self.spark, f"{self.path}/{self.date_column}=*")
            if self._is_streamed()
            else []
        )
        return [
            parse_date(partition_dir.rpartition("=")[2])
            for partition_dir in partition_dirs
        ]

    def _require(self, built_months: Iterable[date], months: Months) -> None:
        if missing := sorted(set(months).difference(built_months)):
            raise MissingMonthsError(
                f"{self.path} has not been built for {', '.join(map(str, missing))}"
            )

    def _parts(self, built_months: StoreMonths, months: Months | None) -> list[Part]:
        if months is None and not built_months:
            raise MissingMonthsError(f"{self.path} has not been built")
        self._require(built_months, months or ())
        return [
            part
            for day in sorted(set(built_months if months is None else months))
            for part in built_months[day].parts
        ]

    def _merged(self, parts: Sequence[Part], extras: bool) -> DataFrame:
        """Read ``parts``, dropping the rows that are superseded by a later part among them."""
        df = self._scan_parts(parts)
        for key in {part.supersedes for part in parts} - {None}:
            updates_df = self._scan_parts(
                [part for part in parts if part.supersedes == key]
            )
            latest_writes_df = (
                updates_df.groupBy(key, self.date_column)
                .agg(F.max(WRITE))
                .toDF("_key", "_day", "_write")
            )
            is_superseded = F.expr(
                f"{quoted(key)} = _key AND {self.date_column} = _day AND {WRITE} < _write"
            )
            df = df.join(latest_writes_df, is_superseded, "left_anti")
        return df.drop(
            WRITE, *(() if extras else {name for part in parts for name in part.extras})
        )

    def _scan_parts(self, parts: Sequence[Part]) -> DataFrame:
        paths_by_extra_columns = defaultdict(list)
        for part in parts:
            paths_by_extra_columns[part.extras].append(f"{self.path}/{part.folder}")
        dfs = (
            self._scan(paths, extra_columns)
            for extra_columns, paths in paths_by_extra_columns.items()
        )
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    def _scan(self, paths: list[str], extras: Sequence[str] = ()) -> DataFrame:
        options = csv_files.READ_OPTIONS if self.file_format == "csv" else {}
        df = self.spark.read.load(
            paths,
            self.file_format,
            self._file_schema(extras),
            basePath=self.path,
            **options,
        )
        date_expr, write_expr = (
            name if name in df.columns else "NULL" for name in (self.date_column, WRITE)
        )
        schema_exprs = (
            f"date({date_expr}) AS {name}" if name == self.date_column else name
            for name in self.schema.names
        )
        return df.selectExpr(
            *schema_exprs, *map(quoted, extras), f"{write_expr} AS {WRITE}"
        )

    def _file_schema(self, extras: Sequence[str]) -> StructType:
        column_types = {
            name: dtype
            for name, dtype in get_column_types(self.schema).items()
            if name != self.date_column
        }
        return make_schema(**column_types, **dict.fromkeys(extras, TEXT))

    def _selected(self, rows: DataFrame, months: Months) -> DataFrame:
        columns = [*self.schema.names, *filter_extra_columns(rows.columns)]
        return rows.filter(is_in_dates(months, self.date_column)).selectExpr(
            *map(quoted, columns)
        )

    def _write(self, draft: Draft, rows: DataFrame, months: Months) -> dict[date, Part]:
        """Write the rows of ``months`` to a new directory that is not yet visible to readers."""
        built_months = self.built()
        if not built_months and self._is_streamed():
            raise RuntimeError(
                f"{self.path} is written by a stream, whose readers would not see replaced months"
            )
        partition_dirs = {
            day: f"{self.date_column}={day}" for day in sorted(set(months))
        }
        sequence = 1 + max(
            (part.sequence for month in built_months.values() for part in month.parts),
            default=0,
        )
        write_dir = draft.new_write(self.path, sequence, partition_dirs.values())

        observer = MonthObserver(
            self._selected(rows, months),
            self.date_column,
            list(partition_dirs),
            self.join_key,
        )
        output_df = observer.rows
        if self.lookup_column:
            output_df = output_df.sortWithinPartitions(
                self.date_column, self.lookup_column
            )
        self._writer(output_df).partitionBy(self.date_column).save(
            f"{self.path}/{write_dir}"
        )

        parts = {}
        extra_columns = tuple(filter_extra_columns(rows.columns))
        for day, stats in observer.figures().items():
            part_dir = f"{write_dir}/{partition_dirs[day]}"
            key_counts = list(stats.frequent_keys.items())
            if key_counts:
                files.leave_marker(
                    self.spark,
                    f"{self.path}/{part_dir}/{_FREQUENT_KEYS_FILE}",
                    note=json.dumps(key_counts),
                )
            parts[day] = Part(
                part_dir, stats.rows, stats.checksum, extra_columns, bool(key_counts)
            )
        return parts

    def _write_empty(self, part: Part) -> None:
        self._writer(
            create_small_df(self.spark, [], self._file_schema(part.extras))
        ).save(f"{self.path}/{part.folder}")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = rows.write.format(self.file_format).mode("errorifexists")
        if self.file_format == "csv":
            writer = writer.options(
                **csv_files.WRITE_OPTIONS, maxRecordsPerFile=MAX_CSV_ROWS_PER_FILE
            )
        return writer.option(
            "compression",
            self.compression or ("none" if self.file_format == "csv" else "zstd"),
        )


def _append_part(earlier: Sequence[Part], part: Part) -> Month:
    """Return a month made of the ``earlier`` parts followed by ``part``.

    The first part has nothing to supersede. All later parts must use the same upsert key, or all use none.
    """
    if len(earlier) > 1 and earlier[-1].supersedes != part.supersedes:
        raise ValueError(
            "The rows that are added to a month must all supersede by the same column, or none"
        )
    return Month((*earlier, part if earlier else replace(part, supersedes=None)))


def _find_compaction_start(part_sizes: Sequence[int]) -> int:
    start = len(part_sizes) - 2
    while start and part_sizes[start - 1] <= 2 * sum(part_sizes[start:]):
        start -= 1
    return start


def repartition_if_small(rows: DataFrame, months: Months) -> DataFrame:
    """Filter to ``months`` and, if the input is small, repartition by month to avoid writing many small files.

    Larger inputs keep their partitioning to avoid a full shuffle, so each task writes its own files for every month.
    """
    filtered_df = rows.filter(is_in_dates(months))
    return (
        filtered_df.hint("rebalance", "snapshot_date")
        if estimate_largest_input_bytes(rows) <= MAX_REGROUPED_BYTES
        else filtered_df
    )


def read_dated_folders(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet directories or globs as one DataFrame, deriving ``snapshot_date`` from each directory name.

    The date may be formatted as ``2023-07-01`` or ``2023_07_01``, so this also reads stores laid out as
    ``features_2023_07_01.parquet`` whose files have no date column.
    """
    df = spark.read.option("recursiveFileLookup", True).parquet(*paths)
    return df.withColumn(
        "snapshot_date", day_in_path("_metadata.file_path", _FOLDER_DATE_PATTERN)
    )
