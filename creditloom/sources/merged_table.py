"""A Parquet table with inserts, updates and deletes. Small batches append deltas; large ones rewrite partitions."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.functions.dates import month_index
from creditloom.operators.joins import build_lookup_filter
from creditloom.schemas import INT, make_schema, get_column_types
from creditloom.sources.manifest import Draft, Manifest, Month, Part, Version
from creditloom.workspace import materialize, create_small_df

# Number of hash partitions for a table keyed by ID. This is part of the storage layout and must not change.
DEFAULT_BUCKETS = 8

# Deltas are compacted once they reach this fraction of the table's rows, or their number exceeds this limit.
MAX_DELTA_RATIO = 0.25
MAX_DELTAS = 64

_PARTITION_COLUMN = "part"
_MERGED, _DELTAS = "merged", "deltas"

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def partition_by_key(column: str, num_buckets: int = DEFAULT_BUCKETS) -> Column:
    """Partition by a hash of the key."""
    return F.pmod(F.hash(column), F.lit(num_buckets))


def partition_by_month(column: str) -> Column:
    """Partition by calendar month, with a separate partition for null dates."""
    return F.coalesce(month_index(column), F.lit(0))


@dataclass(frozen=True, eq=False)
class MergedTable:
    """A single-writer, multi-reader table stored under ``<path>/merged/write=<id>/part=<number>/``.

    ``partitioning`` is an integer expression that depends only on the key. Data is always written to new directories,
    and each load, merge or upsert atomically commits one :class:`Manifest` version, so readers never see a
    partial write, even if the writer crashes. The last ``kept_versions`` versions can be read and restored.

    A table with a ``combine`` function also supports upserts, which are kept under ``<path>/deltas`` until compaction.
    Files are sorted by ``lookup_column``, which is part of the key, so filters on it benefit from data skipping.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitioning: Column
    combine: MergeFunction | None = None
    lookup_column: str | None = None
    kept_versions: int = 4

    @cached_property
    def manifest(self) -> Manifest:
        """The manifest that tracks this table's versions."""
        return Manifest(self.spark, self.path)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current or a retained version of the table, with deltas applied. A new table is empty."""
        return self._rows(self.manifest.at(version).current())

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows matching ``keys_df``, scanning only the partitions for those keys."""
        key_partitions = self._partitions_of(keys_df)
        df = self._rows(self.manifest.current(), key_partitions).filter(
            self.partitioning.isin(key_partitions)
        )
        lookup_filter = (
            build_lookup_filter(keys_df, self.lookup_column)
            if self.lookup_column
            else None
        )
        return df if lookup_filter is None else df.filter(lookup_filter)

    def load_once(self, rows: DataFrame) -> None:
        """Run the initial load, unless the table has already been written."""
        if not self.manifest.current().number:
            with self.manifest.publication("loaded", self.kept_versions) as draft:
                self._replace(draft, rows)

    def merge(self, changes_df: DataFrame, combine: MergeFunction) -> None:
        """Overwrite the partitions affected by ``changes_df`` with ``combine(existing rows, changes_df)``.

        ``combine`` must be idempotent, independent of the order of changes, and keep a row for every changed key.
        Deletes are stored as tombstone rows, which also prevents an older change from restoring a deleted key.
        """
        with self.manifest.publication("merged", self.kept_versions) as draft:
            self._merge(draft, materialize(changes_df), combine)

    def upsert(self, changes_df: DataFrame) -> None:
        """Apply changes at a cost proportional to their size. Idempotent, so it is safe to retry after a crash.

        Changes are appended as a delta. Partitions are rewritten only when the deltas reach ``MAX_DELTA_RATIO``
        of the table's rows or their number exceeds ``MAX_DELTAS``.
        """
        with self.manifest.publication("upserted", self.kept_versions) as draft:
            base_row_count = sum(part.rows for part in _parts(draft.current(), _MERGED))
            if not base_row_count:
                return self._merge(draft, changes_df, self.combine)
            deltas = (
                *_parts(draft.current(), _DELTAS),
                *self._write(draft, _DELTAS, changes_df, F.lit(0)).values(),
            )
            if (
                sum(part.rows for part in deltas) >= MAX_DELTA_RATIO * base_row_count
                or len(deltas) > MAX_DELTAS
            ):
                self._merge(draft, self._scan(_DELTAS, deltas), self.combine)
                deltas = ()
            draft.switch(_DELTAS, {0: Month(deltas)})

    def _partitions_of(self, rows: DataFrame) -> list[int]:
        return [row[0] for row in rows.select(self.partitioning).distinct().collect()]

    def _rows(
        self, version: Version, partitions: Collection[int] | None = None
    ) -> DataFrame:
        base_df = self._scan(_MERGED, _parts(version, _MERGED, partitions))
        deltas = _parts(version, _DELTAS)
        return (
            self.combine(base_df, self._scan(_DELTAS, deltas)).select(self.schema.names)
            if deltas
            else base_df
        )

    def _scan(self, store: str, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{store}/{part.folder}" for part in parts)
        )

    def _merge(
        self, draft: Draft, changes_df: DataFrame, combine: MergeFunction
    ) -> None:
        version = draft.current()
        affected_partitions = (
            self._partitions_of(changes_df) if _parts(version, _MERGED) else []
        )
        self._replace(
            draft,
            combine(
                self._scan(_MERGED, _parts(version, _MERGED, affected_partitions)),
                changes_df,
            ),
        )

    def _replace(self, draft: Draft, rows: DataFrame) -> None:
        parts = self._write(draft, _MERGED, rows, self.partitioning)
        draft.switch(
            _MERGED,
            {partition_id: Month((part,)) for partition_id, part in parts.items()},
        )

    def _write(
        self, draft: Draft, store: str, rows: DataFrame, partitioning: Column
    ) -> dict[int, Part]:
        """Write rows to a new, uncommitted directory and get each partition's row count from the Parquet footers."""
        write_dir = draft.new_write(
            f"{self.path}/{store}", draft.current().number + 1, ()
        )
        output_path = f"{self.path}/{store}/{write_dir}"
        output_df = rows.select(
            *self.schema.names, partitioning.alias(_PARTITION_COLUMN)
        )
        if store == _MERGED:
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        if self.lookup_column:
            output_df = output_df.sortWithinPartitions(
                _PARTITION_COLUMN, self.lookup_column
            )
        output_df.write.parquet(
            output_path, mode="errorifexists", partitionBy=_PARTITION_COLUMN
        )

        written_df = self.spark.read.schema(
            make_schema(**get_column_types(self.schema), **{_PARTITION_COLUMN: INT})
        ).parquet(output_path)
        counts = dict(written_df.groupBy(_PARTITION_COLUMN).count().collect())
        draft.writes[output_path].update(
            f"{_PARTITION_COLUMN}={partition_id}" for partition_id in counts
        )
        return {
            partition_id: Part(f"{write_dir}/{_PARTITION_COLUMN}={partition_id}", count)
            for partition_id, count in counts.items()
        }


def _parts(
    version: Version, store: str, partitions: Collection[int] | None = None
) -> list[Part]:
    stored_partitions = version.stores.get(store, {})
    selected_ids = (
        stored_partitions.keys()
        if partitions is None
        else stored_partitions.keys() & set(partitions)
    )
    return [
        part
        for partition_id in sorted(selected_ids)
        for part in stored_partitions[partition_id].parts
    ]
