"""The eight month-partitioned stores and the pipeline stages that populate them.

    loans       -> bronze -> silver loans    -> label store
    attributes  -> bronze -+
    financials  -> bronze -+> silver features -> feature store
    clickstream -> bronze -+

A stage processes any set of months in one Spark job and overwrites only those partitions. Each partition is
recorded with a fingerprint of its rows and those of its upstream partitions. This lets a backfill detect stale
partitions after a crash or a new delivery, and stops a change from propagating once it no longer affects any row.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom import __version__, schemas
from creditloom.concurrency import run_concurrently
from creditloom.months import Months
from creditloom.operators import customers, features, loans
from creditloom.operators.reports import format_report, preview
from creditloom.operators.schema import blanks_to_null
from creditloom.policy import DEFAULT_LABEL, OUTLIER_BOUNDS, Bound, LabelDefinition
from creditloom.schemas import (
    CUSTOMER_SOURCES,
    LOANS,
    MONTHLY_SOURCES,
    NUMERIC_TEXT_COLUMNS,
    Source,
)
from creditloom.sources.extracts import UNREADABLE_DATE, Extracts, read_for_landing
from creditloom.sources.manifest import Manifest, digest
from creditloom.sources.monthly_store import MonthlyStore, repartition_if_small

log = logging.getLogger(__name__)

BRANCHES = ("labels", "features")

# Direct upstream dependencies of each derived store.
UPSTREAM_STORES = {
    "silver_loans": ("bronze_loans",),
    "silver_features": tuple(f"bronze_{source.name}" for source in CUSTOMER_SOURCES),
    "gold_labels": ("silver_loans",),
    "gold_features": ("silver_features",),
}

# A backfill commits a batch of a derived store's months once the batch reaches this many input rows.
ROWS_PER_COMMIT = 2_000_000_000

RowCounts = dict[date, int]
RebuiltMonths = dict[str, list[date]]


class Datamart:
    """The bronze, silver and gold stores under one root directory. Supports a single writer at a time.

    All stores share one ``manifest``, whose versions can be read, restored and expired. ``date_format`` is a
    fallback format, such as ``dd/MM/yyyy``, for parsing snapshot dates in CSV extracts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        date_format: str | None = None,
        manifest: Manifest | None = None,
    ):
        self.spark = spark
        self.root = root
        self.date_format = date_format
        self.manifest = manifest or Manifest(spark, root)
        customer_key = customers.normalized_customer_id()
        self.bronze = {
            source.name: self.store(
                f"bronze/{source.name}",
                schemas.make_bronze_schema(source),
                file_format="csv",
                join_key=customer_key if source in CUSTOMER_SOURCES else None,
                compression="gzip",
            )
            for source in MONTHLY_SOURCES
        }
        self.silver_loans = self.store("silver/loans", schemas.SILVER_LOANS_SCHEMA)
        self.silver_features = self.store(
            "silver/features", schemas.SILVER_FEATURES_SCHEMA
        )
        self.gold_labels = self.store(
            "gold/labels", schemas.GOLD_LABELS_SCHEMA, lookup_column="loan_id"
        )
        self.gold_features = self.store("gold/features", schemas.GOLD_FEATURES_SCHEMA)
        self.quarantined_features = self.store(
            "quarantine/features", schemas.QUARANTINED_FEATURES_SCHEMA
        )

    def store(self, folder: str, schema: StructType, **options) -> MonthlyStore:
        """Return a store in a subdirectory of the root, versioned by the shared manifest."""
        return MonthlyStore(
            self.spark,
            f"{self.root}/{folder}",
            schema,
            listed_in=self.manifest,
            **options,
        )

    def at(self, version: int | None = None) -> "Datamart":
        """Return a read-only snapshot pinned to ``version`` (default: current), unaffected by later commits."""
        return type(self)(
            self.spark, self.root, self.date_format, self.manifest.at(version)
        )

    @contextmanager
    def publication(
        self,
        note: str,
        keep: int | None = None,
        batches: Mapping[str, int] | None = None,
    ) -> Iterator["Datamart"]:
        """Yield a draft datamart whose writes are committed as a single version; see :meth:`Manifest.publication`."""
        with self.manifest.publication(note, keep, batches) as draft:
            yield type(self)(self.spark, self.root, self.date_format, draft)

    @property
    def stores(self) -> dict[str, MonthlyStore]:
        """All eight stores, keyed by name."""
        return {
            **{f"bronze_{name}": store for name, store in self.bronze.items()},
            "silver_loans": self.silver_loans,
            "silver_features": self.silver_features,
            "gold_labels": self.gold_labels,
            "gold_features": self.gold_features,
        }

    def land(self, source: Source, rows: DataFrame, months: Months) -> RowCounts:
        """Write a source's raw rows for exactly these snapshot dates to bronze, and warn about unparseable dates."""
        observation = (
            Observation() if months and UNREADABLE_DATE in rows.columns else None
        )
        if observation:
            rows = rows.observe(
                observation, F.count_if(UNREADABLE_DATE).alias("rows")
            ).drop(UNREADABLE_DATE)
        counts = self.bronze[source.name].replace(
            repartition_if_small(blanks_to_null(rows), months), months
        )
        if observation and any(counts.values()) and observation.get["rows"]:
            log.warning(
                "%d %s rows have an unreadable snapshot date and were not landed",
                observation.get["rows"],
                source.name,
            )
        return counts

    def land_extract(
        self, source: Source, extracts: Extracts, months: Months
    ) -> RowCounts:
        """Ingest a source's extract into bronze, including any columns outside its schema."""
        return self.land(
            source,
            read_for_landing(self.spark, extracts, source, self.date_format),
            months,
        )

    def read_bronze(self, source: Source, months: Months) -> DataFrame:
        """Read a source's bronze rows with their extra columns, dropping PII extras so they don't reach silver."""
        rows = self.bronze[source.name].read(months, extras=True)
        return rows.drop(
            *(schemas.extra_column_name(source, name) for name in schemas.PII_COLUMNS)
        )

    def build_silver_loans(self, months: Months) -> RowCounts:
        """Cast the bronze loans to their declared types and derive their delinquency."""
        silver = loans.to_silver_loans(self.read_bronze(LOANS, months))
        return self.silver_loans.replace(
            silver, months, self._lineage("silver_loans", months)
        )

    def build_labels(
        self, months: Months, definition: LabelDefinition = DEFAULT_LABEL
    ) -> RowCounts:
        """Build gold labels from the silver loans using the given label definition."""
        labels = loans.to_labels(self.silver_loans.read(months), definition)
        return self.gold_labels.replace(
            labels, months, self._lineage("gold_labels", months, definition)
        )

    def build_silver_features(self, months: Months) -> RowCounts:
        """Join and clean the three bronze customer sources, collecting data quality metrics in the same pass."""
        if not months:
            return {}
        sources = [self.read_bronze(source, months) for source in CUSTOMER_SOURCES]
        hot_keys = [
            self.bronze[source.name].frequent_keys(months)
            for source in CUSTOMER_SOURCES
        ]
        key_counts = None if None in hot_keys else hot_keys
        observation = Observation()
        joined = customers.join_customer_sources(
            *sources, flag_repairs=True, key_counts=key_counts
        )
        cleaned = customers.clean_categories(
            joined.observe(observation, *customers.audit_counters())
        )
        counts = self.store_silver_features(
            cleaned, months, self._lineage("silver_features", months)
        )
        if any(counts.values()):
            metrics = observation.get
            for name in NUMERIC_TEXT_COLUMNS:
                log.info(
                    "%s: %d values cleaned, %d null",
                    name,
                    metrics[f"{name}_cleaned"],
                    metrics[f"{name}_null"],
                )
        return counts

    def store_silver_features(
        self, rows: DataFrame, months: Months, lineage: Mapping[date, str] | None = None
    ) -> RowCounts:
        """Overwrite the given silver feature partitions with rows that are already joined and cleaned."""
        # The join shuffles every month across all tasks; rebalancing keeps output files few and evenly sized.
        selected = rows.select(
            *self.silver_features.schema.names,
            *schemas.filter_extra_columns(rows.columns),
        )
        return self.silver_features.replace(
            selected.hint("rebalance", "snapshot_date"), months, lineage
        )

    def build_features(
        self, months: Months, bounds: Sequence[Bound] = OUTLIER_BOUNDS
    ) -> RowCounts:
        """Build model-ready gold features from the silver rows within the outlier bounds."""
        gold = features.to_gold_features(
            self.silver_features.read(months, extras=True), bounds
        )
        return self.gold_features.replace(
            gold, months, self._lineage("gold_features", months, tuple(bounds))
        )

    def _lineage(self, name: str, months: Months, *rules: object) -> dict[date, str]:
        """Hash the package version, rules and upstream fingerprints for each month whose inputs are all recorded."""
        upstream_builds = [
            self.stores[source].built() for source in UPSTREAM_STORES[name]
        ]
        ready_months = (
            month
            for month in months
            if all(month in builds for builds in upstream_builds)
        )
        return {
            month: digest(
                __version__,
                rules,
                [builds[month].fingerprint for builds in upstream_builds],
            )
            for month in ready_months
        }

    def stale_months(self, name: str, months: Months, *rules: object) -> list[date]:
        """Return the months of a derived store that were not built from its current inputs with these rules."""
        builds = self.stores[name].built()
        expected = self._lineage(name, months, *rules)
        return sorted(
            set(months)
            - {
                month
                for month in expected
                if month in builds and builds[month].made_from == expected[month]
            }
        )

    def update(
        self,
        name: str,
        build_fn: Callable[..., RowCounts],
        months: Months,
        *rules: object,
        resume: bool = True,
    ) -> list[date]:
        """Rebuild and return the stale months of a derived store, or all of ``months`` if ``resume`` is false.

        Large stores are committed in batches of months, so a crash loses only the batch in progress.
        """
        stale = (
            self.stale_months(name, months, *rules) if resume else sorted(set(months))
        )
        upstream_builds = [
            self.stores[source].built() for source in UPSTREAM_STORES[name]
        ]
        batch = []
        batch_rows = 0
        for month in stale:
            batch.append(month)
            batch_rows += sum(
                builds[month].rows for builds in upstream_builds if month in builds
            )
            if batch_rows >= ROWS_PER_COMMIT or month == stale[-1]:
                build_fn(batch, *rules)
                batch, batch_rows = [], 0
        return stale

    def _update_bronze(
        self, source: Source, rows: DataFrame, months: Months, resume: bool
    ) -> RebuiltMonths:
        store = self.bronze[source.name]
        changed = (
            store.changed_months(blanks_to_null(rows), months)
            if resume
            else sorted(set(months))
        )
        self.land(source, rows, changed)
        return {f"bronze_{source.name}": changed}

    def run_label_branch(
        self,
        loan_rows: DataFrame,
        months: Months,
        definition: LabelDefinition = DEFAULT_LABEL,
        resume: bool = True,
    ) -> RebuiltMonths:
        """Incrementally load loan rows through bronze and silver into the label store."""
        return {
            **self._update_bronze(LOANS, loan_rows, months, resume),
            "silver_loans": self.update(
                "silver_loans", self.build_silver_loans, months, resume=resume
            ),
            "gold_labels": self.update(
                "gold_labels", self.build_labels, months, definition, resume=resume
            ),
        }

    def land_customer_extracts(self, extracts: Extracts, months: Months) -> None:
        """Ingest attributes, financials and clickstream into bronze concurrently."""
        run_concurrently(
            self.spark,
            [
                partial(self.land_extract, source, extracts, months)
                for source in CUSTOMER_SOURCES
            ],
        )

    def run_feature_branch(
        self, source_dfs: Mapping[str, DataFrame], months: Months, resume: bool = True
    ) -> RebuiltMonths:
        """Incrementally load the provided customer sources through bronze and silver into the feature store."""
        sources = [source for source in CUSTOMER_SOURCES if source.name in source_dfs]
        ingest_tasks = [
            partial(
                self._update_bronze, source, source_dfs[source.name], months, resume
            )
            for source in sources
        ]
        return {
            **_merge_rebuilt_months(run_concurrently(self.spark, ingest_tasks)),
            "silver_features": self.update(
                "silver_features", self.build_silver_features, months, resume=resume
            ),
            "gold_features": self.update(
                "gold_features",
                self.build_features,
                months,
                OUTLIER_BOUNDS,
                resume=resume,
            ),
        }

    def refresh(
        self,
        source_dfs: Mapping[str, DataFrame],
        months: Months,
        definition: LabelDefinition = DEFAULT_LABEL,
        resume: bool = True,
    ) -> RebuiltMonths:
        """Incrementally update the stores to match a full rebuild, and return the months written to each.

        ``source_dfs`` maps source names to all their rows for these months; omitted sources keep their existing
        bronze data. A bronze partition is stale if its rows differ from the incoming ones, and a derived partition
        if its inputs or rules changed. The call is therefore idempotent: rerunning it completes an interrupted
        refresh, and further runs write nothing. ``resume=False`` treats every month as stale.
        """
        tasks = []
        if LOANS.name in source_dfs:
            tasks.append(
                partial(
                    self.run_label_branch,
                    source_dfs[LOANS.name],
                    months,
                    definition,
                    resume,
                )
            )
        if any(source.name in source_dfs for source in CUSTOMER_SOURCES):
            tasks.append(partial(self.run_feature_branch, source_dfs, months, resume))
        rebuilt = _merge_rebuilt_months(run_concurrently(self.spark, tasks))
        log.info(
            "Months written: %s",
            ", ".join(f"{len(dates)} of {name}" for name, dates in rebuilt.items()),
        )
        return rebuilt

    def backfill(
        self,
        extracts: Extracts,
        months: Months,
        definition: LabelDefinition = DEFAULT_LABEL,
        branches: Sequence[str] = BRANCHES,
        resume: bool = True,
    ) -> RebuiltMonths:
        """Run :meth:`refresh` from the extracts for all layers of the selected branches, which run concurrently."""
        if unknown := set(branches) - set(BRANCHES):
            raise ValueError(f"Unknown branches: {', '.join(sorted(unknown))}")
        if not months:
            return {}
        sources = [
            *([LOANS] if "labels" in branches else []),
            *(CUSTOMER_SOURCES if "features" in branches else []),
        ]
        return self.refresh(
            self.delivery(extracts, sources), months, definition, resume
        )

    def delivery(
        self, extracts: Extracts, sources: Sequence[Source] = MONTHLY_SOURCES
    ) -> dict[str, DataFrame]:
        """Read the sources' extracts with all their columns, keyed by source name as :meth:`refresh` expects."""
        read_tasks = [
            partial(read_for_landing, self.spark, extracts, source, self.date_format)
            for source in sources
        ]
        return {
            source.name: rows
            for source, rows in zip(
                sources, run_concurrently(self.spark, read_tasks), strict=True
            )
        }

    def unneeded_folders(self) -> list[str]:
        """List directories that no retained version references. They are safe to delete while no writer is active.

        Every store in the manifest is scanned, so this also works for the directory of a stream or a merged table.
        """
        paths = {
            store.path for store in (*self.stores.values(), self.quarantined_features)
        }
        paths.update(f"{self.root}/{name}" for name in self.manifest.current().stores)
        return [
            folder
            for path in sorted(paths)
            for folder in self.manifest.unneeded_folders(path)
        ]

    def show(self, *names: str, rows: int = 20) -> None:
        """Log the row count, schema and first rows of the named stores."""

        def log_summary(name: str) -> None:
            table = self.stores[name].read()
            first_rows = format_report(preview(table, rows))
            log.info(
                "%s has %d rows\n%s%s",
                name,
                table.count(),
                table.schema.treeString(),
                first_rows,
            )

        run_concurrently(self.spark, [partial(log_summary, name) for name in names])


def _merge_rebuilt_months(results: Sequence[RebuiltMonths]) -> RebuiltMonths:
    return {name: months for result in results for name, months in result.items()}
