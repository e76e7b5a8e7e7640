"""Versioned publishing of the stores, and diffs between versions."""

from collections.abc import Mapping
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.concurrency import run_concurrently
from creditloom.months import Months
from creditloom.operators.loans import to_silver_loans
from creditloom.operators.reports import fill_missing_combinations
from creditloom.operators.revisions import count_row_changes
from creditloom.plans.datamart import Datamart
from creditloom.policy import DEFAULT_LABEL, LabelDefinition
from creditloom.schemas import BOOLEAN, DATE, LONG, TEXT, make_schema
from creditloom.sources.monthly_store import repartition_if_small
from creditloom.workspace import create_small_df

_REFRESH_REPORT_SCHEMA = make_schema(
    store=TEXT,
    snapshot_date=DATE,
    rebuilt=BOOLEAN,
    row_count=LONG,
    rows_added=LONG,
    rows_removed=LONG,
)


def publish_loans(
    mart: Datamart,
    loans_df: DataFrame,
    months: Months,
    note: str,
    definition: LabelDefinition = DEFAULT_LABEL,
) -> int:
    """Atomically publish silver loans and their labels as one version and return the version number.

    Only months that differ from the current version are written. If the call fails partway, readers still
    see the current version, and a retry is enough to recover.
    """
    with mart.publication(note) as draft:
        silver_df = to_silver_loans(loans_df)
        changed_months = draft.silver_loans.changed_months(silver_df, months)
        draft.silver_loans.replace(
            repartition_if_small(silver_df, changed_months), changed_months
        )
        draft.update("gold_labels", draft.build_labels, months, definition)
    return mart.manifest.current().number


def compute_loan_totals(
    mart: Datamart, months: Months, version: int | None = None
) -> DataFrame:
    """Return monthly loan, label and bad label counts and total days past due, all read from a single version."""
    snapshot = mart.at(version)
    loans_df = snapshot.silver_loans.read(months).selectExpr(
        "snapshot_date", "true AS is_loan", "dpd"
    )
    labels_df = snapshot.gold_labels.read(months).selectExpr(
        "snapshot_date", "false AS is_loan", "label"
    )
    totals_df = (
        loans_df.unionByName(labels_df, allowMissingColumns=True)
        .groupBy("snapshot_date")
        .agg(
            F.count_if("is_loan").alias("loan_rows"),
            F.sum("dpd").alias("dpd_sum"),
            F.count_if(~F.col("is_loan")).alias("label_rows"),
            F.sum("label").alias("bad_rows"),
        )
    )
    return fill_missing_combinations(totals_df, snapshot_date=months)


def diff_versions(
    old_mart: Datamart, new_mart: Datamart, months: Months
) -> dict[tuple[str, date], tuple[int, int]]:
    """Count the rows added and removed between two versions, for each store and month that changed.

    Rows are compared on all columns, and only months with different fingerprints are read.
    A month that is missing from a version is treated as empty.
    """

    def diff_store(name: str) -> list[tuple]:
        stores = old_mart.stores[name], new_mart.stores[name]
        old, new = (
            {
                day: month.fingerprint
                for day, month in store.built().items()
                if month.rows
            }
            for store in stores
        )
        added_months, removed_months = (
            [day for day in months if day in left.keys() - right]
            for left, right in ((new, old), (old, new))
        )
        changes = [
            (day, count, 0) for day, count in stores[1].row_counts(added_months).items()
        ]
        changes += [
            (day, 0, count)
            for day, count in stores[0].row_counts(removed_months).items()
        ]
        if changed_months := [
            day for day in months if day in old and day in new and old[day] != new[day]
        ]:
            changes += count_row_changes(
                *(store.read(changed_months, extras=True) for store in stores),
                "snapshot_date",
            ).collect()
        return [((name, day), (added, removed)) for day, added, removed in changes]

    return dict(
        chain.from_iterable(
            run_concurrently(
                new_mart.spark, [partial(diff_store, name) for name in new_mart.stores]
            )
        )
    )


def refresh_and_compare(
    mart: Datamart,
    delivery: Mapping[str, DataFrame],
    months: Months,
    definition: LabelDefinition = DEFAULT_LABEL,
) -> DataFrame:
    """Refresh all stores from a full delivery and report the rebuild status and row changes per store and month."""
    before = mart.at()
    rebuilt_months = mart.refresh(delivery, months, definition)
    after = mart.at()
    changes = diff_versions(before, after, months)
    report_rows = (
        (
            name,
            day,
            day in rebuilt_months.get(name, ()),
            row_count,
            *changes.get((name, day), (0, 0)),
        )
        for name, store in after.stores.items()
        for day, row_count in store.row_counts(months).items()
    )
    return create_small_df(mart.spark, report_rows, _REFRESH_REPORT_SCHEMA)
