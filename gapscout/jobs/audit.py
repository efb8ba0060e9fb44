"""Reconcile a published copy of the results table against its source."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.numbers import total
from gapscout.functions.times import utc_date
from gapscout.operators.differences import N_BUCKETS, count_differences
from gapscout.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AuditReport:
    """Audit result. ``findings`` lists rows whose counts differ, with ``n_source``, ``n_published`` and ``finding``."""

    findings: DataFrame
    n_lost_rows: int
    n_surplus_rows: int

    @property
    def is_faithful(self) -> bool:
        return self.n_lost_rows == self.n_surplus_rows == 0


def audit_copy(
    source_df: DataFrame, published_df: DataFrame, by_checksums: bool = True
) -> AuditReport:
    """Compare two tables with the same columns as multisets of rows, without modifying either.

    A finding is "missing" if the row is absent from the published copy, "extra" if it is absent from the source, and
    "copies_differ" otherwise. A modified row therefore counts as both lost and surplus. With ``by_checksums``, only
    rows in buckets with mismatched checksums are shuffled; otherwise all rows are.
    """
    scope_columns = (
        [utc_date("calculated_at")]
        if ("calculated_at", "timestamp") in source_df.dtypes
        else []
    )
    diff_df = count_differences(
        source_df, published_df, scope_columns, N_BUCKETS if by_checksums else None
    )
    renamed_df = diff_df.withColumnsRenamed(
        {"n_left": "n_source", "n_right": "n_published"}
    )
    finding = F.when(F.col("n_published") == 0, "missing").when(
        F.col("n_source") == 0, "extra"
    )
    findings_df = materialize(
        renamed_df.withColumn("finding", finding.otherwise("copies_differ"))
    )

    count_diff = F.col("n_source") - F.col("n_published")
    counts = findings_df.agg(
        total(F.greatest(count_diff, F.lit(0))),
        total(F.greatest(-count_diff, F.lit(0))),
    ).first()
    report = AuditReport(findings_df, *counts)
    log.log(
        logging.INFO if report.is_faithful else logging.WARNING,
        "The copy has lost %d rows and gained %d",
        *counts
    )
    return report
