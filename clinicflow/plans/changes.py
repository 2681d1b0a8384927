"""What changed between two versions of the raw layer, and carrying it into the appointment fact.

Change dates miss deleted rows and rows changed without a new date. Comparing
two stored versions finds every difference.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.plans.pipeline import rebuild_receipts
from clinicflow.plans.staging import stg_appointments, stg_receipts
from clinicflow.sources.checkpoints import saved

# The prescription that a row of a raw table belongs to.
RECEIPT_COLUMNS = {"raw_appointments": "REZ_Nr", "raw_receipts": "Nr"}


def row_changes(old: DataFrame, new: DataFrame, key: str, receipt: str) -> DataFrame:
    """Rows that differ between two versions of a table in which ``key`` is unique.

    Gives ``row_id``, ``change`` (inserted, deleted, moved to another
    prescription, or otherwise changed) and the prescription before and after.
    Only keys, prescriptions and a digest of each row are shuffled. NULL equals
    NULL.
    """
    def digests(rows: DataFrame, side: str) -> DataFrame:
        # a hash skips NULLs, so each column is told apart by whether it is one
        parts = [part for c in sorted(rows.columns) for part in (F.col(c), F.col(c).isNull())]
        return rows.select(F.col(key).alias("row_id"), F.col(receipt).alias(f"{side}_receipt_id"), F.xxhash64(*parts).alias(f"{side}_digest"))

    both = digests(old, "old").join(digests(new, "new"), "row_id", "full")
    change = (
        F.when(F.col("old_digest").isNull(), "inserted")
        .when(F.col("new_digest").isNull(), "deleted")
        .when(~F.col("old_receipt_id").eqNullSafe(F.col("new_receipt_id")), "moved")
        .otherwise("changed")
    )
    differs = both.where(~F.col("old_digest").eqNullSafe(F.col("new_digest")))
    return differs.select("row_id", change.alias("change"), "old_receipt_id", "new_receipt_id")


def raw_changes(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """The changes of raw appointments and prescriptions, with their ``table_name``."""
    appointments, receipts = (
        row_changes(old[name], new[name], "Nr", receipt).select(F.lit(name).alias("table_name"), "*") for name, receipt in RECEIPT_COLUMNS.items()
    )
    return appointments.unionByName(receipts)


def apply_source_changes(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Bring the stored appointment fact from the ``old`` raw version to the ``new`` one; returns the changes.

    Every prescription that a changed row belongs to, before or after, is built
    anew from the new version, so a repeated run leaves the same table.
    """
    changes = saved(raw_changes(old, new))
    affected = changes.select(F.explode(F.array("old_receipt_id", "new_receipt_id")).alias("receipt_id")).dropna().distinct()
    rebuild_receipts(stg_receipts(new["raw_receipts"]), stg_appointments(new["raw_appointments"]), saved(affected), root)
    return changes
