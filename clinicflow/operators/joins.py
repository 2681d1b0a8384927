"""Joins planned for skewed keys.

A left outer join ``left ⟕ right`` cannot have a hot key on its right side
split by adaptive execution: only the preserved side may be split. The keys
of the practice data are skewed on exactly that side (placeholder
prescription 0 on appointments; collective invoice numbers and blank draft
numbers on invoice lines). ``keep_left_join`` therefore plans the same result
as two parts:

* matched rows: an inner join, whose skewed partitions adaptive execution
  splits on either side;
* unmatched left rows: a left anti join against the right side's *distinct*
  keys. The distinct is aggregated map-side first, so a hot key costs one row
  per task before the shuffle.

When a later filter needs a right-side value (for example ``NOT
is_cancelled``), the unmatched part reduces to an empty relation at
optimization time and only the inner join runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Same rows as ``left.join(right, key, "left")``: every left row once per
    matching right row, or once with NULL right columns; NULL keys match nothing."""
    matched = left.join(right, key, "inner")
    right_keys = right.select(key).where(F.col(key).isNotNull()).distinct()
    unmatched = left.join(right_keys, key, "left_anti")
    right_only = [f for f in right.schema.fields if f.name != key]
    unmatched = unmatched.select(
        *left.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in right_only]
    )
    return matched.unionByName(unmatched)
