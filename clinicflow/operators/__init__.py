"""DataFrame operators: filters, aggregations, windows and skew-aware joins."""
from clinicflow.operators.components import connected_components
from clinicflow.operators.filters import (
    cancelled,
    in_calendar_year,
    not_cancelled,
    on_or_after,
    project_rename,
    through_day_of_month,
    uninvoiced,
    with_employee,
)
from clinicflow.operators.joins import keep_left_join
from clinicflow.operators.windows import (
    order_by_completion,
    order_treatment_history,
    rank_categories,
    share_of_total,
)

__all__ = [
    "cancelled",
    "connected_components",
    "in_calendar_year",
    "keep_left_join",
    "not_cancelled",
    "on_or_after",
    "order_by_completion",
    "order_treatment_history",
    "project_rename",
    "rank_categories",
    "share_of_total",
    "through_day_of_month",
    "uninvoiced",
    "with_employee",
]
