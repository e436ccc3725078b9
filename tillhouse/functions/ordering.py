"""Aggregate expressions that select the first or last row of a group.

Unlike ``row_number() = 1``, they support map-side partial aggregation, so the rows of a skewed key
are never all shuffled to one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_row(
    *order_by: str, carry: Sequence[str] = (), where: Column | None = None
) -> Column:
    """Return the first row's ``order_by`` and ``carry`` columns as a struct, sorting ascending with nulls last."""
    return F.min(_build_sort_struct(order_by, carry, where))


def last_row(
    *order_by: str, carry: Sequence[str] = (), where: Column | None = None
) -> Column:
    """Like :func:`first_row`, but return the last row in the same sort order."""
    return F.max(_build_sort_struct(order_by, carry, where))


def _build_sort_struct(
    order_by: Sequence[str], carry: Sequence[str], where: Column | None
) -> Column:
    # Structs compare field by field with nulls first; an is-null flag before each field sorts nulls last instead.
    fields = [
        field
        for name in order_by
        for field in (F.isnull(name).alias(f"_no_{name}"), F.col(name))
    ]
    sort_struct = F.struct(*fields, *carry)
    return sort_struct if where is None else F.when(where, sort_struct)
