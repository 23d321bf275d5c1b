"""Column expressions for arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once rather than per reference or per array element."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), 0)


def sum_by_key(array_col: str, key: str, value: str) -> Column:
    """Sum the integer values by key in an array of (`key`, `value`) structs. Nulls are not supported.

    Most arrays have no duplicate keys and are returned unchanged. The rest are sorted and each run of equal
    keys is summed, which takes O(n log n) and avoids the shuffle of an explode followed by a groupBy.
    """
    last_index = "size(sorted) - 1"
    run_starts = f"filter(sequence(0, {last_index}), i -> i = 0 OR sorted[i].{key} != sorted[i - 1].{key})"
    run_indices = (
        f"sequence(first, coalesce(get(starts, run_no + 1) - 1, {last_index}))"
    )
    run_total = f"aggregate({run_indices}, 0L, (total, i) -> total + sorted[i].{value})"
    merged = f"transform(starts, (first, run_no) -> struct(sorted[first].{key} AS {key}, {run_total} AS {value}))"
    summed = _let(
        "sorted", f"sort_array({array_col})", _let("starts", run_starts, merged)
    )
    return F.expr(
        f"if(size(array_distinct({array_col}.{key})) = size({array_col}), {array_col}, {summed})"
    )


def _let(name: str, value: str, body: str) -> str:
    """Return the SQL equivalent of `let`: evaluate `body` with `name` bound to `value`."""
    return f"transform(array({value}), {name} -> {body})[0]"
