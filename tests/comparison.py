"""Helpers for comparing results as multisets of rows: doubles within a tolerance, all other values exactly."""

import math

import duckdb
import pyarrow as pa


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        (index, value)
        for index, value in enumerate(row)
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
    return left == right
