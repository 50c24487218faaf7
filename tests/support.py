"""Helpers for building input tables and comparing results with DuckDB or brute-force references."""

from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from holdfast.operators import ranking, skew
from holdfast.schema import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text: str) -> datetime:
    """Parse a string such as '2025-03-07 09:05' as a UTC timestamp."""
    return datetime.fromisoformat(f"{text}+00:00")


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the schema of ``table``. Missing columns are set to null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table].items()}
    )
    # Parquet statistics exclude NaN, so DuckDB would treat a column of zeros and NaNs as constant.
    pq.write_table(pa.Table.from_pylist(rows, schema), path, write_statistics=False)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def lower_size_thresholds(monkeypatch) -> None:
    """Force small inputs onto the large-table code paths: many slices, and salted instead of broadcast joins."""
    monkeypatch.setattr(ranking, "MIN_SLICE_ROWS", 3)
    monkeypatch.setattr(skew, "MAX_BROADCAST_GROUPS", 3)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 2)


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect ``df`` into a dict of rows indexed by ``keys``, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        (tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not unique"
    return rows_by_key


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared within ``tolerance``."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in expected.column_names:
        if pa.types.is_floating(expected[name].type):
            assert (
                actual[name].is_null().to_pylist()
                == expected[name].is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=tolerance, atol=1e-12, err_msg=name
            )
        else:
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            mismatches = [(left, right) for left, right in pairs if left != right]
            assert not mismatches[:5], name


def roc_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores)
    negatives = np.sort(scores[~labels])
    rank_sums = np.searchsorted(negatives, scores[labels], "left") + np.searchsorted(
        negatives, scores[labels], "right"
    )
    return rank_sums.mean() / (2 * len(negatives))


def logistic_objective(
    x: np.ndarray, y: np.ndarray, intercept: float, weights
) -> float:
    """Return the class-balanced sum of log losses plus an L2 penalty of half the sum of squared weights."""
    weights = np.asarray(weights)
    losses = np.logaddexp(0, np.where(y, -1, 1) * (intercept + x @ weights))
    return _balanced_sample_weights(y) @ losses + weights @ weights / 2


def minimize_logistic_objective(x: np.ndarray, y: np.ndarray) -> float:
    """Return the minimum of :func:`logistic_objective`, found with damped Newton iterations."""
    design = np.column_stack([np.ones(len(x)), x])
    penalty = np.diag([0.0] + [1.0] * x.shape[1])
    coefficients = np.zeros(design.shape[1])
    for _ in range(60):
        fitted = np.exp(-np.logaddexp(0, -design @ coefficients))
        gradient = (
            design.T @ (_balanced_sample_weights(y) * (fitted - y))
            + penalty @ coefficients
        )
        hessian = (
            design.T * (_balanced_sample_weights(y) * fitted * (1 - fitted))
        ) @ design + penalty
        coefficients -= np.linalg.solve(hessian, gradient) / 2
    return logistic_objective(x, y, coefficients[0], coefficients[1:])


def _balanced_sample_weights(y: np.ndarray) -> np.ndarray:
    return len(y) / (2 * np.where(y, np.sum(y), len(y) - np.sum(y)))


def _normalize_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = pa.table(
        {
            name: table[name].cast(_normalize_type(table[name].type))
            for name in table.column_names
        }
    )
    non_float_columns = [
        column.to_pylist()
        for column in table.columns
        if not pa.types.is_floating(column.type)
    ]
    sort_keys = [repr(row) for row in zip(*non_float_columns)] or [""] * table.num_rows
    return table.take(
        pa.array(sorted(range(len(sort_keys)), key=sort_keys.__getitem__), pa.int64())
    )


def _normalize_type(dtype: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(dtype):
        return pa.timestamp("us")
    return pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype
