"""Test helpers for building input tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakelore.sources.tables import SCHEMAS


class InputTables:
    """A directory of Parquet input tables that can be queried with DuckDB or read as dicts."""

    def __init__(self, path: str):
        self.path = path
        self.database = duckdb.connect()
        for table_path in Path(path).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            self.database.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )

    def query(self, sql: str) -> pa.Table:
        return self.database.sql(sql).to_arrow_table()

    def rows(self, table_or_sql: str) -> list[dict]:
        source = table_or_sql if table_or_sql in SCHEMAS else f"({table_or_sql})"
        return self.query(f"FROM {source}").to_pylist(maps_as_pydicts="strict")


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> InputTables:
    """Write each table's rows to a Parquet file, filling missing columns with nulls."""
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return InputTables(str(data_dir))


def write_rows(file_path: Path, table_name: str, rows: Sequence[dict]) -> None:
    file_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        file_path,
    )


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so reading it requires no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def to_tuples(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*[column.to_pylist() for column in result.columns]))
    return [tuple(row) for row in result]


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    approx_values = [
        [value] if isinstance(value, float) else value
        for value in row
        if isinstance(value, float | list)
    ]
    return exact_values, [
        [(0, x) if isinstance(x, float) else (1, repr(x)) for x in values]
        for values in approx_values
    ]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-7)
    if isinstance(one, list | tuple) and isinstance(other, list | tuple):
        return len(one) == len(other) and all(map(_values_equal, one, other))
    return one == other


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual_rows = sorted(to_tuples(actual), key=_row_sort_key)
    expected_rows = sorted(to_tuples(expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_equal(
            actual_row, expected_row
        ), f"found {actual_row!r:.600}, wanted {expected_row!r:.600}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, tables: InputTables, sql: str) -> None:
    expected = tables.query(sql)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def data_files(directory: str | Path) -> set[Path]:
    return {file for file in Path(directory).rglob("part-*") if file.is_file()}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
