"""Helpers for building small test inputs and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from glovework.sources.tables import SCHEMAS

EXERCISE_COLUMNS = """player team training_start_datetime training_team_name training_text training_unit_short_text
    training_unit_description training_unit_intensity_text""".split()
SKILL_COLUMNS = """def_flanke def_duell verhalten_fangen verhalten_fausten verhalten_block verhalten_ablenken
    off_abwurf athletik_sprung mental_fokus""".split()
SKILL_SCHEMA = "academy_id bigint, row_pos bigint, " + ", ".join(
    f"{name} string" for name in EXERCISE_COLUMNS + SKILL_COLUMNS
)


def make_arrow_table(schema, records):
    """Build an Arrow table from tuples or dicts, filling missing fields with null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL((SCHEMAS | {"skill_rows": SKILL_SCHEMA}).get(schema, schema))
    )
    dicts = [
        record if isinstance(record, dict) else dict(zip(arrow_schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(dicts, arrow_schema)


def make_df(spark, schema, records):
    """Build a DataFrame from records. `schema` is a DDL string or the name of an input table."""
    table = make_arrow_table(schema, records)
    return spark.createDataFrame(
        table, (SCHEMAS | {"skill_rows": SKILL_SCHEMA}).get(schema, schema)
    )


def write_input(data_dir, name, records):
    pq.write_table(make_arrow_table(name, records), f"{data_dir}/{name}.parquet")


def read_input(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def rows(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def collect_records(df):
    return df.toArrow().to_pylist()


def sort_rows(records):
    def sort_key(value):
        if value is None:
            return (0, 0)
        return (
            1,
            (
                round(value, 7)
                if isinstance(value, float)
                else repr(value) if isinstance(value, list) else value
            ),
        )

    return sorted(
        map(tuple, records), key=lambda row: [sort_key(value) for value in row]
    )


def assert_same_rows(df, expected):
    """Assert that the rows are equal as multisets. Expected dicts are projected onto the DataFrame's columns."""
    columns = df.columns
    expected = sort_rows(
        [row[name] for name in columns] if isinstance(row, dict) else row
        for row in expected
    )
    actual = rows(df)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def run_sql(statement, data_dir):
    """Run a statement in DuckDB against the input tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        relation = connection.sql(statement)
        return relation.columns, relation.fetchall()


def assert_matches_sql(df, statement, data_dir):
    columns, expected = run_sql(statement, data_dir)
    assert df.columns == columns, f"{df.columns} instead of {columns}"
    assert expected, "An empty result proves nothing."
    assert_same_rows(df, expected)


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
