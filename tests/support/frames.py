"""Build small DataFrames and compare results, ignoring row order."""

import textwrap
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.odd_tables import SCHEMAS


def create_df(spark, rows, schema):
    """Create a JVM-backed DataFrame from tuples and a DDL schema."""
    schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_source_df(spark, table_name, rows):
    """Create a source table DataFrame from dicts, filling missing columns with nulls."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table_name]))


def parse_rows(text):
    """Parse ';'-delimited text with a header into dicts, in source order. Empty fields are null."""
    header, *lines = [
        line.split(";") for line in textwrap.dedent(text).strip().splitlines()
    ]
    return [
        {"source_file": "book.xlsx", "source_row": row_number}
        | {name: value or None for name, value in zip(header, line, strict=True)}
        for row_number, line in enumerate(lines, 2)
    ]


def collect_rows(result, *columns):
    """Collect the rows of a DataFrame or Arrow table as tuples, with doubles rounded."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [
        column.to_pylist()
        for column in table.select(columns or table.column_names).columns
    ]
    return [
        tuple(round(v, 9) if isinstance(v, float) else v for v in row)
        for row in zip(*values)
    ]


def collect_multiset(result, *columns):
    """Return the output of `collect_rows` as a multiset."""
    return Counter(collect_rows(result, *columns))


def with_read_counter(df):
    """Return a DataFrame of the same rows and an accumulator counting rows read by all scans."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_row():
        rows_read.add(1)
        return True

    return df.where(F.udf(count_row, "boolean").asNondeterministic()()), rows_read


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each source table in `data_dir`."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection


def assert_matches_sql(result_df, data_dir, sql):
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    actual = result_df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    extra_rows = collect_multiset(actual) - collect_multiset(expected)
    missing_rows = collect_multiset(expected) - collect_multiset(actual)
    assert (list(extra_rows)[:3], list(missing_rows)[:3]) == (
        [],
        [],
    ), f"rows differ on {data_dir}"
