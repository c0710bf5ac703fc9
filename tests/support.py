"""Test helpers for writing small tables and comparing results."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from ditchbook import sql, tables

INPUT_TABLES = {
    table.name: table
    for table in (
        *tables.REGISTRY_TABLES,
        tables.CATALOG_RESPONSES,
        tables.SCHEDULE_RESPONSES,
        tables.SEARCH_RESPONSES,
        tables.CATALOG_PAGES,
        tables.SCHEDULE_PAGES,
        tables.SIGHTINGS,
        tables.PARCELS,
        tables.PARCEL_REVIEWS,
    )
}

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def day(number, **more):
    """Return the default run timestamp offset by ``number`` days and any other timedelta units."""
    return datetime(2024, 1, 31, tzinfo=UTC) + timedelta(days=number, **more)


def catalog(*entries):
    return json.dumps([{"id": key, "name": name} for key, name in entries])


def schedule(subdivision_id, *entries):
    details = [
        {"memberId": member_id, "address": address} for member_id, address in entries
    ]
    return json.dumps({"subdivisionId": subdivision_id, "scheduleDetails": details})


def make_dropdown_page(*options):
    return "".join(
        f'<mat-option value="{value}">{name}</mat-option>' for value, name in options
    )


def schedule_page(*cells):
    rows = "".join(f"<tr><td>{cell}</td><td>6:00</td></tr>" for cell in cells)
    return f"<html><h2>Full schedule</h2><table><tr><th>Address</th></tr>{rows}</table></html>"


def write_file(path, name, rows):
    """Write rows of table ``name`` to Parquet, with legacy naive timestamps for page_addresses."""
    types = _ARROW_TYPES | (
        {"TIMESTAMP": pa.timestamp("us")} if name == "page_addresses" else {}
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(INPUT_TABLES[name].schema, rows, types), path)


def write_tables(data_dir, **table_rows):
    for name in INPUT_TABLES | table_rows:
        write_file(
            Path(data_dir, f"{name}.parquet", "0.parquet"),
            name,
            table_rows.get(name, []),
        )
    return str(data_dir)


def make_df(spark, ddl, rows):
    """Create a DataFrame from ``rows`` without starting Python workers."""
    return spark.createDataFrame(_arrow_table(ddl, rows, _ARROW_TYPES))


def evaluate(spark, expression, values, data_type="STRING"):
    """Evaluate ``expression("value")`` for each of ``values``, preserving input order."""
    df = make_df(spark, f"number INT, value {data_type}", list(enumerate(values)))
    return [
        result
        for _, result in sorted(collect_rows(df.select("number", expression("value"))))
    ]


def collect_rows(df):
    """Collect DataFrame rows as tuples, with timestamps in UTC."""
    return _arrow_to_tuples(df.toArrow())


def collect_row_counts(df):
    return Counter(collect_rows(df))


def find_components(edges):
    """Return the connected components of a small graph as sets of nodes."""
    components = set()
    for edge in edges:
        overlapping = {
            component for component in components if component.intersection(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def run_sql(data_dir, statement):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def sql_rows(data_dir, statement):
    return _arrow_to_tuples(run_sql(data_dir, statement))


def assert_rows(df, expected):
    _assert_same(collect_rows(df), expected)


def assert_matches_sql(df, data_dir, job_name):
    """Assert that column names, types and rows match the job's reference SQL result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql.build_statement(job_name))
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    _assert_same(
        _arrow_to_tuples(actual), _arrow_to_tuples(expected), f"On {data_dir}: "
    )


def _arrow_table(ddl, rows, types):
    columns = dict(column.split() for column in ddl.split(", "))
    schema = pa.schema(
        [(column, types[data_type]) for column, data_type in columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def _assert_same(actual, expected, context=""):
    extra = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    assert not extra and not missing, (
        f"{context}{extra.total()} unexpected, such as {sorted(extra, key=repr)[:3]}\n"
        f"{missing.total()} missing, such as {sorted(missing, key=repr)[:3]}"
    )


def _arrow_to_tuples(table):
    def round_if_float(value):
        return round(value, 9) if isinstance(value, float) else value

    return list(
        zip(*[map(round_if_float, column.to_pylist()) for column in table.columns])
    )
