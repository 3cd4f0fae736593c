"""Helpers for building small test inputs and inspecting results."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from branchwise.sources.schemas import INPUT_SCHEMAS, LINK_FIELDS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    columns = dict(column.split(" ") for column in schema.split(", "))
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    fields = [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def roster(spark, sponsors, campaign=201901):
    """Build a DataFrame of one campaign's accounts from an id-to-sponsor mapping."""
    return make_df(spark, LINK_FIELDS, [(campaign, *link) for link in sponsors.items()])


def write_tables(folder, **tables):
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def row_multiset(df, *columns):
    """Collect a DataFrame as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_by_id(df, *columns):
    """Map each row's id to a tuple of the given columns, or to a scalar for a single column."""
    rows = df.select("id", *columns).collect()
    assert len({row.id for row in rows}) == len(rows)
    return {row.id: row[1] if len(columns) == 1 else row[1:] for row in rows}


def data_files(folder):
    """Map the relative path of each non-hidden file under ``folder`` to its modification time."""
    paths = (path for path in Path(folder).rglob("*") if path.is_file())
    relative_paths = {path: path.relative_to(folder) for path in paths}
    return {
        str(relative_path): path.stat().st_mtime_ns
        for path, relative_path in relative_paths.items()
        if not any(part.startswith(("_", ".")) for part in relative_path.parts)
    }


def changed_folders(before, after):
    """Return the directories that differ between two :func:`data_files` snapshots."""
    return {str(Path(path).parent) for path, _ in before.items() ^ after.items()}


def database(data_dir):
    """Return a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'; SET threads = 2")
    for name in INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(df, data_dir, query):
    """Assert that the DataFrame matches the query's schema and rows, including duplicates."""
    connection = database(data_dir)
    connection.register("found", df.toArrow())
    connection.execute(f"CREATE TABLE expected AS {query}")

    def get_schema(table):
        return [
            column[:2] for column in connection.execute(f"DESCRIBE {table}").fetchall()
        ]

    unexpected = connection.execute(
        "FROM found EXCEPT ALL FROM expected LIMIT 5"
    ).fetchall()
    missing = connection.execute(
        "FROM expected EXCEPT ALL FROM found LIMIT 5"
    ).fetchall()
    assert get_schema("found") == get_schema("expected"), (
        get_schema("found"),
        get_schema("expected"),
    )
    assert not unexpected and not missing, f"surplus: {unexpected}\nmissing: {missing}"


def check_concurrently(check, *cases):
    """Run ``check`` on all cases concurrently, since small Spark jobs are mostly latency-bound."""
    with ThreadPoolExecutor(len(cases)) as pool:
        futures = {case: pool.submit(check, case) for case in cases}
    for case, future in futures.items():
        if error := future.exception():
            raise AssertionError(f"the check failed for {case}") from error


def reference_chain(account, sponsors):
    """Return an account and its ancestors by brute-force traversal of an id-to-sponsor mapping."""
    chain = {}
    while account in sponsors and account not in chain:
        chain[account] = True
        account = sponsors[account]
    return list(chain)


@contextmanager
def settings(spark, values):
    """Override Spark session configuration for the duration of a block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df):
    """Return a DataFrame's physical plan as printed by ``explain("formatted")``."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")
