"""Test helpers for building small inputs and inspecting results."""

import io
import json
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from titlebook.schemas import CONFERENCE_MEMBERS, FINALS, TEAM_ALIASES


def make_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(schema: str | StructType, rows: Iterable[tuple]) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return SparkSession.active().createDataFrame(
        make_arrow_table(struct_type, rows), struct_type
    )


def make_string_df(column: str, values: Iterable[str | None]) -> DataFrame:
    return make_df(f"{column} string", [(value,) for value in values])


def make_aliases_df(aliases: dict[str, str]) -> DataFrame:
    return make_df(TEAM_ALIASES, aliases.items())


def make_members_df(rosters: dict[str, list[str]]) -> DataFrame:
    memberships = [
        (team, conference, priority)
        for priority, (conference, teams) in enumerate(rosters.items())
        for team in teams
    ]
    return make_df(CONFERENCE_MEMBERS, memberships)


def finals(results: Iterable[tuple]) -> DataFrame:
    """Build one league's finals DataFrame from ``(season, champion, runner_up)``, IDs from 1."""
    return make_df(
        FINALS,
        [
            (result_id, 1, season, "6.1-6.9", champion, "4-2", runner_up, None)
            for result_id, (season, champion, runner_up) in enumerate(results, start=1)
        ],
    )


def as_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return rows as a multiset, so comparisons ignore order but account for duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def write_text_files(folder: Path, *files: Iterable[str]) -> str:
    """Write one text file for each sequence of lines."""
    folder.mkdir(parents=True)
    for index, lines in enumerate(files):
        (folder / f"{index}.csv").write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
    return str(folder)


def read_output_text(folder: Path) -> str:
    """Return the concatenated contents of a folder's part files, in filename order."""
    return "".join(path.read_bytes().decode() for path in sorted(folder.glob("part-*")))


def read_outputs(folder: Path) -> dict[str, str]:
    return {
        partition.name: read_output_text(partition) for partition in folder.glob("*=*")
    }


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as captured:
        df.explain("formatted")
    return captured.getvalue()


@contextmanager
def _capture_event_log(folder: Path) -> Iterator[None]:
    """Write Spark's event log for the enclosed block only, as a session-wide log would be huge."""
    spark = SparkSession.active()
    spark_context, jvm = spark._jsc.sc(), spark._jvm
    conf = spark_context.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    try:
        yield
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()


@contextmanager
def work_done() -> Iterator[Counter]:
    """Yield ``scanned`` and ``shuffled`` row counts for the block's jobs, populated on exit.

    ``busiest`` is the maximum number of shuffle records read by a single task.
    """
    metrics = Counter()
    with TemporaryDirectory() as folder:
        with _capture_event_log(Path(folder)):
            yield metrics
        for line in Path(folder, "events").read_bytes().splitlines():
            if task_metrics := json.loads(line).get("Task Metrics"):
                metrics["scanned"] += task_metrics["Input Metrics"]["Records Read"]
                metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                shuffle_records_read = task_metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                metrics["busiest"] = max(metrics["busiest"], shuffle_records_read)


def count_scanned_rows(df: DataFrame) -> int:
    with work_done() as metrics:
        df.collect()
    return metrics["scanned"]


def _table_to_multiset(table: pa.Table) -> Counter:
    columns = [
        [
            f"{value:.9f}" if isinstance(value, float) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    ]
    return Counter(zip(*columns))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert _table_to_multiset(actual) == _table_to_multiset(expected)
