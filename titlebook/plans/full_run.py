"""Resumable end-to-end pipeline from raw lines to counts.

Each stage writes one subdirectory of the target. Output goes to a staging path and is published
on completion, so any existing subdirectory is complete and partial output is never read.
"""

import hashlib
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    struct,
    to_json,
    unix_millis,
    xxhash64,
)

from titlebook.operators.counts import COUNT_KEYS
from titlebook.plans.cleaning import clean_results
from titlebook.rules import NAMED, NUMBERED, Aliases, CountLayout, Rosters, Rules
from titlebook.schemas import LONG, STRING, table_schema
from titlebook.sinks.counts import sink_counts
from titlebook.sources.counts import scan_counts
from titlebook.sources.text import OnError, scan_cleaned
from titlebook.storage.folders import Location, publish

Stage = Callable[[str], object]

FINISHED_MARKER = "_FINISHED"
COMBINED_COUNTS = table_schema(
    champion=STRING, conference=STRING, titles=LONG, titles_since=LONG
)


@dataclass(frozen=True)
class CountJob:
    """Configuration for one count output: the measure column to write and its layout."""

    measure: str
    layout: CountLayout


COUNT_JOBS = {
    "numbered": CountJob("titles", NUMBERED),
    "named": CountJob("titles", NAMED),
    "since": CountJob("titles_since", NUMBERED),
}


def plan_stages(
    spark: SparkSession,
    source: str,
    target: str,
    rules: Rules,
    jobs: Sequence[str] = tuple(COUNT_JOBS),
    on_error: OnError = "fail",
) -> dict[str, Stage]:
    """Return the stages in execution order, mapping each subdirectory name to its writer.

    The cleaned lines are scanned once into an aggregate table that feeds every count output.
    """

    def write_cleaned(path: str) -> None:
        clean_results(spark, source, path, rules, on_error)

    def write_totals(path: str) -> None:
        scan_cleaned(spark, f"{target}/cleaned").groupBy(*COUNT_KEYS).agg(
            count("*").alias("titles"), count_if(rules.eligible).alias("titles_since")
        ).write.parquet(path)

    def write_counts(job: CountJob, path: str) -> None:
        totals = spark.read.schema(COMBINED_COUNTS).parquet(f"{target}/tally")
        sink_counts(
            totals.filter(col(job.measure) > 0), path, job.layout, measure=job.measure
        )

    count_stages = {name: partial(write_counts, COUNT_JOBS[name]) for name in jobs}
    return {"cleaned": write_cleaned, "tally": write_totals, **count_stages}


def _fingerprint(data: Aliases | Rosters) -> str:
    """Hash the contents of a mapping or DataFrame. DataFrame row order is ignored."""
    if isinstance(data, DataFrame):
        row_hash = xxhash64(to_json(struct(*sorted(data.columns))))
        return str(data.agg(F.sum(row_hash.cast("decimal(38)"))).first()[0])
    return hashlib.sha256(json.dumps(dict(data), default=sorted).encode()).hexdigest()


def describe(
    spark: SparkSession, source: str, rules: Rules, on_error: OnError
) -> dict[str, str]:
    """Describe all inputs that determine a run's output. Files are hashed by path, size and mtime."""
    files = spark.read.format("binaryFile").load(source)
    return {
        "source": _fingerprint(
            files.select("path", "length", unix_millis("modificationTime"))
        ),
        "error policy": on_error,
        "cut-off": str(rules.cutoff),
        "columns": " ".join([*rules.names, rules.period, rules.tag]),
        "aliases": _fingerprint(rules.aliases),
        "rosters": _fingerprint(rules.rosters),
    }


def run_stages(
    spark: SparkSession,
    target: str,
    stages: Mapping[str, Stage],
    inputs: Mapping[str, str],
) -> list[str]:
    """Run the pending stages and return their names. Any failure aborts the run.

    Each completed stage records the run's ``inputs``; resuming with different inputs fails.
    """

    def write_with_marker(stage: Stage, path: str) -> None:
        stage(path)
        (Location(spark, path) / FINISHED_MARKER).write_text(json.dumps(inputs))

    root = Location(spark, target)
    pending = [name for name in stages if not (root / name / FINISHED_MARKER).exists()]
    for name in stages.keys() - pending:
        recorded = json.loads((root / name / FINISHED_MARKER).read_text())
        if changed := [
            key for key, value in inputs.items() if recorded.get(key) != value
        ]:
            raise ValueError(
                f"{target} cannot be resumed; changed since: {', '.join(changed)}"
            )
    for name in pending:
        publish(root / name, partial(write_with_marker, stages[name]))
    return pending


def read_counts(spark: SparkSession, target: str, job_name: str) -> DataFrame:
    """Read one completed count output as ``job, champion, conference, titles, route``."""
    layout = COUNT_JOBS[job_name].layout
    return scan_counts(spark, f"{target}/{job_name}", layout).select(
        lit(job_name).alias("job"),
        *COUNT_KEYS,
        "titles",
        col(layout.routes.column).cast("string").alias("route"),
    )


def clean_then_count_all(
    spark: SparkSession,
    source: str,
    target: str,
    rules: Rules,
    jobs: Sequence[str] = tuple(COUNT_JOBS),
    on_error: OnError = "fail",
    resume: bool = False,
) -> DataFrame:
    """Clean a directory of raw lines, write the selected count outputs, and return their records.

    Fails if the target exists, unless ``resume`` is set. A resumed run skips completed stages,
    and fails if the source, the rules or the error policy have changed.
    """
    if not resume and Location(spark, target).exists():
        raise FileExistsError(
            f"{target} exists; resume the run or choose another folder"
        )
    stages = plan_stages(spark, source, target, rules, jobs, on_error)
    run_stages(spark, target, stages, describe(spark, source, rules, on_error))
    return reduce(
        DataFrame.union, [read_counts(spark, target, job_name) for job_name in jobs]
    )
