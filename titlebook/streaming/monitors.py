"""Streaming feed and league monitors. Neither uses a watermark, so late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from titlebook.operators.cleanse import clean, prepare
from titlebook.operators.lookup import HotKeys
from titlebook.operators.results import filter_not_null
from titlebook.rules import FIRST_CONFERENCE_SEASON, Rules
from titlebook.schemas import DATE, INT, LONG, RAW_LINE, STRING, table_schema
from titlebook.sources.text import validate_lines
from titlebook.storage.tables import LayeredTable, PartitionedTable
from titlebook.streaming.deliveries import merge_stream_into

FEED_HEALTH = table_schema(
    feed_id=LONG, day=DATE, lines=LONG, malformed=LONG, since_cutoff=LONG
)
REIGNING_CHAMPIONS = table_schema(
    league_id=LONG, result_id=LONG, season=INT, champion=STRING, conference=STRING
)


def _sum_per_day(figures: DataFrame) -> DataFrame:
    totals = [
        F.sum(name).alias(name) for name in ("lines", "malformed", "since_cutoff")
    ]
    return figures.groupBy("feed_id", "day").agg(*totals)


def open_feed_health(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, FEED_HEALTH, _sum_per_day, partition_by="day")


def stream_daily_feed_health(
    lines: DataFrame,
    path: str,
    cutoff: int = FIRST_CONFERENCE_SEASON,
    interval: str | None = None,
) -> StreamingQuery:
    """Count lines per feed and ``sent_at`` date. Late rows update their event date's counts."""
    is_valid = col("reason").isNull()
    metrics_df = validate_lines(filter_not_null(lines, "sent_at"), RAW_LINE).select(
        "feed_id",
        col("sent_at").cast("date").alias("day"),
        lit(1).alias("lines"),
        (~is_valid).cast("int").alias("malformed"),
        (is_valid & (col("season") >= cutoff)).cast("int").alias("since_cutoff"),
    )
    table = open_feed_health(lines.sparkSession, path)
    return merge_stream_into(metrics_df, table, lambda batch_df: batch_df, interval)


def _latest_per_league(results: DataFrame) -> DataFrame:
    value_columns = [name for name in results.columns if name != "league_id"]
    latest = max_by(struct(*value_columns), struct("season", "result_id"))
    return (
        results.groupBy("league_id")
        .agg(latest.alias("latest"))
        .select("league_id", "latest.*")
    )


def open_reigning_champions(spark: SparkSession, path: str) -> LayeredTable:
    return LayeredTable(spark, path, REIGNING_CHAMPIONS, _latest_per_league)


def stream_reigning_champions(
    results: DataFrame, rules: Rules, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest cleaned result per league, ordered by ``season``, then ``result_id``."""
    valid_df = filter_not_null(results, "season", "champion").select(
        "league_id", "result_id", "season", "champion"
    )
    table = open_reigning_champions(results.sparkSession, path)
    rules = prepare(rules.entity_only())

    def clean_latest_results(batch_df: DataFrame) -> DataFrame:
        return clean(
            _latest_per_league(batch_df), rules, HotKeys(batch_df, rules.names)
        )

    return merge_stream_into(valid_df, table, clean_latest_results, interval)
