"""Write typed rows as Parquet, partitioned by route."""

from pyspark.sql import DataFrame

from titlebook.operators.counts import route_bucket
from titlebook.rules import BUCKETS, Routes
from titlebook.storage.folders import Location, publish


def sink_routed(
    df: DataFrame, path: str, routes: Routes = BUCKETS, tag: str = "conference"
) -> None:
    """Write rows to a new folder, partitioned by the route that each tag maps to.

    Every task writes to all routes, which avoids a shuffle and bottlenecks from skewed routes.
    """
    writer = route_bucket(df, routes, tag).write.partitionBy(routes.column)
    publish(Location(df.sparkSession, path), writer.parquet)
