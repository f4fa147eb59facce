"""Read the Parquet tables in a data folder, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from titlebook import schemas
from titlebook.rules import EAST, WEST, Rules

DECLARED_SCHEMAS = {
    "finals": schemas.FINALS,
    "result_corrections": schemas.RESULT_CORRECTIONS,
    "result_lines": schemas.RESULT_LINES,
    "result_files": schemas.RESULT_FILES,
    "tagged_lines": schemas.TAGGED_LINES,
    "count_files": schemas.COUNT_FILES,
    "team_aliases": schemas.TEAM_ALIASES,
    "conference_members": schemas.CONFERENCE_MEMBERS,
}


@dataclass(frozen=True)
class Tables:
    """Loads tables by name: ``Tables(spark, folder)["finals"]``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in DECLARED_SCHEMAS:
            reader = reader.schema(DECLARED_SCHEMAS[name])
        return reader.parquet(self.path(name))

    def rules(self) -> Rules:
        """Build the standard rules from this folder's lookup tables.

        East takes precedence over west, and teams in neither conference get no tag.
        """
        priority = array_position(lit([EAST, WEST]), col("conference"))
        rosters_df = (
            self["conference_members"]
            .filter(col("conference").isin(EAST, WEST))
            .withColumn("priority", priority)
        )
        return Rules(aliases=self["team_aliases"], rosters=rosters_df)
