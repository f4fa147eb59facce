"""Queries that fit and apply models to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from titlebook.models import conference, odds, renamings
from titlebook.sources.tables import Tables


def infer_conference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each team's conference from its opponents in finals."""
    tables = Tables(spark, data_dir)
    return conference.infer_conference(tables["finals"], tables.rules())


def predict_final_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict win probabilities for finals from 2010 onward, training on earlier seasons."""
    tables = Tables(spark, data_dir)
    return odds.predict_final_winner(tables["finals"], tables["team_aliases"])


def suggest_missing_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest team renames that are missing from the alias table."""
    tables = Tables(spark, data_dir)
    return renamings.suggest_missing_aliases(
        tables["finals"], tables["team_aliases"], tables["conference_members"]
    )
