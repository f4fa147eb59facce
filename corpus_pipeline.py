"""From raw documents to packed training sequences, in five stages.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. The
cheap quality filter runs first. Boilerplate is removed before near-duplicate detection so that
shared menus neither cause false matches between different pages nor mask true duplicates.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from titlebook.llm.boilerplate import remove_boilerplate
from titlebook.llm.decontamination import drop_contaminated
from titlebook.llm.jaccard import drop_near_duplicates
from titlebook.llm.packing import pack_documents
from titlebook.llm.quality import evaluate_quality
from titlebook.llm.queries import PACKED_END_ID, SEQUENCE_TOKENS, VOCABULARY_FILE
from titlebook.llm.tokens import Vocabulary
from titlebook.session import build_session
from titlebook.sources.tables import Tables
from titlebook.storage.folders import Location, publish, require_paths_absent
from titlebook.storage.workspace import Scratch, new_scratch_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including those with null or empty text."""
    return evaluate_quality(docs).filter("kept").select(*DOCUMENT_COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and drop documents left blank as a result.

    Each line is retained in the first document that contains it. Otherwise a widely reprinted
    article would be removed entirely before the deduplication stage could keep one copy.
    """
    cleaned_df = remove_boilerplate(docs, keep_first=True)
    return (
        cleaned_df.filter((col("n_removed") == 0) | col("text").rlike(r"\S"))
        .withColumn("n_chars", length("text").cast("long"))
        .select(*DOCUMENT_COLUMNS)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact and near duplicates."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), Tables(spark, sf_dir)["benchmark"]
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the pieces of the packed training sequences, with token IDs and their CRC-32."""
    pieces = pack_documents(
        docs, Vocabulary.load(VOCABULARY_FILE), PACKED_END_ID, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    The final output is written to ``target``, which must not exist yet and defaults to a new
    path in the shared scratch directory.
    """
    target = target or new_scratch_path(spark, "sequences")
    require_paths_absent(spark, target)
    docs = Tables(spark, sf_dir)["documents"]
    *upstream_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        result = final_stage(spark, docs, sf_dir)
        publish(Location(spark, target), result.write.parquet)
    return spark.read.schema(result.schema).parquet(target)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="output folder, which must not exist yet")
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.target)


if __name__ == "__main__":
    main()
