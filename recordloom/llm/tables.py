"""Schemas and readers for the input tables of the training-data jobs."""

from pyspark.sql import DataFrame, SparkSession

from recordloom.sources.schemas import TABLE_SCHEMAS
from recordloom.sources.tables import spread, table_path

CORPUS_SCHEMAS = {
    "documents": TABLE_SCHEMAS["documents"],
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, partitioned across the available cores because text processing is expensive."""
    return spread(read_corpus_table(spark, data_dir, "documents"), "doc_id")
