"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All stages except
the last preserve the input schema, including extra columns. Empty input produces empty output. Each
row is evaluated on its own content, even if its ``doc_id`` is null or duplicated.
"""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.llm import (
    decontamination,
    packing,
    quality_rules,
    secret_scan,
    simhash,
    tables,
)
from tastegrid.llm.subwords import SubwordEncoder
from tastegrid.storage.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return quality_rules.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash group; texts without words form one group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark table; null and empty texts never match."""
    return decontamination.drop_contaminated(
        docs, tables.read(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder. No rows are dropped, and other text is unchanged."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids, their checksum, and its position in a sequence.

    A null or empty text produces a single chunk containing the end-of-text token.
    """
    chunks = packing.chunk_documents(docs, SubwordEncoder()).selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "ids"
    )
    return packing.pack_chunks(chunks, packing.estimate_num_streams(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
