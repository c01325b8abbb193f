"""Queries that run each operator on the full corpus in a data directory and return a flat report.

Learned operators exclude one fold of the documents from training and flag it as ``held_out``, so
their reports show performance on unseen text.
"""

from decimal import Decimal
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tastegrid.llm import (
    decontamination,
    packing,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
)
from tastegrid.llm.chat_formatting import format_conversations, summarize_conversations
from tastegrid.llm.clustering import CentroidModel, summarize_clusters
from tastegrid.llm.filter_audit import audit_filters, standard_filters
from tastegrid.llm.language import LanguageIdentifier
from tastegrid.llm.lm_scoring import AttentionScorer
from tastegrid.llm.quality_classifier import QualityClassifier
from tastegrid.llm.subwords import SubwordEncoder, WordEncoder
from tastegrid.llm.tables import in_fold, read
from tastegrid.llm.toxicity import ToxicityModel
from tastegrid.llm.unigram import UnigramModel
from tastegrid.storage.scratch import materialize

# Minimum score at which a classifier predicts label 1.
DECISION_THRESHOLD = 0.3


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and number of detected languages."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    n_languages = size("languages").alias("n_languages")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_languages
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 16 byte-balanced shards, with its text checksum."""
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    assignments = sharding.assign_shards(
        read(spark, data_dir, "documents"), carry=[checksum]
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of being labelled high quality."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = QualityClassifier.fit(
        docs, _load_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _select_predictions(model.score(docs), held_out)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the attention and unigram models."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(2, 7)
    training_docs = docs.filter(~held_out)
    unigram_model = UnigramModel.fit(training_docs)
    scorer = AttentionScorer.fit(training_docs, unigram_model, WordEncoder())
    return scorer.with_scores(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigram_model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "n_subwords",
        "subword_score",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate class."""
    classes = simhash.near_duplicate_classes(read(spark, data_dir, "documents"))
    return classes.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted toxicity probability and number of toxic passages."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = ToxicityModel.fit(
        docs, _load_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(
        model.score(docs), held_out, size("passages").alias("n_passages")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the quality rules."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality_rules.evaluate_quality(read(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    docs = read(spark, data_dir, "documents")
    chunks = packing.chunk_documents(docs, SubwordEncoder()).selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return packing.pack_chunks(chunks, packing.estimate_num_streams(docs))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document match counts and a digest for the base rules, plus all secret spans."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return secret_scan.find_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    docs, benchmark = (
        read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = sort_array(array_distinct(array_compact("matches.item_id")))
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation for training and return counts and digests of the formatted text."""
    return summarize_conversations(format_conversations(turns))


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals per language and step for every ordering of five filters.

    A to D are the standard filters, and E removes exact duplicates.
    """
    labels = read(spark, data_dir, "labels")
    audit = audit_filters(
        read(spark, data_dir, "documents"),
        dict(zip("ABCD", standard_filters().values())),
        copy_filter="E",
        tracked={
            "good": labels.filter("quality = 1"),
            "toxic": labels.filter("toxic = 1"),
        },
    )
    metrics = [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "good_lost",
        "toxic_lost",
        "shapley",
    ]
    filter_order = array_join("filter_order", "").alias("filter_order")
    return audit.select("part", filter_order, "step", *metrics)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster, the cluster and total inertia, and a digest of its centroid.

    Distances and sums that overflow 64 bits are null.
    """
    embeddings = read(spark, data_dir, "embeddings")
    model = CentroidModel.fit(embeddings)
    assignments = materialize(model.assign(embeddings), "clusters")
    inertia_by_cluster = dict(
        summarize_clusters(assignments).select("cluster", "inertia").collect()
    )
    inertias = [
        inertia_by_cluster.get(cluster, 0) for cluster in range(len(model.centroids))
    ]
    digests = (
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in model.centroids
    )

    def as_long(value: Decimal | None) -> Column:
        return lit(value).try_cast("bigint")

    cluster = col("cluster")
    return assignments.withColumns(
        {
            "cluster_inertia": array(*map(as_long, inertias)).cast("array<bigint>")[
                cluster
            ],
            "inertia": as_long(None if None in inertias else sum(inertias)),
            "centroid_sha256": lit(list(digests)).cast("array<string>")[cluster],
        }
    )


def _load_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    return read(spark, data_dir, "labels").select(
        "doc_id", col(label_column).alias("label")
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, *extra_columns: Column
) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_columns
    )
