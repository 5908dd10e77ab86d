"""Queries that run each operator on the full corpus in a directory, given `(spark, data_dir)`.

They return digests instead of texts and token ids, so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    transform,
)

from tillworks.llm import (
    bpe,
    corpus,
    embedding_dedup,
    license_scan,
    line_dedup,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
)
from tillworks.llm.columns import text_or_empty

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links within its label, its group and its keep flag."""
    return embedding_dedup.find_near_duplicate_vectors(
        corpus.embeddings(spark, data_dir)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, license category and matched license sentence ids."""
    return license_scan.scan_licenses(corpus.documents(spark, data_dir)).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        F.size("licenses").cast("long").alias("n_licenses"),
        "license_category",
        array_join("license_sentences.identifiers", "").alias("sentence_ids"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after line deduplication and the number of lines removed."""
    deduplicated = line_dedup.drop_repeated_lines(corpus.documents(spark, data_dir))
    return deduplicated.select("doc_id", "n_lines", "n_removed_lines", "text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token checksum."""
    docs = corpus.documents(spark, data_dir)
    chunks = packing.pack_documents(
        docs, bpe.BytePairCodec.load(VOCABULARY), END_OF_DOCUMENT_ID
    )
    checksum = crc32("tokens").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = bpe.BytePairCodec.load(VOCABULARY)
    return bpe.round_trip(corpus.documents(spark, data_dir), codec).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(corpus.documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans and counts by kind, without exposing secret values."""

    def format_span(secret: Column) -> Column:
        return concat_ws(":", secret["kind"], secret["start"], secret["end"])

    def format_spans(secrets: Column) -> Column:
        return array_join(transform(secrets, format_span), ",")

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret["kind"] == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    pattern_matches = F.filter(
        "secrets", lambda secret: secret["kind"] != secret_scan.RANDOM_KIND
    )
    return secret_scan.find_secrets(corpus.documents(spark, data_dir)).select(
        "doc_id",
        *map(count_secrets, secret_scan.SECRET_PATTERNS),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(secret_scan.RANDOM_KIND),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's classifier score, predicted label and holdout flag."""
    docs = corpus.documents(spark, data_dir)
    model = quality_classifier.fit_quality_model(docs, corpus.labels(spark, data_dir))
    return quality_classifier.score_quality(docs, model).select(
        "doc_id",
        quality_classifier.is_held_out().alias("held_out"),
        "score",
        (col("score") >= quality_classifier.MIN_SCORE).cast("int").alias("predicted"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign shards and slots along a space-filling curve over language, source and size."""
    size = octet_length(text_or_empty()).cast("long") + 1
    docs = corpus.documents(spark, data_dir).withColumn("size", size)
    return sharding.assign_shards(docs, ["lang", "source", "size"]).select(
        "doc_id",
        "size",
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and filter flags, using documents labelled 1 as the trusted set."""
    docs = corpus.documents(spark, data_dir).select("doc_id", "text")
    trusted = corpus.labels(spark, data_dir).filter("quality = 1")
    log_ratios = quality_rules.fit_log_ratios(docs, trusted)
    return quality_rules.apply_quality_rules(docs, log_ratios).drop("text")
