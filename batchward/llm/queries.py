"""Queries that run the corpus operators with production settings on a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    transform,
)

from batchward.llm.documents import DOCUMENTS
from batchward.llm.exact_dedup import mark_exact_duplicates
from batchward.llm.language_id import fit_tagger, identify_languages
from batchward.llm.license_rules import FAMILY_NAMES, RULES
from batchward.llm.license_scan import sort_by_priority, scan_licenses
from batchward.llm.mixing import Mixture
from batchward.llm.near_dedup import NearDeduplicator
from batchward.llm.personal_data import SEED_KINDS, PersonalDataFinder
from batchward.llm.quality_votes import score_quality
from batchward.llm.sequence_packing import ids_checksum, pack_sequences
from batchward.llm.sharding import assign_shards
from batchward.llm.token_matrices import MatrixPacker, assemble_sequences
from batchward.llm.tokenizing import TextEncoder
from batchward.workspace import new_scratch_path

MIXTURE = Mixture(weights=(5, 2, 1), volume=1.5, max_epochs=2)
SEQUENCE_TOKENS = 1024
END_ID = 2
PAD_ID = 0


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the corpus and holding out the rest."""
    docs = DOCUMENTS.read(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_tagger(docs.where(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "segments"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans as ``kind:start:end``, with counts by kind."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    detections = PersonalDataFinder().find(DOCUMENTS.read(spark, data_dir))
    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ),
        sha2(format_spans(filter_spans(*SEED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with personal data replaced by placeholders such as ``<email>``."""
    return PersonalDataFinder().redact(DOCUMENTS.read(spark, data_dir))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    marked_docs = mark_exact_duplicates(DOCUMENTS.read(spark, data_dir))
    return marked_docs.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def token_matrices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents as packed rows of token ids with segment lengths and positions."""
    docs = DOCUMENTS.read(spark, data_dir)
    encoder = TextEncoder.from_file(tokenizer)
    packer = MatrixPacker(SEQUENCE_TOKENS, END_ID, PAD_ID)
    return packer.write(docs, encoder, output or new_scratch_path(spark, "tokens"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.8 similarity threshold."""
    return NearDeduplicator().classes(DOCUMENTS.read(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words each document contributes, cycling source weights through 5, 2, 1."""
    return MIXTURE.plan(DOCUMENTS.read(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licences in each document, with match positions for the four most common families."""

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    family_ranks = [sort_by_priority(RULES).index(rule) for rule in FAMILY_NAMES]
    scan_results = scan_licenses(DOCUMENTS.read(spark, data_dir))
    family_matches = F.filter("matches", lambda match: match["rank"].isin(family_ranks))
    return scan_results.withColumn("base", family_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").cast("long").alias("first_word"),
        array_max("base.start").cast("long").alias("last_word"),
        format_labels(col("base")).alias("base_labels"),
        format_labels(concat("base", "detections")).alias("labels"),
        coalesce(array_max("detections.confidence"), lit(0.0)).alias("score"),
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign shards and slots, balancing bytes, tokens and rows and co-locating duplicates."""
    return assign_shards(DOCUMENTS.read(spark, data_dir), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents to keep: at least 50 words, at most half repeated, and a passing score."""
    scored_docs, _ = score_quality(DOCUMENTS.read(spark, data_dir))
    fails_base_checks = (col("n_words") < 50) | (
        2 * col("n_repeat_words") > col("n_words")
    )
    return scored_docs.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        fails_base_checks.alias("base_failed"),
        (~fails_base_checks & col("passed")).alias("kept"),
        "quality",
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Assign each document piece a sequence and offset, aiming to minimise the sequence count."""
    docs = DOCUMENTS.read(spark, data_dir)
    encoder = TextEncoder.from_file(tokenizer)
    return pack_sequences(
        docs, encoder, SEQUENCE_TOKENS, END_ID, content=ids_checksum()
    )


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the ``sequence_packing`` sequences as padded rows of token ids for a data loader."""
    docs = DOCUMENTS.read(spark, data_dir)
    encoder = TextEncoder.from_file(tokenizer)
    pieces = pack_sequences(docs, encoder, SEQUENCE_TOKENS, END_ID)
    return assemble_sequences(pieces, SEQUENCE_TOKENS, PAD_ID)
