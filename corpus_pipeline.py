"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, regardless of their names. Texts of any length are
processed in full, ids may be null or duplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from batchward.llm.documents import DOCUMENTS
from batchward.llm.exact_dedup import drop_exact_duplicates
from batchward.llm.language_id import fit_tagger, filter_by_language
from batchward.llm.near_dedup import NearDeduplicator
from batchward.llm.queries import END_ID, MIXTURE, SEQUENCE_TOKENS
from batchward.llm.sequence_packing import ids_checksum, pack_sequences
from batchward.llm.tokenizing import TextEncoder
from batchward.workspace import stored


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language tagger on ``docs`` and drop texts with no letters or no dominant language.

    Null texts, empty texts and language ties are dropped. Duplicate rows get the same result. A
    null ``lang`` only excludes a row from training; without training data, all rows are dropped.
    """
    return filter_by_language(docs, fit_tagger(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id.

    Null, empty and blank texts form one group. Null ids rank last, and duplicate rows appear once.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Null, empty and blank texts form one group. Null ids rank last, and duplicate rows appear once.
    """
    return NearDeduplicator().drop(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that every source meets its word budget exactly.

    At most one text per source is truncated. Texts without words are dropped, null is a separate
    source, and duplicate rows count individually. Rows with the same id are taken shortest first.
    """
    return MIXTURE.apply(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document chunk into a sequence; ``row`` distinguishes copies of a document.

    A null or empty text is encoded as just the end token. A fixed seed breaks packing ties.
    """
    encoder = TextEncoder.from_file()
    return pack_sequences(
        docs, encoder, SEQUENCE_TOKENS, END_ID, content=ids_checksum()
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
