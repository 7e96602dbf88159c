"""The documents table definition and the column expressions shared by all operators."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, length, lit, regexp_count
from pyspark.sql.types import StructType

from batchward.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {"doc_id": "bigint", "text": "string", "lang": "string", "source": "string"},
    arrival_order="doc_id",
    optional=("lang", "source"),
)

WHITESPACE = " \t\n\v\f\r"


def doc_id() -> Column:
    """Return the document id cast to long from any integer type."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def with_text(document: Column, schema: StructType, text: Column) -> Column:
    """Replace ``text`` in the ``document`` struct, and update ``n_chars`` if ``schema`` has it."""
    document = document.withField("text", text)
    if "n_chars" not in schema.names:
        return document
    return document.withField("n_chars", length(text).cast(schema["n_chars"].dataType))


def word_count(text: Column) -> Column:
    """Count the words in ``text``, delimited by ``WHITESPACE``."""
    return regexp_count(text, lit(r"\S+")).cast("long")
