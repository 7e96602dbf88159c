"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

_SYLLABLES = {
    "en": "th wh ing ed ly st sh ea ow ght".split(),
    "de": "sch ung keit ü ö pf tz ein ß ach".split(),
    "es": "ción ñ ado ll rr ía que os ez ja".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "12 345",
    "   \x1c\x00\x85",
    "İstanbul Kelvin ǅ 𝒳𝒴 😀 中文 é",
    "a\r\nb\n\n a\r\nb\n",
    "  it's  <|endoftext|> we'll,  you're...\n\n\tdone  ",
]


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    """Generate pseudowords resembling ``lang``; different seeds share almost no n-grams."""
    rng = random.Random(f"{seed}{lang}")
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text, lang, source)`` tuples."""
    return make_df(spark, SCHEMA, [(*row, len(row[1] or "")) for row in rows])


def make_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Build a documents DataFrame from ``texts``, using each text's index as its ``doc_id``."""
    return make_documents(
        spark, [(index, text, "en", "web") for index, text in enumerate(texts)]
    )
