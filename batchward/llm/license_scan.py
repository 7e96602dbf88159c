"""Rule-based licence detection using only DataFrame operations, with no shuffle.

Texts are tokenized into words: runs of digits, ASCII letters and non-ASCII characters, with A-Z
lower-cased. A rule's regular expression runs only on texts that contain its keyword. Overlapping
matches are then resolved in two steps. First, a match contained in another is dropped, so
"CC BY-NC 4.0" takes precedence over "CC BY". Then, for identical or partially overlapping spans,
the match from the higher-priority rule is kept.

Every row produces one result, even with a null or duplicate id. Null and empty texts have no words
or detections, and texts are never truncated. Rules of equal confidence rank in their listed order.
Only ``doc_id`` and ``text`` are read, and empty input produces empty output.
"""

import json
import string
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    concat,
    exists,
    flatten,
    from_json,
    greatest,
    least,
    lit,
    lower,
    map_keys,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from batchward.llm.arrays import sweep_filter_spans, let, find_match_spans
from batchward.llm.documents import doc_id, text_or_empty
from batchward.llm.license_rules import RULES, Rule

_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_RULE_TYPE = "struct<rank: int, label: string, confidence: double, pattern: string>"


def sort_by_priority(rules: Sequence[Rule]) -> list[Rule]:
    """Sort ``rules`` by descending confidence; a detection's ``rank`` indexes into the result."""
    return sorted(rules, key=lambda rule: -rule.confidence)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, raw ``matches`` and resolved ``detections``.

    Both arrays are ordered by position. Each entry has its rule's ``label``, ``confidence`` and
    ``rank``, plus ``start`` and exclusive ``end`` as zero-based word offsets.
    """
    rules_by_keyword = _index_rules_by_keyword(rules)
    # Full case folding is much faster than folding A-Z alone, and finds at least the same keywords.
    words = regexp_extract_all(lower(text_or_empty()), lit(f"[^{_SEPARATORS}]+"), 0)
    tokenized_df = docs.select(doc_id(), text_or_empty(), words.alias("words"))
    keywords_df = tokenized_df.select(
        "doc_id",
        "text",
        size("words").cast("long").alias("n_words"),
        array_intersect("words", map_keys(rules_by_keyword)).alias("keywords"),
    )
    candidate_rules = flatten(
        transform("keywords", lambda keyword: rules_by_keyword[keyword])
    )
    matches = let(
        _normalize_text(col("text")), lambda text: _find_matches(text, candidate_rules)
    )
    matches = when(size("keywords") > 0, matches).otherwise(array())
    matches_df = keywords_df.select("doc_id", "n_words", matches.alias("matches"))
    outermost_spans = sweep_filter_spans(
        col("matches"), lambda match, max_end, _: match["end"] > max_end
    )
    return matches_df.withColumn("detections", let(outermost_spans, _resolve_overlaps))


def _index_rules_by_keyword(rules: Sequence[Rule]) -> Column:
    """Build a keyword-to-rules map as one literal, so the query plan does not grow per rule."""
    rules_by_keyword = defaultdict(list)
    for rank, rule in enumerate(sort_by_priority(rules)):
        entry = {"rank": rank, "label": rule.label, "confidence": rule.confidence}
        rules_by_keyword[rule.keyword].append(
            entry | {"pattern": f" (?:{rule.pattern})(?= )"}
        )
    return from_json(
        lit(json.dumps(rules_by_keyword)), f"map<string, array<{_RULE_TYPE}>>"
    )


def _normalize_text(text: Column) -> Column:
    """Lower-case A-Z and leave a single space before, between and after the words."""
    lowercase_text = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_replace(
        concat(lit(" "), lowercase_text, lit(" ")), f"[{_SEPARATORS}]+", " "
    )


def _find_matches(normalized_text: Column, candidate_rules: Column) -> Column:
    """Return all matches of ``candidate_rules``, sorted by start, longest first, then priority."""

    def count_words(fragment: Column) -> Column:
        return octet_length(fragment) - octet_length(replace(fragment, lit(" ")))

    def match_rule(rule: Column) -> Column:
        return transform(
            find_match_spans(normalized_text, rule["pattern"], count_words),
            lambda match: struct(
                match["start"].alias("start"),
                (-match["end"]).alias("longest_first"),
                match["end"].alias("end"),
                *(rule[name].alias(name) for name in ("rank", "label", "confidence")),
            ),
        )

    sorted_matches = sort_array(flatten(transform(candidate_rules, match_rule)))
    return transform(sorted_matches, lambda match: match.dropFields("longest_first"))


def _resolve_overlaps(spans: Column) -> Column:
    """Drop each span that overlaps one of higher priority.

    Spans are never nested, so a span of n words can only overlap its n neighbours on each side.
    """

    def should_keep(span: Column, index: Column) -> Column:
        def is_higher_priority_overlap(other: Column) -> Column:
            overlaps = (other["start"] < span["end"]) & (span["start"] < other["end"])
            return overlaps & (other["rank"] < span["rank"])

        length = span["end"] - span["start"]
        neighbour_indices = sequence(
            greatest(index - length, lit(0)), least(index + length, size(spans) - 1)
        )
        return ~exists(
            neighbour_indices, lambda i: is_higher_priority_overlap(spans[i])
        )

    return F.filter(spans, should_keep)
