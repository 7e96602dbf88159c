"""Detect personal data with bootstrapped contextual extraction, using only DataFrame operations.

Validated email addresses, IP addresses, card numbers and phone numbers serve as seeds. Their
surrounding words become context patterns such as ``card number _``. Patterns and the
identifier-like tokens that fill their slots form a bipartite graph, which is scored iteratively: a
pattern is trusted if most of its fillers are known identifiers, and its remaining fillers are then
added to the known set (Agichtein and Gravano, "Snowball", 2000). Every mention of a discovered
identifier is reported along with the seeds.

Each input row produces one output row, even if its id is null or duplicated. Null and empty texts
have no spans, and long texts are never truncated. Pattern support counts distinct values, so
duplicate documents do not increase it. Only ``doc_id`` and ``text`` are read. Empty input produces
empty output.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    forall,
    format_string,
    inline,
    isnotnull,
    left,
    length,
    lit,
    lower,
    product,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from batchward.llm.arrays import (
    sweep_filter_spans,
    let,
    find_match_spans,
    replace_spans,
)
from batchward.llm.bloom import BloomFilter
from batchward.llm.copies import identity_key
from batchward.llm.documents import doc_id, text_or_empty, with_text
from batchward.llm.tables import with_row_ids, join_lookup
from batchward.operators.joins import can_broadcast
from batchward.workspace import stored

DISCOVERED_KIND = "identifier"

_CONTEXT_WORD = r"\p{L}+"
_CONTEXT_CHARS = 64
_MIN_IDENTIFIER_LENGTH = 6


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octet_regex = "^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
    return forall(split(value, r"\."), lambda octet: octet.rlike(octet_regex))


def _is_card_number(value: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0).cast(
        "array<int>"
    )
    terms = transform(
        reversed_digits, lambda d, i: when(i % 2 == 1, doubled[d]).otherwise(d)
    )
    luhn_sum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return length(_extract_digits(value)).between(14, 19) & (luhn_sum % 10 == 0)


@dataclass(frozen=True)
class _ValueFormat:
    """Regex and validator for one kind of value, with ``hint`` as a cheap prefilter regex."""

    kind: str
    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflow on long runs.
_VALUE_FORMATS = (
    _ValueFormat(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    _ValueFormat(
        "ip", r"\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address
    ),
    _ValueFormat(
        "card", "[0-9](?:[ -]?[0-9]){13}", "[0-9](?:[ -]?[0-9])++", _is_card_number
    ),
    _ValueFormat(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
    ),
    # A token containing a digit, at sign or underscore, plus any trailing digit groups.
    _ValueFormat(
        DISCOVERED_KIND,
        "[0-9@_]",
        r"(?<![\p{L}\w@.+/#-])(?=[\p{L}.+/#-]*+[0-9@_])[\p{L}\w@.+/#-]*[\p{L}0-9]"
        r"(?:(?<=[0-9]) [0-9]++(?:-[0-9]++)*+(?![\p{L}@_]))*+",
        lambda value: length(value) >= _MIN_IDENTIFIER_LENGTH,
    ),
)

SEED_KINDS = tuple(fmt.kind for fmt in _VALUE_FORMATS if fmt.kind != DISCOVERED_KIND)


@dataclass(frozen=True)
class PersonalDataFinder:
    """Detect and redact personal data by bootstrapping from seed identifiers.

    A pattern is trusted if it has at least ``min_support`` known fillers, the mean confidence over
    all its fillers is at least ``min_confidence``, and its words are adjacent to an identifier in
    at least ``min_specificity`` of their occurrences in the corpus, which excludes generic patterns
    such as ``the _``. Bootstrapping runs for at most ``steps`` iterations, and confidence is
    multiplied by ``decay`` at each hop from the seeds.
    """

    min_support: int = 3
    min_confidence: float = 0.5
    min_specificity: float = 0.25
    decay: float = 0.9
    steps: int = 4

    def find(self, docs: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id`` and ``spans`` for each row, with spans sorted by start, then kind.

        Each span has ``kind``, ``start``, ``end`` (in code points, exclusive) and ``confidence``.
        Discovered spans have the kind ``identifier``, and ``resembles`` gives the seed kind that
        appears in the same contexts. ``seeds`` optionally supplies additional known identifiers in
        ``value`` and ``kind`` columns.
        """
        return self._spans(docs, doc_id(), seeds).withColumnRenamed("key", "doc_id")

    def redact(self, docs: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
        """Replace each span detected by ``find`` with a placeholder such as ``<email>``.

        All rows are returned, and overlapping spans share one placeholder. If an ``n_chars`` column
        exists, it is recomputed for modified texts. Everything else, including null texts, is
        unchanged. A Bloom filter on the affected ids lets other documents bypass the shuffle.
        """
        detections = self._spans(docs, identity_key(), seeds).where(size("spans") > 0)
        detections = stored(detections.dropDuplicates(["key"]), "spans")
        candidates, clean_docs = BloomFilter.of_members(
            detections, col("key.doc_id")
        ).split(docs, doc_id())
        partition_id = spark_partition_id().alias("task")
        keyed_docs = candidates.select(
            identity_key().alias("key"), struct("*").alias("document"), partition_id
        )
        joined = join_lookup(
            keyed_docs, detections, "key", spread_by="task", computed=True
        )

        document = col("document")
        spans = col("spans")
        text = replace_spans(
            document["text"], spans, lambda s: format_string("<%s>", s["kind"])
        )
        result = when(spans.isNull(), document).otherwise(
            with_text(document, docs.schema, text)
        )
        return clean_docs.union(joined.select(inline(array(result))))

    def _spans(
        self, docs: DataFrame, key: Column, seeds: DataFrame | None
    ) -> DataFrame:
        """Return the ``key`` and detected ``spans`` for each row."""
        scanned = with_row_ids(
            docs.select(key.alias("key"), _find_mentions().alias("mentions")),
            "mentions",
        )
        mentions = scanned.select("row", inline("mentions"))
        known_values = mentions.where(col("kind") != DISCOVERED_KIND).select(
            "value", "kind"
        )
        if seeds is not None:
            known_values = known_values.union(seeds.select("value", "kind").dropna())
        known_values = known_values.groupBy("value").agg(
            F.min("kind").alias("resembles")
        )
        known_values = stored(known_values.withColumn("confidence", lit(1.0)), "seeds")
        known_values = self._bootstrap(self._graph(mentions, docs), known_values)

        candidates = mentions.where(col("kind") == DISCOVERED_KIND).drop("patterns")
        matches = join_lookup(candidates, known_values, "value").where(
            isnotnull("confidence")
        )
        span = struct("start", "rank", "end", "kind", "resembles", "confidence")
        discovered = matches.groupBy("row").agg(collect_list(span).alias("discovered"))
        spans = concat(
            _get_seed_spans(col("mentions")), coalesce("discovered", array())
        )
        sorted_spans = transform(sort_array(spans), lambda s: s.dropFields("rank"))
        return scanned.join(discovered, "row", "left").select(
            "key", sorted_spans.alias("spans")
        )

    def _graph(self, mentions: DataFrame, docs: DataFrame) -> DataFrame:
        """Build ``pattern``-``value`` edges, with ``fillers`` counts, for non-generic patterns."""
        occurrences = mentions.select("value", inline("patterns"))
        edges = stored(
            occurrences.groupBy("pattern", "phrase", "value").count(), "edges"
        )
        patterns = edges.groupBy("pattern", "phrase").agg(
            count("*").alias("fillers"), F.sum("count").alias("filled")
        )
        patterns = stored(patterns.where(col("fillers") > self.min_support), "patterns")
        pattern_counts = patterns.join(
            _count_phrases(docs, patterns.select("phrase")), "phrase"
        )
        specific_patterns = pattern_counts.where(
            col("filled") >= col("count") * self.min_specificity
        )
        graph = join_lookup(
            edges, specific_patterns.select("pattern", "fillers"), "pattern", "value"
        )
        graph = graph.where(isnotnull("fillers")).select("pattern", "fillers", "value")
        return stored(graph, "graph")

    def _bootstrap(self, graph: DataFrame, known_values: DataFrame) -> DataFrame:
        """Iteratively expand ``known_values`` with the values matched by trusted patterns."""
        if graph.isEmpty():
            return known_values
        for _ in range(self.steps):
            edges = join_lookup(
                graph, self._trusted_patterns(graph, known_values), "pattern", "value"
            )
            error_prob = product(1 - col("trust"))
            value_scores = (
                edges.where(isnotnull("trust"))
                .groupBy("value")
                .agg(
                    F.max(struct("trust", "resembles"))["resembles"].alias("resembles"),
                    F.round((1 - error_prob) * self.decay, 9).alias("confidence"),
                )
            )
            new_values = stored(
                value_scores.join(known_values, "value", "left_anti"), "discovered"
            )
            if new_values.isEmpty():
                break
            known_values = known_values.unionByName(new_values)
        return known_values

    def _trusted_patterns(self, graph: DataFrame, known_values: DataFrame) -> DataFrame:
        known_edges = join_lookup(graph, known_values, "value", "pattern").where(
            isnotnull("confidence")
        )
        stats_by_kind = known_edges.groupBy("pattern", "fillers", "resembles").agg(
            F.round(F.sum("confidence"), 9).alias("mass"), count("*").alias("support")
        )
        # Smooth with one negative pseudocount so patterns with few fillers are not fully trusted.
        pattern_scores = stats_by_kind.groupBy("pattern", "fillers").agg(
            F.round(F.sum("mass") / (col("fillers") + 1), 9).alias("trust"),
            F.sum("support").alias("support"),
            F.max(struct("mass", "resembles"))["resembles"].alias("resembles"),
        )
        is_trusted = (col("support") >= self.min_support) & (
            col("trust") >= self.min_confidence
        )
        return pattern_scores.where(is_trusted).select("pattern", "trust", "resembles")


def _find_mentions() -> Column:
    """Find the seed mentions in a text, plus identifier-like tokens that do not overlap them."""
    text = text_or_empty()

    def is_seed_or_disjoint(
        span: Column, max_prev_end: Column, next_span: Column
    ) -> Column:
        ends_before_next = next_span.isNull() | (next_span["start"] >= span["end"])
        return (span["kind"] != DISCOVERED_KIND) | (
            (max_prev_end <= span["start"]) & ends_before_next
        )

    candidates = concat(
        *(
            _find_format_mentions(text, fmt, rank)
            for rank, fmt in enumerate(_VALUE_FORMATS)
        )
    )
    mentions = sweep_filter_spans(sort_array(candidates), is_seed_or_disjoint)
    return when(text.rlike("[0-9@_]"), mentions).otherwise(array())


def _find_format_mentions(text: Column, fmt: _ValueFormat, rank: int) -> Column:
    def build_mention(match: Column) -> Column:
        return struct(
            match["start"].alias("start"),
            lit(rank).alias("rank"),
            match["end"].alias("end"),
            lit(fmt.kind).alias("kind"),
            match["value"].alias("value"),
            _build_context_patterns(match["before"], match["after"]).alias("patterns"),
        )

    matches = find_match_spans(text, lit(fmt.pattern))
    valid = F.filter(matches, lambda match: fmt.is_valid(match["value"]))
    return when(text.rlike(fmt.hint), transform(valid, build_mention)).otherwise(
        array()
    )


def _extract_context_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_CONTEXT_WORD), 0)


def _build_context_patterns(before: Column, after: Column) -> Column:
    """Build unigram and bigram patterns for both sides of a slot, each with a ``phrase`` hash."""

    def build_pattern(template: str, words: Column, *positions: int) -> Column:
        ngram = [try_element_at(words, lit(position)) for position in positions]
        pattern_struct = struct(
            format_string(template, *ngram).alias("pattern"),
            xxhash64(*ngram).alias("phrase"),
        )
        return when(size(words) >= len(positions), pattern_struct)

    left_patterns = let(
        _extract_context_words(right(before, lit(_CONTEXT_CHARS))),
        lambda words: array(
            build_pattern("%s _", words, -1), build_pattern("%s %s _", words, -2, -1)
        ),
    )
    right_patterns = let(
        _extract_context_words(left(after, lit(_CONTEXT_CHARS))),
        lambda words: array(
            build_pattern("_ %s", words, 1), build_pattern("_ %s %s", words, 1, 2)
        ),
    )
    return F.filter(
        concat(left_patterns, right_patterns), lambda pattern: pattern.isNotNull()
    )


def _count_phrases(docs: DataFrame, target_phrases: DataFrame) -> DataFrame:
    """Count corpus unigrams and bigrams, filtering to ``target_phrases`` if it can be broadcast."""
    words = docs.select(_extract_context_words(text_or_empty()).alias("word"))
    next_words = F.slice("word", 2, size("word")).alias("next")
    pairs = words.select(inline(arrays_zip("word", next_words)))
    bigram_hash = when(isnotnull("next"), xxhash64("word", "next"))
    phrases = pairs.select(
        explode(array(xxhash64("word"), bigram_hash)).alias("phrase")
    )
    if can_broadcast(target_phrases):
        phrases = phrases.join(broadcast(target_phrases), "phrase", "left_semi")
    return phrases.groupBy("phrase").count()


def _get_seed_spans(mentions: Column) -> Column:
    return transform(
        F.filter(mentions, lambda mention: mention["kind"] != DISCOVERED_KIND),
        lambda seed: seed.dropFields("value", "patterns")
        .withField("resembles", seed["kind"])
        .withField("confidence", lit(1.0)),
    )
