"""Detect and redact PII and the terms that disclose it, using only built-in SQL functions.

Regular expressions detect the protected entities: email addresses, IP addresses, card numbers and
phone numbers. Masking these is not enough if the surrounding words identify the entity. Following
Sánchez and Batet (2016), the *disclosure* of an entity c by a term t is the fraction of the
entity's information content carried by the term, estimated from corpus-wide document frequencies:

    PMI(c; t) / IC(c) = log(p(c | t) / p(c)) / -log p(c)

Every entity is scored, even if it occurs in only one text. Counts alone cannot distinguish an
adjacent name from the other rare words in that text, so p(c | t) is smoothed when data is sparse:
a co-occurrence has full weight if the term is near or inside the entity, and decays with distance.

In a document that mentions c, a term at or above the threshold is generalised to its prefix if the
prefix is safely below the threshold, and redacted otherwise. Documents without entities are
unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.frames import store, unique_column_name
from holdfast.llm.spans import let, find_matches, empty_spans, replace_spans, span
from holdfast.runtime import materialize

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
TERM_KIND = "term"
REDACTED = "[REDACTED]"
IP_OCTET_PATTERN = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for detecting and generalising terms that disclose an entity."""

    threshold: float = 0.8
    """Minimum disclosure to mask a term; 1 masks only terms that never occur without the entity."""
    min_texts: int = 2
    """Minimum number of distinct texts in which a term and entity co-occur to ignore distance."""
    stem_length: int = 3
    """Number of leading characters kept when a term is generalised."""
    near: int = 30
    """Below ``min_texts``, the full-weight distance in characters, and the half-life beyond it."""

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.min_texts, self.stem_length, self.near) < 1
        ):
            raise ValueError(
                "The threshold must be in (0, 1], and all counts at least 1"
            )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.rlike(IP_OCTET_PATTERN))


def _is_card(value: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    def is_valid_card_number(digits: Column) -> Column:
        values = F.transform(F.split(F.reverse(digits), ""), luhn_value)
        checksum = F.aggregate(values, F.lit(0), lambda acc, x: acc + x)
        return F.length(digits).between(13, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), is_valid_card_number)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


class EntityDetector(NamedTuple):
    """Detection rule for one entity kind. Invalid matches are dropped, not retried."""

    clue: str
    """Cheap prefilter regex that matches every text containing this kind of entity."""
    pattern: str
    is_valid: Callable[[Column], Column]


# The possessive quantifiers and lookbehinds do not change the matches. They keep matching linear
# and avoid stack overflows on very long runs of letters or digits.
DETECTORS = {
    "email": EntityDetector(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": EntityDetector(
        r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip
    ),
    "card": EntityDetector(
        r"[0-9][0-9\x20-]{12}", r"[0-9](?:[\x20-]?[0-9])++", _is_card
    ),
    "phone": EntityDetector(r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
}
PREFILTER_PATTERN = "[0-9@]"


def find_personal_data(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    *,
    text_column: str = "text",
    output: str = "spans",
) -> DataFrame:
    """Add the spans to mask in each full text, replacing any column named ``output``.

    Spans are ordered by kind (email, ip, card, phone, term), then by start offset. Entities of
    different kinds may overlap; term spans never overlap another span. Null and empty texts have
    no spans. Only the text column is used, so ids may be null or duplicated, and duplicate texts
    get the same spans. An entity that occurs in every document carries no information, so no term
    discloses it. Empty input yields an empty DataFrame.
    """
    texts = docs.select(docs[text_column].alias("text"))
    pii_texts = store(
        texts.filter(_may_contain_pii(F.col("text")))
        .groupBy("text")
        .agg(F.count("*").alias("copies"))
        .withColumns(
            {
                "digest": _digest(F.col("text")),
                "entities": _detect_entities(F.col("text")),
            }
        )
        .filter(F.size("entities") > 0)
    )
    term_spans = _find_revealing_term_spans(texts, pii_texts, policy)
    with_term_spans = pii_texts.join(term_spans, "digest", "left")
    spans_by_digest = store(
        with_term_spans.select("digest", _all_spans().alias("spans"))
    )

    join_key = unique_column_name(docs, "digest")
    spans_column = unique_column_name(docs, f"found_{output}")
    is_candidate = _may_contain_pii(docs[text_column])
    candidates_with_spans = (
        docs.filter(is_candidate)
        .withColumn(join_key, _digest(docs[text_column]))
        .join(spans_by_digest.toDF(join_key, spans_column), join_key, "left")
        .withColumn(output, F.coalesce(spans_column, empty_spans()))
        .drop(join_key, spans_column)
    )
    # Most texts do not match the prefilter, so they bypass the join to avoid a shuffle.
    return candidates_with_spans.union(
        docs.filter(~is_candidate).withColumn(output, empty_spans())
    )


def redact_personal_data(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Mask all detected spans, preserving all rows, null texts and other columns."""
    spans_column = unique_column_name(docs, "spans")
    with_spans = find_personal_data(
        docs, policy, text_column=text_column, output=spans_column
    )
    return with_spans.withColumn(
        text_column, replace_spans(with_spans[text_column], F.col(spans_column))
    ).drop(spans_column)


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _may_contain_pii(text: Column) -> Column:
    combined_pattern = "|".join(detector.clue for detector in DETECTORS.values())
    return F.coalesce(
        text.rlike(PREFILTER_PATTERN) & text.rlike(combined_pattern), F.lit(False)
    )


def _detect_entities(text: Column) -> Column:
    """Return each entity's ``start``, ``end``, ``value`` and ``kind``, sorted by kind and start."""

    def detect_kind(kind: str, detector: EntityDetector) -> Column:
        valid_matches = F.filter(
            find_matches(text, detector.pattern),
            lambda m: detector.is_valid(m["value"]),
        )
        entities = F.transform(
            valid_matches, lambda match: match.withField("kind", F.lit(kind))
        )
        return F.when(text.rlike(detector.clue), entities).otherwise(F.array())

    return F.concat(
        *(detect_kind(kind, detector) for kind, detector in DETECTORS.items())
    )


def _explode_distinct_terms(text_column: str) -> Column:
    terms = F.transform(
        F.regexp_extract_all(text_column, F.lit(TERM_PATTERN), 0),
        lambda term: F.lower(term),
    )
    return F.explode(F.array_distinct(terms)).alias("term")


def _find_entity_mentions(pii_texts: DataFrame, num_docs: int) -> DataFrame:
    """Return each entity mention with its offsets, ``subject`` key and document frequency.

    Disclosure depends only on where an entity occurs. Entities that always co-occur, as in a
    duplicated contact list, therefore share one subject key and are joined to the terms only once.
    """
    entity_values = F.array_distinct(
        F.transform("entities", lambda entity: F.lower(entity["value"]))
    )
    text_entities = pii_texts.select(
        "digest", "copies", F.explode(entity_values).alias("entity")
    )
    subjects = store(
        text_entities.groupBy("entity")
        .agg(
            F.sum("copies").alias("subject_docs"),
            F.bit_xor(F.xxhash64("digest")).alias("subject"),
        )
        .filter(F.col("subject_docs") < num_docs)
    )
    mentions = pii_texts.select("digest", F.inline("entities")).withColumn(
        "entity", F.lower("value")
    )
    return mentions.join(subjects, "entity").drop("value", "kind")


def _find_term_occurrences(pii_texts: DataFrame) -> DataFrame:
    """Return the ``match`` of every term occurrence outside the entity spans."""
    masked_text = replace_spans(F.col("text"), _entity_spans(), keep_length=True)
    match = F.explode(
        let(masked_text, lambda text: find_matches(text, TERM_PATTERN))
    ).alias("match")
    return pii_texts.select("digest", match).withColumn("term", F.lower("match.value"))


def _compute_proximity_weights(
    mentions: DataFrame, occurrences: DataFrame, policy: DisclosurePolicy, num_docs: int
) -> DataFrame:
    """Compute a ``weight`` of at most 1 from the minimum term-to-subject distance in each text."""
    # Beyond this distance, even a unique term paired with a unique entity is below the threshold.
    max_distance = math.ceil(
        policy.near * (1 + (1 - policy.threshold) * math.log2(max(num_docs, 1)))
    )
    start = F.col("start")
    end = F.col("end")
    match = F.col("match")

    def explode_bins(lower: Column, upper: Column) -> Column:
        return F.explode(
            F.sequence(F.floor(lower / max_distance), F.floor(upper / max_distance))
        )

    distance = F.greatest(
        start - match["end"], match["start"] - end, F.lit(policy.near)
    )
    nearby_terms = (
        mentions.withColumn(
            "cell", explode_bins(start - max_distance, end + max_distance)
        )
        .join(
            occurrences.withColumn("cell", explode_bins(match.start, match.end)),
            ["digest", "cell"],
        )
        .select(
            "digest",
            "subject",
            "term",
            F.pow(0.5, distance / policy.near - 1).alias("weight"),
        )
    )
    entity_terms = mentions.select(
        "digest", "subject", _explode_distinct_terms("entity"), F.lit(1.0)
    )
    max_weight = F.max("weight").alias("weight")
    return (
        nearby_terms.union(entity_terms)
        .groupBy("digest", "subject", "term")
        .agg(max_weight)
    )


def _find_revealing_term_spans(
    texts: DataFrame, pii_texts: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """For each text containing PII, return the spans of terms that disclose one of its entities."""
    num_docs = texts.count()

    def meets_threshold(joint_docs: Column, term_docs: Column) -> Column:
        information_content = F.log(num_docs / F.col("subject_docs"))
        return (
            F.log(joint_docs / term_docs) + information_content
            >= policy.threshold * information_content
        )

    doc_frequencies = store(
        texts.select(_explode_distinct_terms("text"))
        .groupBy("term")
        .agg(F.count("*").alias("term_docs"))
    )
    stem = F.substring("term", 1, policy.stem_length).alias("stem")
    stem_frequencies = doc_frequencies.groupBy(stem).agg(
        F.max("term_docs").alias("stem_docs")
    )
    mentions = store(_find_entity_mentions(pii_texts, num_docs))
    text_subjects = materialize(
        mentions.select("digest", "subject", "subject_docs").distinct()
    )

    # Prune pairs whose term is too frequent to ever disclose the subject.
    cooccurrences = store(
        pii_texts.select("digest", "copies", _explode_distinct_terms("text"))
        .join(doc_frequencies, "term")
        .join(text_subjects, "digest")
        .filter(
            meets_threshold(F.least("subject_docs", "term_docs"), F.col("term_docs"))
        )
    )
    occurrences = store(
        _find_term_occurrences(pii_texts).join(
            cooccurrences, ["digest", "term"], "semi"
        )
    )
    proximity_weights = _compute_proximity_weights(
        mentions, occurrences, policy, num_docs
    )
    smoothed_count = F.sum(F.col("copies") * F.col("weight"))
    joint_docs = F.when(F.count("*") >= policy.min_texts, F.sum("copies")).otherwise(
        smoothed_count
    )
    # A stem is at least as frequent as its most frequent term, which upper-bounds its disclosure.
    stem_may_disclose = meets_threshold(
        F.least("subject_docs", "stem_docs"), F.col("stem_docs")
    )
    revealing_terms = (
        cooccurrences.join(proximity_weights, ["digest", "subject", "term"], "left")
        .groupBy("subject", "subject_docs", "term", "term_docs")
        .agg(joint_docs.alias("joint_docs"))
        .filter(meets_threshold(F.col("joint_docs"), F.col("term_docs")))
        .select("*", stem)
        .join(stem_frequencies, "stem")
        .select(
            "subject",
            "term",
            (stem_may_disclose | (F.col("term") == F.col("stem"))).alias("remove"),
        )
    )
    terms_to_mask = materialize(
        cooccurrences.join(revealing_terms, ["subject", "term"])
        .groupBy("digest", "term")
        .agg(F.max("remove").alias("remove"))
    )

    generalised_term = F.concat(
        F.substring("match.value", 1, policy.stem_length), F.lit("*")
    )
    replacement = F.when(F.col("remove"), REDACTED).otherwise(generalised_term)
    term_span = span(F.lit(TERM_KIND), F.col("match"), replacement)
    return (
        occurrences.join(terms_to_mask, ["digest", "term"])
        .groupBy("digest")
        .agg(F.array_sort(F.collect_list(term_span)).alias("term_spans"))
    )


def _entity_spans() -> Column:
    def to_placeholder_span(entity: Column) -> Column:
        placeholder = F.concat(F.lit("["), F.upper(entity["kind"]), F.lit("]"))
        return span(entity["kind"], entity, placeholder)

    return F.transform("entities", to_placeholder_span)


def _all_spans() -> Column:
    return F.concat(_entity_spans(), F.coalesce("term_spans", empty_spans()))
