"""Test PII detection against reference regexes and quasi-identifiers against brute-force counts."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from holdfast.llm import queries
from holdfast.llm.pii import DisclosurePolicy, find_personal_data, redact_personal_data
from holdfast.llm.spans import replace_spans
from tests.llm.support import collect_by_key, prose, table


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    products = (
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(sum(divmod(product, 10)) for product in products) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def entities(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def brute_force_spans(texts):
    """Return each text's PII spans under the default policy by counting every term-entity pair."""
    entity_spans = [entities(text) for text in texts]
    entity_sets = [
        {text[a:b].lower() for _, a, b in spans}
        for text, spans in zip(texts, entity_spans)
    ]
    matches = [list(re.finditer(r"[^\W_]+", text or "")) for text in texts]
    term_sets = [{match[0].lower() for match in doc_matches} for doc_matches in matches]
    doc_frequency = Counter(term for doc_terms in term_sets for term in doc_terms)

    def proximity_weight(row, term, entity):
        distance = min(
            max(a - match.end(), match.start() - b)
            for _, a, b in entity_spans[row]
            for match in matches[row]
            if (texts[row][a:b].lower(), match[0].lower()) == (entity, term)
        )
        return min(1, 2 ** (1 - distance / 30))

    def is_quasi_identifier(term, entity):
        entity_rows = [
            row
            for row, doc_entities in enumerate(entity_sets)
            if entity in doc_entities
        ]
        joint_rows = [row for row in entity_rows if term in term_sets[row]]
        is_repeated = len({texts[row] for row in joint_rows}) >= 2
        joint_count = sum(
            1 if is_repeated else proximity_weight(row, term, entity)
            for row in joint_rows
        )
        prior = len(entity_rows) / len(texts)
        posterior = joint_count / doc_frequency[term]
        return (
            posterior > 0
            and prior < 1
            and math.log(posterior / prior) >= -0.8 * math.log(prior)
        )

    return [
        spans
        + [
            ("term", *match.span())
            for match in doc_matches
            if not any(a < match.end() and match.start() < b for _, a, b in spans)
            and any(
                is_quasi_identifier(match[0].lower(), entity) for entity in doc_entities
            )
        ]
        for spans, doc_entities, doc_matches in zip(entity_spans, entity_sets, matches)
    ]


def test_entities_match_reference_regexes_on_adversarial_text(frame):
    rng = random.Random(3)
    # Fragments of synthetic addresses and numbers.
    parts = [
        *"@.-+ (_😀é\n0",
        "a",
        "b.c",
        "x@y.z",
        "1.2.3.4",
        "256.",
        "007",
        "4111 1111 1111 1111",
    ]
    parts += ["+1 (555) 010-9999", "4222222222222"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(1200)]
    texts += [None, "", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "é 10.0.0.1;" * 20_000]
    rows = [(doc_id, text, "mine", 1) for doc_id, text in enumerate(texts)]
    # Long runs that would make the naive regexes overflow the stack or take quadratic time.
    rows.append((-1, "7" * 200_000 + "@ 1.1 a@b" + ".c" * 50_000, None, None))
    schema = "doc_id long, text string, digest string, spans int"
    actual = collect_by_key(find_personal_data(frame(rows, schema)))

    def get_entity_spans(doc_id):
        return [
            tuple(s.values())[:3]
            for s in actual[doc_id]["spans"]
            if s["kind"] != "term"
        ]

    assert [get_entity_spans(doc_id) for doc_id in range(len(texts))] == [
        entities(text) for text in texts
    ]
    assert get_entity_spans(-1) == [("email", 200_006, 300_009)]
    assert actual[0]["digest"] == "mine"


def test_generalises_or_redacts_quasi_identifiers_and_preserves_clean_texts(frame):
    rng = random.Random(4)
    clean = [f"the station {prose(rng, 20)}" for _ in range(200)] + [
        None,
        "",
        "Zyxwarth alone",
    ]
    # A fictional person: the surname has a rare prefix and the village name has a common one.
    redactions = {
        "the Zyxwarth zw@example.org Stanmoor": "the [REDACTED] [EMAIL] Sta*",
        "😀 STANMOOR, zyxwarth: ZW@example.org once": "😀 STA*, [REDACTED]: [EMAIL] [REDACTED]",
        "Quillon +4222222222222 the 10.0.0.1": "[REDACTED] [PHONE] the [IP]",
    }
    texts = [*clean, *redactions, *redactions]
    rows = [(None, text, 5) for text in texts]
    result = redact_personal_data(frame(rows, "doc_id long, text string, spans int"))
    expected = [(None, redactions.get(text, text), 5) for text in texts]
    assert Counter(map(tuple, result.collect())) == Counter(expected)


def test_redacts_names_linked_to_entities_but_keeps_unrelated_rare_words(frame):
    rng, filler = random.Random(5), " the" * 50
    clean = [f"write to the {prose(rng, 20)}" for _ in range(200)]
    # Fictional names that appear next to an address, inside it, or far from it but in two texts.
    redactions = {
        f"write to Brixholm b@a.test{filler} quagga": f"write to [REDACTED] [EMAIL]{filler} quagga",
        f"Ulvane{filler} +1 555 010 9999 Ulvane": f"[REDACTED]{filler} [PHONE] [REDACTED]",
        f"Jorquist{filler} jorquist@c.test": f"[REDACTED]{filler} [EMAIL]",
        f"Wexcombe{filler} w@d.test": f"[REDACTED]{filler} [EMAIL]",
        f"w@d.test{filler} Wexcombe": f"[EMAIL]{filler} [REDACTED]",
    }
    texts = [*clean, *redactions]
    actual = collect_by_key(redact_personal_data(frame(enumerate(texts))))
    assert [actual[doc_id]["text"] for doc_id in range(len(texts))] == [
        *clean,
        *redactions.values(),
    ]


def test_replace_spans_fully_covers_overlapping_spans(spark):
    spans = F.expr(
        "transform(array(array(4, 8), array(1, 6), array(2, 3), array(8, 9)), "
        "s -> named_struct('start', s[0], 'end', s[1], 'replacement', concat('<', s[0], '>')))"
    )
    text = F.lit("é123456789")
    blanked = replace_spans(text, spans, keep_length=True)
    row = spark.range(1).select(replace_spans(text, spans), blanked).first()
    assert tuple(row) == ("é<1><8>9", "é        9")


def test_rejects_invalid_disclosure_threshold():
    with pytest.raises(ValueError, match="threshold"):
        DisclosurePolicy(threshold=0)


def test_sample_corpus_matches_brute_force(spark, small_source):
    docs = table(small_source, "documents")
    actual = collect_by_key(queries.personal_data_report(spark, small_source))
    for doc, spans in zip(
        docs, brute_force_spans([doc["text"] for doc in docs]), strict=True
    ):
        row, span_strings = actual.pop(doc["doc_id"]), [
            ":".join(map(str, span)) for span in spans
        ]
        entity_spans = ",".join(
            span for span in span_strings if not span.startswith("term")
        )
        assert row["spans"] == ",".join(span_strings)
        assert row["base_sha256"] == hashlib.sha256(entity_spans.encode()).hexdigest()
        assert all(row[f"n_{kind}"] == entity_spans.count(kind) for kind in PATTERNS)
    assert not actual
