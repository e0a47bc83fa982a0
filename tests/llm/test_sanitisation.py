"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from ratewright.llm import sanitisation
from ratewright.llm.queries import personal_data_spans
from ratewright.llm.sanitisation import DisclosurePolicy, sanitise
from tests.llm.support import make_docs_df, random_words


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


# Simple, unoptimised regex and validator for each PII type.
REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}
FRAGMENTS = [
    "a@b.c",
    "_x",
    "@",
    ".",
    " ",
    "-",
    "+",
    "1.2.3.4",
    "256",
    "0",
    "4111 1111 1111 1111",
    "+1 (555) 010-0199",
    "😀",
    "\n",
]


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pii_spans_match_reference_and_are_masked(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8))) for _ in range(1500)
    ] + ["0" * 30 + "1.2.3.4"]
    for row in sanitise(make_docs_df(spark, list(enumerate(texts)))).collect():
        text = texts[row.doc_id]
        assert [
            span[:3] for span in row.spans if span.kind != "term"
        ] == reference_pii_spans(text)
        unmasked_chars = [
            char
            for offset, char in enumerate(text)
            if not any(span.start <= offset < span.end for span in row.spans)
        ]
        assert re.sub(r"\[[A-Z]+\]", "", row.text) == "".join(unmasked_chars)


@pytest.mark.parametrize("large", [False, True])
def test_terms_are_generalised_or_redacted_by_disclosure_risk(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(2)
    background_texts = ["please write to us about the springs of the valley"] * 100
    messages = [
        f"{' '.join(random_words(rng, 6))} write to Quixley of Springdale q@example.org"
        for _ in range(6)
    ]
    isolated_mentions = [
        "QUIXLEY was there",
        "a lone Zyxt and z@example.org",
        "the Wibble alone",
    ]
    duplicates = ["Wibble w@example.org" + " of the valley" * 20 + " wibble"] * 8
    texts = messages + isolated_mentions + duplicates + background_texts
    result = [
        row.text
        for row in sanitise(make_docs_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    ]

    # "spr" is a common stem, while "qui" discloses the email address just as the full name does.
    assert result[:6] == [
        text.replace(
            "Quixley of Springdale q@example.org", "[REDACTED] of spr* [EMAIL]"
        )
        for text in messages
    ]
    # Six distinct passages flag a name corpus-wide. One document is insufficient, and duplicates flag it only in those documents.
    assert result[6:9] == [
        "[REDACTED] was there",
        "a lone Zyxt and [EMAIL]",
        "the Wibble alone",
    ]
    assert set(result[9:17]) == {
        "[REDACTED] [EMAIL]" + " of the valley" * 20 + " [REDACTED]"
    }
    assert result[17:] == background_texts


def test_names_are_redacted_regardless_of_position_in_document(spark):
    rng = random.Random(3)
    signature = "with kind regards " * 10
    messages = [
        f"Dear Wibble, {' '.join(random_words(rng, 500))} {signature} w@example.org"
        for _ in range(6)
    ]
    payments = [
        f"{word} 4111 1111 1111 1111 exp 12/27 Quixley" for word in random_words(rng, 2)
    ]
    background_texts = [f"Dear all, exp is short for expiry, {signature}"] * 100
    texts = [*messages, *payments, "the Wibble alone", *background_texts]
    masked = [
        text.replace("w@example.org", "[EMAIL]").replace(
            "4111 1111 1111 1111", "[CARD]"
        )
        for text in texts
    ]
    result = [
        row.text
        for row in sanitise(make_docs_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    ]
    assert result == [re.sub("Wibble|Quixley", "[REDACTED]", text) for text in masked]


@pytest.mark.parametrize("large", [False, True])
def test_term_spans_match_document_cooccurrence_reference(
    spark, request, monkeypatch, large
):
    if large:
        monkeypatch.setattr(sanitisation, "ENTITIES_PER_PART", 1)
        request.getfixturevalue("as_if_large")
    rng = random.Random(4)
    docs = [["filler"] * 40 for _ in range(300)]
    for subnet, n_entity_docs in enumerate([1, 2, 2, 3, 5, 8, 20, 60]):
        entity_docs = rng.sample(docs, n_entity_docs)
        for words in entity_docs:
            words += [f"10.0.{subnet}.{host}" for host in range(1 + subnet % 2)]
        for name in random_words(rng, 30):
            for words in rng.sample(
                entity_docs, rng.randint(1, n_entity_docs)
            ) + rng.sample(docs, rng.randint(0, n_entity_docs)):
                words.append(name)
    texts = [", ".join(rng.sample(words, len(words))) for words in docs]

    inverted_index, risky_doc_terms = defaultdict(set), set()
    for doc_id, words in enumerate(docs):
        for word in words:
            inverted_index[word].add(doc_id)
    for entity_docs in [
        doc_ids for word, doc_ids in inverted_index.items() if not word.isalpha()
    ]:
        prior = len(entity_docs) / (len(docs) + 1)
        for term, doc_ids in inverted_index.items():
            shared_ids = doc_ids & entity_docs
            if len(shared_ids) >= 2 and math.log(
                len(shared_ids) / len(doc_ids) / prior
            ) >= 0.9 * math.log(1 / prior):
                risky_doc_terms |= {(doc_id, term) for doc_id in shared_ids}

    local_only_policy = DisclosurePolicy(min_passages=len(docs) + 1)
    rows = sanitise(
        make_docs_df(spark, list(enumerate(texts))), local_only_policy
    ).collect()
    assert risky_doc_terms and len(rows) == len(texts)
    for row in rows:
        expected = [
            word.span()
            for word in re.finditer("[a-z]+", texts[row.doc_id])
            if (row.doc_id, word[0]) in risky_doc_terms
        ]
        assert [
            (span.start, span.end) for span in row.spans if span.kind == "term"
        ] == expected


def test_address_directory_avoids_cross_join_of_names_and_addresses(spark, monkeypatch):
    pair_counts = []
    original_fn = sanitisation._disclosing_terms
    monkeypatch.setattr(
        sanitisation,
        "_disclosing_terms",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_fn(pairs, *args),
    )
    names = random_words(random.Random(5), 5000)
    entries = [f"{name} 10.0.{i // 256}.{i % 256}" for i, name in enumerate(names)]
    rows = sanitise(
        make_docs_df(spark, enumerate([", ".join(entries), *entries]))
    ).collect()
    assert pair_counts[0] <= 4 * len(names) and len(rows) == 1 + len(names)
    for row in rows:
        assert [span.kind for span in row.spans] == ["term", "ip"] * (
            1 if row.doc_id else len(names)
        )


def test_edge_case_rows_are_not_dropped(spark):
    cases = [
        (1, None, None),
        (2, "", ""),
        (None, "a@b.org", "[EMAIL]"),
        (3, "twice 10.0.0.1", "twice [IP]"),
        (3, "twice 10.0.0.1", "twice [IP]"),
        (3, "same id, other text", "same id, other text"),
        (
            4,
            "x" * 300_000 + " " + "1 " * 100_000 + "c@d.org",
            "x" * 300_000 + " " + "1 " * 100_000 + "[EMAIL]",
        ),
        (5, "e@f" + ".g" * 50_000, "[EMAIL]"),
        (6, "h@i.org, " * 3000, "[EMAIL], " * 3000),
    ]
    result = sanitise(
        make_docs_df(spark, [case[:2] for case in cases], "row", "found_spans", "spans")
    )
    assert result.columns == ["doc_id", "text", "row", "found_spans", "spans"]
    assert Counter((row.doc_id, row.text) for row in result.collect()) == Counter(
        case[::2] for case in cases
    )
    assert sanitise(make_docs_df(spark, [])).isEmpty()


def test_personal_data_spans_query_on_sample(spark, sample_dir, sample_texts):
    rows = personal_data_spans(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts) and any(
        row.n_term for row in rows
    )
    for row in rows:
        spans = reference_pii_spans(sample_texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("term")
        ] == formatted_spans
        assert spans or not row.spans
