"""Test PII detection against reference regexes, and term redaction on hand-computed cases. All PII here is synthetic."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product

import pytest

from halfstar.llm.jobs import personal_data_report
from halfstar.llm.privacy import DisclosureConfig, sanitise
from tests.llm.corpora import (
    assert_preserves_columns,
    documents,
    make_edge_case_documents,
    make_random_text,
    spelled,
    read_table_rows,
    write_corpus,
)
from tests.support import assert_same_rows

pytestmark = pytest.mark.side_by_side


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    digits = extract_digits(match)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def assert_report_matches_patterns(spark, data_dir):
    expected = []
    for doc_id, text in read_table_rows(data_dir):
        spans_by_kind = [
            (
                [
                    f"{kind}:{m.start()}:{m.end()}"
                    for m in re.finditer(pattern, text)
                    if is_valid(m[0])
                ]
                if re.search("[0-9@]", text or "")
                else []
            )
            for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        ]
        serialized_spans = ",".join(span for spans in spans_by_kind for span in spans)
        expected.append(
            (
                doc_id,
                *map(len, spans_by_kind),
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    entity_spans_expr = "regexp_replace(spans, ',(generalised|removed):.*', '')"
    assert_same_rows(
        personal_data_report(spark, data_dir).selectExpr(
            "* EXCEPT (spans)", entity_spans_expr
        ),
        expected,
    )
    assert all(sum(row[kind] for row in expected) for kind in (1, 2, 3, 4))


def test_report_matches_patterns_on_typical_documents(spark, medium_data):
    assert_report_matches_patterns(spark, medium_data)


def test_report_matches_patterns_on_concatenated_fragments_and_edge_cases(
    spark, tmp_path
):
    rng = random.Random(0)
    fragments = [
        *"@.. -+(_é😀1",
        "a@b.c",
        "1.2",
        "255",
        "256",
        "0000000000007",
        "4111 1111-1111 1111",
        "+1 (555) 0100 22",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=30))) for doc_id in range(600)]
    rows += [
        (None, rows[1][1]),
        rows[2],
        (3, rows[4][1]),
        (700, "1 " * 200_000),
        (701, "x@a" + ".b" * 100_000),
    ]
    assert_report_matches_patterns(
        spark, write_corpus(tmp_path, documents=rows + make_edge_case_documents())
    )


def test_redacts_overlapping_and_numerous_entities(spark):
    cases = {
        "﻿😀 ann@example.com, 10.0.0.1 or 10.0.0.256": "﻿😀 [EMAIL], [IP] or 10.0.0.256",
        "root@10.0.0.1": "[EMAIL]",
        "+1 555 010 0199x@example.com.": "[PHONE][EMAIL].",
        "x" * 300_000 + " @": "x" * 300_000 + " @",
        "é10.0.0.2" * 30_000: "é[IP]" * 30_000,
        "": "",
        None: None,
    }
    sanitised_df = sanitise(documents(spark, list(enumerate(cases))))
    assert_same_rows(
        sanitised_df.select("doc_id", "text"), list(enumerate(cases.values()))
    )


@pytest.mark.parametrize("session", ["roomy", "cramped"])
def test_removes_or_generalises_terms_by_disclosure_risk(sessions, session):
    # The email address is in 4 of 400 documents, so its information content is ln 100. "Quillon" occurs only in those
    # and discloses all of it; "oboist" and "Zell" occur in 8 and disclose 1 - ln 2 / ln 100 = 0.85; "the" discloses nothing.
    person = "the oboist Quillon, Zell: quillon@example.com"
    rows = [
        (
            i,
            f"{make_random_text(i, 1)} {person} {make_random_text(i + 500, 20)} QUILLON",
        )
        for i in range(4)
    ]
    expected = [
        (
            i,
            f"{make_random_text(i, 1)} the musician , [TERM]: [EMAIL] {make_random_text(i + 500, 20)} ",
        )
        for i in range(4)
    ]
    unchanged_rows = [
        (i, f"the {'oboist in Zell' if i < 8 else 'rest'} {make_random_text(i, 5)}")
        for i in range(4, 370)
    ]
    rows += unchanged_rows + [(i, "Copied Wording 10.0.0.9") for i in range(370, 400)]
    expected += unchanged_rows + [(i, "Copied Wording [IP]") for i in range(370, 400)]
    sanitised_df = sanitise(
        documents(sessions[session], rows),
        DisclosureConfig(broader_terms={"oboist": "musician"}),
    )
    assert_same_rows(sanitised_df.select("doc_id", "text"), expected)
    kinds = sanitised_df.where("doc_id = 0").selectExpr("spans.kind").first()[0]
    assert kinds == ["generalised", "removed", "generalised", "email", "removed"]


@pytest.mark.parametrize("beside", [0, 3, 5])
def test_removes_term_regardless_of_distance_to_entity(spark, beside):
    bodies = [make_random_text(i, 2 if i < beside else 40) for i in range(6)]
    filler_rows = [(i, "nothing") for i in range(6, 200)]
    rows = [(i, f"Quillon\n{body} ann@example.com") for i, body in enumerate(bodies)]
    expected = [(i, f"\n{body} [EMAIL]") for i, body in enumerate(bodies)]
    assert_same_rows(
        sanitise(documents(spark, rows + filler_rows)).select("doc_id", "text"),
        expected + filler_rows,
    )


def test_removes_term_despite_intervening_entity(spark):
    rows = [
        (i, f"Quillon 10.0.1.{i} {make_random_text(i, 1)} 10.0.0.1") for i in range(3)
    ] + [(3, "nothing")]
    expected = [(i, f" [IP] {make_random_text(i, 1)} [IP]") for i in range(3)] + [
        (3, "nothing")
    ]
    assert_same_rows(
        sanitise(documents(spark, rows)).select("doc_id", "text"), expected
    )


@pytest.mark.parametrize("session", ["roomy", "cramped"])
def test_redacted_terms_match_brute_force_cooccurrence_counts(sessions, session):
    rng, rows = random.Random(0), []
    for i in range(500):
        people = [
            person for person in range(12) if rng.random() < 0.3 / (1 + person) ** 1.5
        ]
        names = [
            make_random_text(1000 + person, 1)
            for person in range(12)
            if rng.random() < (0.9 if person in people else 0.01)
        ]
        addresses = [
            f"10.0.{network}.{person}"
            for person in people
            for network in range(1 + person % 2)
        ]
        rows.append(
            (
                i if i % 50 else None,
                " , ".join([*names, make_random_text(i, 30, 2000), *addresses]),
            )
        )
    rows += rows[:40]
    parsed_docs = [
        (set(re.findall(r"[0-9.]+", text)), set(re.findall("[a-zé]+", text)))
        for _, text in rows
    ]
    doc_freq = Counter(
        item for entities, terms in parsed_docs for item in entities | terms
    )
    pair_counts, deduped_pair_counts = (
        Counter(pair for doc in subset for pair in product(*doc))
        for subset in (parsed_docs, parsed_docs[:500])
    )

    def disclosure_risk(entity, term):
        pmi = math.log(
            pair_counts[entity, term] * len(rows) / (doc_freq[entity] * doc_freq[term])
        )
        return (
            pmi / math.log(len(rows) / doc_freq[entity])
            if deduped_pair_counts[entity, term] >= 3
            else 0
        )

    expected = [
        (doc_id, "removed" if max_risk >= 0.95 else "generalised", *match.span())
        for (doc_id, text), (entities, _) in zip(rows, parsed_docs, strict=True)
        for match in re.finditer("[a-zé]+", text)
        if (
            max_risk := max(
                (disclosure_risk(entity, match[0]) for entity in entities), default=0
            )
        )
        >= 0.8
    ]
    spans_df = sanitise(documents(sessions[session], rows)).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert_same_rows(spans_df.where("kind != 'ip'").drop("replacement"), expected)
    assert {kind for _, kind, *_ in expected} == {"removed", "generalised"}


@pytest.mark.parametrize(("holders", "left"), [(2, "Quillon"), (3, "")])
def test_each_document_sharing_a_passage_counts_towards_min_support(
    spark, holders, left
):
    filler_rows = [(i, f"Invoice {i}") for i in range(holders, 50)]
    rows = [(i, f"Invoice {i}: Quillon, ann@example.com") for i in range(holders)]
    expected = [(i, f"Invoice {i}: {left}, [EMAIL]") for i in range(holders)]
    assert_same_rows(
        sanitise(documents(spark, rows + filler_rows)).select("doc_id", "text"),
        expected + filler_rows,
    )


@pytest.mark.parametrize("session", ["roomy", "cramped"])
def test_removes_all_names_from_overlapping_and_duplicate_address_lists(
    sessions, session
):
    rng = random.Random(0)
    address_lists = [
        [person for person in range(500) if rng.random() < 0.7] for _ in range(20)
    ]
    address_lists += address_lists[:2]
    filler_rows = [(i, "nothing") for i in range(100, 200)]
    rows = [
        (i, " ".join(f"{spelled(n)} 10.0.{n // 99}.{n % 99}" for n in people))
        for i, people in enumerate(address_lists)
    ]
    expected = [
        (i, " ".join([" [IP]"] * len(people))) for i, people in enumerate(address_lists)
    ]
    assert_same_rows(
        sanitise(documents(sessions[session], rows + filler_rows)).select(
            "doc_id", "text"
        ),
        expected + filler_rows,
    )


def test_keeps_terms_when_entity_occurs_in_every_document(spark):
    rows = [(i, f"{make_random_text(i, 2)} contact us@example.com") for i in range(5)]
    assert (
        sanitise(documents(spark, rows)).where("text LIKE '%contact [EMAIL]'").count()
        == 5
    )


def test_preserves_extra_columns(spark):
    rows = [(i, f"{make_random_text(i, 2)} Quillon 10.0.0.1") for i in range(3)] + [
        (3, "nothing")
    ]
    assert_preserves_columns(sanitise, documents(spark, rows), "spans")
