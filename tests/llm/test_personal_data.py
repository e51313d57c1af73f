"""Test PII detection against reference regexes and disclosing-term detection on synthetic corpora.

All addresses, numbers and names in this module are fictional.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, create_df, generate_text, records
from tricorn.llm import queries
from tricorn.llm.personal_data import (
    DisclosurePolicy,
    find_disclosing_terms,
    find_personal_data,
    sanitise,
)
from tricorn.plans import scratch

# A simple greedy regex for each identifier kind.
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CLEAN_DOCS = [
    (100 + n, f"write to the quarter or see {generate_text(n, 8)}") for n in range(40)
]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
        return 13 <= len(digits) <= 19 and sum(digits[::-2] + doubled) % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text):
    matches = (
        (kind, m)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def get_identifier_spans(row):
    return [
        (s["kind"], s["start"], s["end"])
        for s in row["spans"]
        if s["kind"] in REFERENCE_PATTERNS
    ]


def sanitise_texts(spark, rows, policy=DisclosurePolicy(), everyday=""):
    """Return the texts of ``rows``, sanitised alongside clean documents with ``everyday`` appended."""
    clean_rows = [(doc_id, f"{text} {everyday}") for doc_id, text in CLEAN_DOCS]
    result = records(sanitise(create_df(spark, [*rows, *clean_rows]), policy))
    texts_by_id = {row["doc_id"]: row["text"] for row in result}
    assert all(texts_by_id[doc_id] == text for doc_id, text in clean_rows)
    return [texts_by_id[doc_id] for doc_id, _ in rows]


def test_query_matches_reference_and_does_not_flag_clean_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    result_df = queries.personal_data_spans(spark, str(data_dir))
    rows_by_id = {row["doc_id"]: row for row in records(result_df)}
    assert sum("term" in row["spans"] for row in rows_by_id.values()) >= 10
    for doc_id, text in support.read_table_rows(
        data_dir, "documents", "doc_id", "text"
    ):
        row, spans = rows_by_id.pop(doc_id), reference_spans(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            row["base_sha256"] == hashlib.sha256(serialised_spans.encode()).hexdigest()
        )
        assert row["spans"].startswith(serialised_spans) and bool(row["spans"]) == bool(
            spans
        )
        assert all(
            row[f"n_{kind}"] == serialised_spans.count(kind)
            for kind in REFERENCE_PATTERNS
        )
    assert not rows_by_id and not re.search(
        "Python|Arrow|Pandas", support.get_executed_plan(result_df)
    )


def test_random_and_edge_case_texts_match_reference_patterns(cramped):
    fragments = [
        *"@@...  -+_()%aZ9012😀é\n",
        "255",
        "256",
        "0007",
        "1.2.",
        "a@b.c",
        "+1 202 555 0100",
    ]
    fragments += ["4111111111111111", "4111 1111-1111 1111", "99999999999"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS[:-1], "a@b.c_d@e.f", "1.2.3.4.5.6.7.8"]
    texts += ["999.1.2.3.4", "0" * 30 + "1.2.3.4"]
    rows = [*enumerate(texts), (None, "a@b.c"), (1, texts[1])]
    docs_df = create_df(cramped, rows)
    actual = records(
        find_personal_data(support.with_conflicting_columns(docs_df, "spans"))
    )
    assert len(actual) == len(rows) and support.preserves_conflicting_columns(actual)
    assert {kind for row in actual for kind, _, _ in get_identifier_spans(row)} == set(
        REFERENCE_PATTERNS
    )
    for row in actual:
        assert get_identifier_spans(row) == reference_spans(row["text"]), row["text"]


def test_very_long_runs_and_many_mentions_take_linear_time(spark):
    long_runs = [
        "x" * 400_000 + " @",
        "7" * 400_000 + ".",
        "1 " * 200_000,
        "+1" + "(" * 400_000,
    ]
    many_emails = "".join(f"é user{n}@example.org " for n in range(10_000))
    rows = list(enumerate([*long_runs, "a@b" + ".c" * 200_000, many_emails]))
    assert sanitise_texts(spark, rows, everyday="é") == [
        *long_runs,
        "<EMAIL>",
        "é <EMAIL> " * 10_000,
    ]


def test_disclosing_terms_are_generalised_or_redacted(cramped):
    rows = [
        (n, f"{n}: write to Quaxley Zorvath, qz@example.org") for n in range(10, 60)
    ]
    rows.append((1, "see ZORVATH"))
    texts = sanitise_texts(cramped, rows, DisclosurePolicy(threshold=0.9))
    assert texts[0] == "10: write to qua* <REDACTED>, <EMAIL>"
    assert texts[-1] == "see <REDACTED>"


def test_recurring_names_are_redacted_at_any_distance_from_identifier(spark):
    body = "write to the quarter or see " * 20
    cases = {
        f"Zorvath {body}or a@example.org": f"<REDACTED> {body}or <EMAIL>",
        f"Zorvath {body}to a@example.org": f"<REDACTED> {body}to <EMAIL>",
        "Xyplim or 10.0.0.2": "<REDACTED> or <IP>",
        "Xyplim to 10.0.0.2": "<REDACTED> to <IP>",
        f"Xyplim {body}10.0.0.2": f"<REDACTED> {body}<IP>",
    }
    assert sanitise_texts(spark, list(enumerate(cases))) == list(cases.values())


def reference_disclosure(texts, max_distance):
    """Return the maximum fraction of any address's information that each ungeneralised term reveals."""
    terms_by_text = {text: set(re.findall(r"\w+", text)) for text in texts}
    doc_freq = Counter(term for text in texts for term in terms_by_text[text])
    entities, scores = defaultdict(set), Counter()
    for address in {word for text in texts for word in text.split() if "@" in word}:
        entities[tuple(text for text in texts if address in text.split())].add(address)
    for entity_texts, addresses in entities.items():
        prior = len(entity_texts) / len(texts)
        proximity = defaultdict(Counter)
        for text in entity_texts:
            for mention in (m for m in re.finditer(r"\S+", text) if m[0] in addresses):
                mention_start, mention_end = mention.span()
                for word in re.finditer(r"\w+", text):
                    if (
                        mention_start - max_distance <= word.start()
                        and word.end() <= mention_end + max_distance
                    ):
                        distance = max(
                            mention_start - word.end(), word.start() - mention_end, 0
                        )
                        proximity[word[0]] |= {text: 1 - (distance / max_distance) ** 2}
        for term in set().union(*(terms_by_text[text] for text in entity_texts)):
            cooccurrences = [
                text for text in entity_texts if term in terms_by_text[text]
            ]
            coincidence_prob = (
                1 - proximity[term].total() / len(set(entity_texts))
            ) * prior ** (len(set(cooccurrences)) - 1)
            posterior = (1 - coincidence_prob) * len(cooccurrences) / doc_freq[
                term
            ] + coincidence_prob * prior
            scores |= {term: math.log(posterior / prior) / math.log(1 / prior)}
    return scores


def test_term_spans_match_document_level_reference_scores(cramped):
    rng, texts = random.Random(1), []
    for _ in range(150):
        person_ids = rng.sample(range(70), rng.randrange(4))
        names = [f"name{n}" for n in person_ids if rng.random() < 0.8]
        words = [f"word{rng.randrange(900)}" for _ in range(15)]
        addresses = [
            f"name{n}@{host}.example" for n in person_ids for host in "ab"[: 1 + n % 2]
        ]
        texts += [" ".join(names + words + addresses + words[:2])] * rng.choice(
            [1, 1, 1, 3]
        )
    expected = {
        term: score
        for term, score in reference_disclosure(texts, 60).items()
        if score >= 0.9
    }
    assert {term[:4] for term in expected} == {"name", "word"}
    docs_df = create_df(cramped, enumerate(texts))
    policy = DisclosurePolicy(threshold=0.9, reach=60)
    terms_df = (
        find_disclosing_terms(docs_df, policy).where("term NOT LIKE '%*'").drop("n_t")
    )
    assert dict(terms_df.collect()) == pytest.approx(expected)
    for row in records(find_personal_data(docs_df, policy)):
        flagged_terms = [
            row["text"][s["start"] : s["end"]]
            for s in row["spans"]
            if s["kind"] == "term"
        ]
        assert flagged_terms == [
            word for word in row["text"].split() if word in expected
        ]


def test_single_cooccurrence_counts_near_unique_identifier_and_duplicates_add_no_evidence(
    spark,
):
    body = "write to the quarter or see " * 6
    cases = [
        ("write to Plimsy or 10.0.0.2", "write to pli* or <IP>"),
        (f"Vexnor {body}vexnor@example.org", f"<REDACTED> {body}<EMAIL>"),
        (f"Brixomab {body}10.0.0.3", f"Brixomab {body}<IP>"),
        *[(f"Zorvath {body}10.0.0.1", f"Zorvath {body}<IP>")] * 5,
    ]
    texts, expected = zip(*cases)
    assert sanitise_texts(spark, list(enumerate(texts)), everyday="plinth") == list(
        expected
    )


def test_document_with_many_entities_avoids_quadratic_intermediate_tables(
    spark, monkeypatch
):
    original_write, row_counts = scratch._write, []

    def write_and_count_rows(df):
        written_df, release = original_write(df)
        row_counts.append(written_df.count())
        return written_df, release

    monkeypatch.setattr(scratch, "_write", write_and_count_rows)
    pages = [
        f"name{n} {'or see ' * 30}user{n}@example.org {'or see ' * 30}"
        for n in range(1000)
    ]
    terms_df = find_disclosing_terms(
        create_df(spark, enumerate([*pages, " ".join(pages)]))
    )
    assert (
        terms_df.where("term LIKE 'name%'").count() == 1000 and max(row_counts) < 20_000
    )


def test_sanitise_modifies_only_text_column(spark):
    docs_df = support.with_conflicting_columns(
        create_df(spark, [(1, "a@b.c")]), "spans"
    )
    [row] = records(sanitise(docs_df))
    assert row == records(docs_df)[0] | {"text": "<EMAIL>"}


def test_masks_protected_phrases_and_overlapping_identifiers(spark):
    rows = [(1, "see Dr. Ébert or brixomab"), (2, "brixomab to DR. éBERT")]
    rows += [
        (3, "Dr. Éberts"),
        (4, None),
        (5, "+4222222222222 or 10.0.0.1@example.org"),
    ]
    rows += [
        (6, "10.0.0.7 4111111111111111"),
        (7, "+1 (202) 555-0100 4111111111111111"),
    ]
    assert sanitise_texts(spark, rows, DisclosurePolicy(protected=("dr. ébert",))) == [
        "see <ENTITY> or <REDACTED>",
        "<REDACTED> to <ENTITY>",
        "Dr. Éberts",
        None,
        "<PHONE> or <IP><EMAIL>",
        "<IP><NUMBER>",
        "<NUMBER><NUMBER>",
    ]


def test_masks_identifiers_adjacent_to_digits_and_preserves_non_pii_numbers(spark):
    cases = {
        "card 4111 1111 1111 1111 12/25": "card <NUMBER>/25",
        "item 7 4111-1111-1111-1111": "item <NUMBER>",
        "3782 822463 10005 4111 1111 1111 1111": "<NUMBER>",
        "call +1 (202) 555-0100 192.0.2.17": "call <NUMBER><IP>",
        "ring +44 20 7946 0958. 20240 more": "ring <NUMBER>. 20240 more",
    }
    non_pii_numbers = [
        " ".join(map(str, range(1950, 2030))),
        "4111 1111 1111 1112 12",
        "+" + "7" * 20,
    ]
    cases |= dict(zip(non_pii_numbers, non_pii_numbers))
    common_words = "card item call ring more 25 20240"
    assert sanitise_texts(spark, list(enumerate(cases)), everyday=common_words) == list(
        cases.values()
    )


def test_sanitise_handles_empty_input(spark):
    assert not records(sanitise(create_df(spark, [])))
