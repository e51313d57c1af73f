"""Detect licence statements in documents by sentence matching.

Based on German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification
of Source Code Files", 2010. The scan runs in a single pass inside the JVM, without a shuffle.

Each document is encoded as a marker string: an ``<id>`` marker per legal sentence, and a newline
wherever enough other text intervenes to start a new *notice*. Rules then rewrite sequences of
markers to ``[expression]``.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tricorn.llm import spdx
from tricorn.llm.columns import let, text_or_empty, with_struct_fields
from tricorn.llm.licence_rules import (
    CATEGORIES,
    CUE_WORDS,
    EQUIVALENT_PHRASES,
    ADDITIONAL_LICENCE_PATTERNS,
    LEGAL_WORDS,
    RULES,
    SENTENCE_PATTERNS,
    TAG_ONLY_LICENCES,
    UNKNOWN,
    LicenceRule,
)

_SPDX_TAG_PATTERN = "spdx-licen[cs]e-identifier:"

# Matches a metadata line such as ``License: MIT``, ``"license": "MIT"`` or ``@license MIT``.
_LICENCE_FIELD_PATTERN = (
    r"(?md)^[^\p{L}\p{N}\n]*+(?:(?<=@)licen[cs]e |licen[cs]e[\x22']? *+[:=])[^\n]*"
)

# A sentence ends at ".", "!" or "?" before whitespace (except in "v. 2"), or a line without words.
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)\s|\n[^\p{L}\p{N}\n]*+\n"

_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"

# A gap of at least this many characters of non-legal text starts a new notice.
MAX_NOTICE_GAP = 400


def scan_licences(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
    legal_words: Sequence[str] = LEGAL_WORDS,
    cue_words: Sequence[str] = CUE_WORDS,
) -> DataFrame:
    """Add ``sentence_ids``, ``licences``, SPDX ``expression`` and ``category`` columns.

    Sentences containing one of the ``legal_words`` are normalised and mapped to the ids of the
    matching ``sentence_patterns``, or to ``unknown``. Sentences with only ``cue_words`` are skipped
    unless they match a pattern. The ``rules`` are then applied in order, each consuming the id
    sequences it matches. An unknown sentence breaks a sequence, so a licence text with an added
    condition is not mistaken for the original. An SPDX tag supplies its own expression, and a
    licence field or URL counts as a grant. "All rights reserved" is overridden by a grant in the
    same notice, but not by one elsewhere in the text.

    ``licences`` is deduplicated and in order of appearance. ``category`` is the category of all
    statements combined with AND; ``unknown`` if there are legal sentences but no statement; and
    ``none`` if there are no legal sentences.

    Each row is classified independently on its full text, so ids may be null or duplicated. Null
    and empty texts get the category ``none``. Input columns named like the four output columns are
    overwritten, and all others pass through. Empty input returns no rows.
    """
    categories = {
        **TAG_ONLY_LICENCES,
        **{rule.licence: rule.category for rule in rules},
    }
    legal_pattern = "|".join(
        r"\s+".join(map(re.escape, word.split(" "))) for word in legal_words
    )

    def has_keyword(text: Column) -> Column:
        keywords = (*legal_words, *cue_words)
        minimal_keywords = [
            word
            for word in keywords
            if not any(w != word and w in word for w in keywords)
        ]
        return reduce(
            operator.or_,
            [_has_phrase(text, word) for word in minimal_keywords],
            F.lit(False),
        )

    def encode_sentence(sentence: Column) -> Column:
        expression = spdx.canonicalize_expression(
            F.regexp_replace(sentence, _SPDX_TAG_PATTERN, ""), categories
        )
        known_markers = let(
            _normalise_sentence(sentence),
            lambda text: _match_known_sentences(text, sentence_patterns),
        )
        is_legal = sentence.rlike(
            rf"(?<![\p{{L}}\p{{N}}])(?:{legal_pattern or '(?!)'})"
        )
        unknown_marker = F.when(is_legal, F.lit(f"<{UNKNOWN}>"))
        markers = (
            F.when(~has_keyword(sentence), None)
            .when(
                sentence.rlike(_SPDX_TAG_PATTERN),
                F.format_string("<spdx>[%s]", expression),
            )
            .otherwise(F.coalesce(known_markers, unknown_marker))
        )
        padding = F.repeat(
            F.lit("~"), F.least(F.length(sentence), F.lit(MAX_NOTICE_GAP))
        )
        return F.coalesce(markers, padding)

    def encode_document(lowercased: Column) -> Column:
        delimited = F.regexp_replace(
            lowercased, rf"{_SPDX_TAG_PATTERN}[^\n]*|{_LICENCE_FIELD_PATTERN}", ". $0. "
        )
        markers = F.array_join(
            F.transform(F.split(delimited, _SENTENCE_END_PATTERN), encode_sentence), ""
        )
        notices = F.replace(
            F.regexp_replace(markers, f"~{{{MAX_NOTICE_GAP},}}", "\n"), F.lit("~")
        )
        return F.when(has_keyword(lowercased), notices).otherwise("")

    def classify(markers: Column) -> Column:
        def build_result(expressions: Column) -> Column:
            sentence_ids = F.regexp_extract_all(markers, F.lit("<([^>]+)>"), 1)
            licence_ids = F.transform(expressions, spdx.licences_in)
            levels = F.transform(
                expressions, lambda expr: spdx.restrictiveness(expr, categories)
            )
            strictest_category = F.get(F.lit(list(CATEGORIES)), F.array_max(levels))
            fallback_category = F.when(markers.contains("<"), UNKNOWN).otherwise("none")
            return F.struct(
                sentence_ids.alias("sentence_ids"),
                F.array_distinct(F.flatten(licence_ids)).alias("licences"),
                spdx.combine_with_and(expressions).alias("expression"),
                F.coalesce(strictest_category, fallback_category).alias("category"),
            )

        expressions = F.when(
            markers.contains("<"), _match_rules(markers, rules)
        ).otherwise(F.array())
        return let(expressions, build_result)

    return with_struct_fields(
        docs, let(let(F.lower(text_or_empty()), encode_document), classify)
    )


def _has_phrase(text: Column, phrase: str) -> Column:
    """Check for ``phrase`` in ``text``, allowing newlines or comment delimiters between words."""
    first, *rest = words = phrase.split(" ")
    if not rest:
        return text.contains(first)
    return text.contains(first) & text.rlike(
        _SEPARATOR_PATTERN.join(map(re.escape, words))
    )


def _normalise_sentence(sentence: Column) -> Column:
    sentence = F.regexp_replace(sentence, r"©|\(c\)", " copyright ")
    sentence = F.replace(sentence, F.lit("licenc"), F.lit("licens"))
    sentence = F.trim(F.regexp_replace(sentence, _SEPARATOR_PATTERN, " "))
    for pattern, replacement in EQUIVALENT_PHRASES.items():
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return sentence


def _match_known_sentences(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return markers for matching patterns and a grant's additional licences, or null if none."""

    def append_additional_licences(markers: Column) -> Column:
        additional = F.when(
            markers.contains("<under-"),
            _match_patterns(sentence, ADDITIONAL_LICENCE_PATTERNS),
        )
        return F.when(markers != "", F.concat_ws("", markers, additional))

    return let(_match_patterns(sentence, sentence_patterns), append_additional_licences)


def _match_patterns(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return a marker for each matching pattern, ordered by match position.

    Headers often lack sentence-ending punctuation, so one sentence can match several patterns.
    """

    def build_marker(position: Column, pattern_id: Column) -> Column:
        return F.when(
            position > 0,
            F.struct(position, F.format_string("<%s>", pattern_id).alias("mark")),
        )

    positions = [
        F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b"))
        for pattern in patterns.values()
    ]
    matches = F.zip_with(
        F.array(*positions), F.split(F.lit(" ".join(patterns)), " "), build_marker
    )
    return F.array_join(F.sort_array(matches)["mark"], "")


def _match_rules(markers: Column, rules: Sequence[LicenceRule]) -> Column:
    """Apply the rules to a marker string and return the distinct SPDX expressions."""
    for rule in sorted(rules, key=operator.attrgetter("yields")):
        fallback_guard = r"(?m)^(?!.*\[[^\]]).*?" if rule.yields else ""
        markers = F.regexp_replace(
            markers, fallback_guard + _rule_to_regex(rule), f"[{rule.licence}]"
        )

    def to_expression(statement: Column) -> Column:
        return F.translate(F.regexp_replace(statement, "<(AND|OR)-", " $1 "), "[]>", "")

    statements = F.regexp_extract_all(
        markers, F.lit(r"\[[^\]]+\](?:<(?:AND|OR)-[^>]+>)*+"), 0
    )
    return F.array_distinct(F.transform(statements, to_expression))


def _rule_to_regex(rule: LicenceRule) -> str:
    tokens = (token.partition("?") for token in rule.sentences.split())
    return "".join(
        f"(?:<{re.escape(sentence_id)}>){quantifier}"
        for sentence_id, quantifier, _ in tokens
    )
