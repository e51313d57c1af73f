"""SPDX licence expressions, such as ``(MIT OR Apache-2.0) AND GPL-2.0+ WITH LLVM-exception``.

``WITH`` binds most tightly, then ``AND``, then ``OR``. An expression is an array of tokens, and one
fold over these both checks and judges it, inside the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tricorn.llm.columns import let
from tricorn.llm.licence_rules import CATEGORIES, LINKING_EXCEPTIONS, UNKNOWN

_OPERATORS = ("AND", "OR", "WITH")
_WORD_PATTERN = r"[()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?"
_VERSION_RANGE_PATTERN = r"(?:-only|-or-later|\+)$"

# In a canonical expression, a licence and its exception form a single token.
_NAME_PATTERN = r"(?!(?:AND|OR|WITH)\b)[^ ()]+"
_TOKEN_PATTERN = rf"[()]|{_NAME_PATTERN} WITH {_NAME_PATTERN}|[^ ()]+"


def canonicalize_expression(lowercase_expr: Column, licences: Iterable[str]) -> Column:
    """Normalize whitespace and restore the canonical case of operators and known identifiers."""
    canonical_names = {
        name.lower(): name for name in (*_OPERATORS, *LINKING_EXCEPTIONS, *licences)
    }

    def canonicalize_word(word: Column) -> Column:
        canonical = _lookup_value(canonical_names, _strip_version_range(word))
        return F.coalesce(
            F.concat(canonical, F.regexp_extract(word, _VERSION_RANGE_PATTERN, 0)), word
        )

    words = F.transform(
        F.regexp_extract_all(lowercase_expr, F.lit(_WORD_PATTERN), 0), canonicalize_word
    )
    return F.regexp_replace(F.array_join(words, " "), r"(?<=\() | (?=\))", "")


def licences_in(expression: Column) -> Column:
    """Return the licences in a canonical expression, without version ranges or exceptions."""
    operands = F.filter(
        _tokenize(expression), lambda token: ~token.isin("(", ")", *_OPERATORS)
    )
    return F.transform(operands, _extract_licence)


def combine_with_and(expressions: Column) -> Column:
    """Join an array of expressions with ``AND``, or return null if the array is empty."""

    def parenthesize(expression: Column) -> Column:
        needs_parens = expression.contains(" OR ") & (F.size(expressions) > 1)
        return F.when(needs_parens, F.format_string("(%s)", expression)).otherwise(
            expression
        )

    joined = F.array_join(F.transform(expressions, parenthesize), " AND ")
    return F.when(F.size(expressions) > 0, joined)


def restrictiveness(expression: Column, categories: Mapping[str, str]) -> Column:
    """Return the ``CATEGORIES`` index of a canonical expression, given each licence's category.

    ``AND`` takes the more restrictive operand and ``OR`` the less restrictive one. A linking
    exception downgrades copyleft to weak copyleft, and unlisted licences are unknown. A malformed
    expression falls back to its most restrictive licence, and never ranks below unknown.
    """
    category_level = CATEGORIES.index
    licence_levels = {
        licence: category_level(category) for licence, category in categories.items()
    }

    def attach_level(token: Column) -> Column:
        base_level = F.coalesce(
            _lookup_value(licence_levels, _extract_licence(token)).cast("int"),
            F.lit(category_level(UNKNOWN)),
        )
        has_exception = F.substring_index(token, " ", -1).isin(*LINKING_EXCEPTIONS)
        level = F.when(
            has_exception & (base_level == category_level("copyleft")),
            category_level("weak-copyleft"),
        ).otherwise(base_level)
        return F.struct(token.alias("token"), level.alias("level"))

    def evaluate_with_fallback(tokens: Column) -> Column:
        fallback_level = F.greatest(
            F.array_max(tokens["level"]), F.lit(category_level(UNKNOWN))
        )
        return F.coalesce(_evaluate_tokens(tokens), fallback_level)

    return let(F.transform(_tokenize(expression), attach_level), evaluate_with_fallback)


def _evaluate_tokens(tokens: Column) -> Column:
    """Evaluate ``(token, level)`` structs to a restrictiveness level, or null on a syntax error.

    Each opening parenthesis pushes a stack frame holding the minimum level of its completed ``OR``
    branches and the maximum level in its current branch. The state becomes null at the first
    unexpected token.
    """

    def make_frame(finished_level: Column, current_level: Column) -> Column:
        return F.array(
            F.struct(finished_level.alias("finished"), current_level.alias("current"))
        )

    def make_state(top: Column, rest: Column, expect_operand: bool) -> Column:
        return F.struct(
            F.concat(top, rest).alias("stack"), F.lit(expect_operand).alias("due")
        )

    def frame_level(frame: Column) -> Column:
        return F.least(frame["finished"], frame["current"])

    initial_frame = make_frame(F.lit(len(CATEGORIES)), F.lit(0))

    def consume_token(acc: Column, item: Column) -> Column:
        stack = acc["stack"]
        expect_operand = acc["due"]
        token = item["token"]

        def frames_below(depth: int) -> Column:
            return F.slice(stack, depth + 2, F.size(stack))

        def apply_operand(depth: int, level: Column) -> Column:
            top = make_frame(
                stack[depth]["finished"], F.greatest(stack[depth]["current"], level)
            )
            return make_state(top, frames_below(depth), False)

        return (
            F.when(
                expect_operand & (token == "("), make_state(initial_frame, stack, True)
            )
            .when(
                expect_operand & ~token.isin(")", *_OPERATORS),
                apply_operand(0, item["level"]),
            )
            .when(
                ~expect_operand & (token == "AND"), make_state(F.array(), stack, True)
            )
            .when(
                ~expect_operand & (token == "OR"),
                make_state(
                    make_frame(frame_level(stack[0]), F.lit(0)), frames_below(0), True
                ),
            )
            .when(
                ~expect_operand & (token == ")") & (F.size(stack) > 1),
                apply_operand(1, frame_level(stack[0])),
            )
        )

    def finalize(acc: Column) -> Column:
        return F.when(
            ~acc["due"] & (F.size(acc["stack"]) == 1), frame_level(acc["stack"][0])
        )

    return F.aggregate(
        tokens, make_state(initial_frame, F.array(), True), consume_token, finalize
    )


def _tokenize(expression: Column) -> Column:
    return F.regexp_extract_all(expression, F.lit(_TOKEN_PATTERN), 0)


def _extract_licence(operand: Column) -> Column:
    return _strip_version_range(F.substring_index(operand, " ", 1))


def _strip_version_range(name: Column) -> Column:
    return F.regexp_replace(name, _VERSION_RANGE_PATTERN, "")


def _lookup_value(mapping: Mapping[str, object], key: Column) -> Column:
    """Return the value for ``key`` as a string, or null if the key is missing."""
    entries = " ".join(f"{name}={value}" for name, value in mapping.items())
    return F.try_element_at(F.str_to_map(F.lit(entries), F.lit(" "), F.lit("=")), key)
