"""Detect and redact personal data (PII): pattern-matched identifiers and terms that disclose them.

Masking an identifier is not enough if its text contains a word that is rare elsewhere. Following
Sánchez and Batet, "C-sanitized: A Privacy Model for Document Redaction and Sanitization", 2016, a
term ``t`` *discloses* an entity ``c`` if their pointwise mutual information reaches a given
fraction of the entity's information content::

    log(p(c | t) / p(c)) >= threshold * log(1 / p(c))

Of ``n`` documents, ``n_c`` mention the entity, ``n_t`` contain the term and ``n_ct`` contain both.
With the raw ratio ``n_ct / n_t``, every word unique to a text would disclose its entities. The
ratio is therefore smoothed towards the prior ``p(c) = n_c / n``, weighted by the probability that
the co-occurrence is coincidental::

    p(c | t) = (1 - chance) * n_ct / n_t + chance * p(c)
    chance = (1 - closeness) * p(c) ** (distinct texts with both - 1)

``closeness`` is 1 for a term inside the mention and decays to 0 with distance, as in Lv and Zhai,
"Positional Language Models for Information Retrieval", 2009. It is averaged over the entity's
texts. One co-occurrence is thus enough for a name next to an address that appears only once, while
a distant name requires a second text. All processing runs in the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import total
from tricorn.llm.columns import (
    document_key,
    extract_span_texts,
    let,
    find_match_spans,
    replace_spans,
    span,
    unique_column_name,
    text_or_empty,
    rewrite_text,
)
from tricorn.plans.scratch import materialize, store, temporary_tables
from tricorn.plans.skew import HotKeys, skew_join, lookup_join, choose_shuffle_join_hint
from tricorn.plans.summaries import union_by_name

# Identifier patterns, in reporting order. The possessive quantifiers and lookbehinds do not affect
# what matches; they keep matching linear and prevent stack overflows on very long character runs.
IDENTIFIER_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# A card number among other digits, contiguous or grouped as printed. Candidates may overlap.
_EMBEDDED_CARD_PATTERN = (
    r"(?<![0-9])(?=([0-9]{13,19}"
    r"|[3-6][0-9]{3}([\x20-])(?:[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{6}\2[0-9]{5}))(?![0-9]))"
)

# The leading groups of a phone number that exceeds the length limit because of trailing digits.
_PHONE_BEFORE_DIGITS_PATTERN = (
    r"\+(?=[0-9](?:[\x20().-]*+[0-9]){15})[0-9](?:[\x20().-]*+[0-9]){8,14}(?![0-9])"
)

_TERM_CHARACTERS = r"a-z\p{L}\p{M}\p{N}"
_TERM_PATTERN = f"[{_TERM_CHARACTERS}]+"
_GENERALISED_PREFIX_LENGTH = 3
_BITMAP_FILTER_BITS = 1 << 24

# The entity key and the statistics carried with it through joins and aggregations.
_ENTITY_COLUMNS = ("entity", "texts", "n_c", "prior", "rarity")


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings that determine when a term discloses a protected entity."""

    threshold: float = 0.98
    """Fraction of an entity's information that a term must reveal. Lower values redact more."""
    reach: int = 150
    """A term within this many characters of a mention has closeness ``1 - (gap / reach) ** 2``."""
    protected: tuple[str, ...] = ()
    """Additional names or phrases to protect, matched case-insensitively on word boundaries."""


def find_personal_data(
    docs: DataFrame, disclosure: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add ``spans`` of ``(start, end, kind, replacement)`` to each document.

    Spans are ordered by kind, then start. The kinds are the ``IDENTIFIER_PATTERNS`` keys,
    ``number`` for digits with an embedded card or phone number, ``entity`` for protected phrases,
    and ``term`` for disclosing terms in any document. A term is generalised to its prefix plus an
    asterisk if that form discloses nothing, and is redacted otherwise.

    Null and empty texts have no spans, and long texts are searched in full. IDs may be null or
    duplicated; a duplicate row counts as another document, but not as a distinct text. An entity
    mentioned in every document has no information to disclose. An existing ``spans`` column is
    overwritten, and all others pass through. Empty input produces no rows.
    """
    key_col, terms_col, mentions_col = (
        unique_column_name(docs, name) for name in ("_key", "_terms", "_known")
    )
    text = text_or_empty()
    with temporary_tables() as retain:
        texts = docs.select(document_key().alias("key"), text.alias("text"))
        replacements = retain(
            store(_build_replacement_maps(texts, disclosure))
        ).rows.toDF(key_col, terms_col)

    def build_masked_span(mention: Column) -> Column:
        return span(
            mention["start"],
            mention["end"],
            kind=mention["kind"],
            replacement=_mask(mention),
        )

    def build_term_span(term: Column) -> Column:
        replacement = F.try_element_at(terms_col, F.lower(term["value"]))
        return span(
            term["start"], term["end"], kind=F.lit("term"), replacement=replacement
        )

    term_matches = let(
        _blank_spans(text, F.col(mentions_col)),
        lambda blanked_text: find_match_spans(blanked_text, _TERM_PATTERN),
    )
    disclosing_spans = F.filter(
        F.transform(term_matches, build_term_span),
        lambda term: term["replacement"].isNotNull(),
    )
    term_spans = F.when(F.col(terms_col).isNotNull(), disclosing_spans).otherwise(
        F.array()
    )
    mentions = find_mentions(text, disclosure.protected)
    # Prefilter so the join shuffles only the few documents that may contain disclosing terms.
    candidate_docs, other_docs = _split_by_bitmap_filter(
        docs.withColumn(key_col, document_key()), replacements, key_col
    )
    return (
        candidate_docs.join(
            replacements.hint(choose_shuffle_join_hint(replacements)), key_col, "left"
        )
        .withColumn(mentions_col, mentions)
        .withColumn(
            "spans", F.concat(F.transform(mentions_col, build_masked_span), term_spans)
        )
        .drop(key_col, terms_col, mentions_col)
        .union(
            other_docs.withColumn(
                "spans", F.transform(mentions, build_masked_span)
            ).drop(key_col)
        )
    )


def sanitise(
    docs: DataFrame, disclosure: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Replace the spans found by ``find_personal_data`` in ``text``. Other columns are unchanged."""
    redacted_text = replace_spans(
        F.col("text"), F.col("spans"), lambda pii_span: pii_span["replacement"]
    )
    return rewrite_text(
        docs, lambda texts: find_personal_data(texts, disclosure), redacted_text
    )


def find_mentions(text: Column, protected: tuple[str, ...] = ()) -> Column:
    """Return valid identifiers and protected phrases as spans with ``kind`` and ``entity``.

    Matches that fail validation are dropped. However, a card or phone number that fails only
    because of adjacent digits, such as an expiry date, is still reported with kind ``number``.
    """

    def extract_digits(value: Column) -> Column:
        return F.regexp_replace(value, "[^0-9]", "")

    def is_valid_ipv4(value: Column) -> Column:
        return F.forall(
            F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
        )

    def match_mentions(
        kind: str, pattern: str, parse_entity: Callable[[Column], Column]
    ) -> Column:
        def build_mention(match: Column) -> Column:
            return span(
                match["start"],
                match["end"],
                kind=F.lit(kind),
                entity=parse_entity(match["value"]),
            )

        return F.filter(
            F.transform(find_match_spans(text, pattern), build_mention),
            lambda m: m.entity.isNotNull(),
        )

    def parse_phone_number(value: Column) -> Column:
        return F.when(
            F.length(extract_digits(value)).between(9, 15), extract_digits(value)
        )

    def extract_embedded_card(value: Column) -> Column:
        candidates = F.regexp_extract_all(value, F.lit(_EMBEDDED_CARD_PATTERN), 1)
        valid_cards = F.array_compact(
            F.transform(F.transform(candidates, extract_digits), _validate_card_number)
        )
        failed_validation = (F.length(value) > 13) & let(
            extract_digits(value), _validate_card_number
        ).isNull()
        return F.when(failed_validation, F.get(valid_cards, 0))

    embedded_phones = match_mentions(
        "number", _PHONE_BEFORE_DIGITS_PATTERN, extract_digits
    )
    embedded_numbers = F.concat(
        match_mentions("number", IDENTIFIER_PATTERNS["card"], extract_embedded_card),
        F.when(text.contains("+"), embedded_phones).otherwise(F.array()),
    )
    email_mentions = match_mentions("email", IDENTIFIER_PATTERNS["email"], F.lower)
    numeric_mentions = F.concat(
        match_mentions(
            "ip",
            IDENTIFIER_PATTERNS["ip"],
            lambda value: F.when(is_valid_ipv4(value), value),
        ),
        match_mentions(
            "card",
            IDENTIFIER_PATTERNS["card"],
            lambda value: let(extract_digits(value), _validate_card_number),
        ),
        match_mentions("phone", IDENTIFIER_PATTERNS["phone"], parse_phone_number),
        F.sort_array(embedded_numbers),
    )
    mention_arrays = [
        F.when(text.contains("@"), email_mentions).otherwise(F.array()),
        F.when(~text.rlike(r"\A[^0-9]*\z"), numeric_mentions).otherwise(F.array()),
    ]
    if phrases := "|".join(
        map(re.escape, sorted(filter(None, protected), key=len, reverse=True))
    ):
        phrase_pattern = (
            f"(?iu)(?<![{_TERM_CHARACTERS}])(?:{phrases})(?![{_TERM_CHARACTERS}])"
        )
        mention_arrays.append(match_mentions("entity", phrase_pattern, F.lower))
    return F.concat(*mention_arrays)


def find_disclosing_terms(
    docs: DataFrame, disclosure: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return ``(term, n_t, revealed)`` for each plain or generalised term that discloses an entity.

    ``revealed`` is the largest fraction of any entity's information that the term discloses.
    """
    if not (0 < disclosure.threshold <= 1 and disclosure.reach > 0):
        raise ValueError(
            f"{disclosure} needs a threshold in (0, 1] and a positive reach"
        )
    text = text_or_empty()
    texts_with_mentions = materialize(
        docs.select(
            text.alias("text"),
            find_mentions(text, disclosure.protected).alias("mentions"),
        )
        .filter("size(mentions) > 0")
        .groupBy("text", "mentions")
        .agg(F.count("*").alias("copies"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    mention_contexts = materialize(
        _locate_mentions(texts_with_mentions, docs.count(), disclosure)
    )
    text_entities = materialize(
        mention_contexts.select("row", "copies", *_ENTITY_COLUMNS).distinct()
    )
    nearby_terms = _find_nearby_terms(mention_contexts, disclosure.reach)
    text_terms = _extract_document_terms(texts_with_mentions, text_entities)
    rare_terms = materialize(_find_rare_terms(docs, text_terms, nearby_terms))

    chance = F.expr("(1 - closeness) * pow(prior, shared_texts - 1)")
    smoothed_probability = (1 - chance) * F.col("n_ct") / F.col("n_t") + chance * F.col(
        "prior"
    )
    return (
        _count_cooccurrences(text_terms, nearby_terms, rare_terms, text_entities)
        .groupBy("term", "n_t")
        .agg(F.max(1 - F.log(smoothed_probability) / F.log("prior")).alias("revealed"))
        .filter(F.col("revealed") >= disclosure.threshold)
    )


def _locate_mentions(
    texts_with_mentions: DataFrame, num_docs: int, disclosure: DisclosurePolicy
) -> DataFrame:
    """Return each mention with its entity statistics, context window and offsets in that window.

    Entities that occur in exactly the same texts are scored as one, keyed by a hash of those texts'
    row IDs. This avoids a cross product of addresses and names in a long address list. A term can
    disclose an entity only if ``n_t <= n_ct * rarity``.
    """

    def build_context_span(mention: Column) -> Column:
        margin = disclosure.reach + 1
        return span(
            F.greatest(mention["start"] - margin, F.lit(0)), mention["end"] + margin
        )

    contexts = extract_span_texts(
        F.col("text"), F.transform("mentions", build_context_span)
    ).alias("context")
    exploded_mentions = texts_with_mentions.select(
        "row", "copies", F.inline(F.arrays_zip("mentions", contexts))
    )
    entity_stats = materialize(
        texts_with_mentions.selectExpr(
            "row", "copies", "explode(array_distinct(mentions.entity)) AS name"
        )
        .groupBy("name")
        .agg(
            F.count("*").alias("texts"),
            F.sum("copies").alias("n_c"),
            F.struct(
                *[F.bit_xor(F.xxhash64(F.lit(seed), "row")) for seed in (0, 1)]
            ).alias("entity"),
        )
    )
    context_start = build_context_span(F.col("mentions"))["start"]
    keyed_mentions = exploded_mentions.withColumn("name", F.col("mentions.entity"))
    return (
        lookup_join(
            keyed_mentions,
            entity_stats,
            ["name"],
            HotKeys(entity_stats.select("name", "texts")),
        )
        .filter(F.col("n_c") < num_docs)
        .withColumn("prior", F.col("n_c") / num_docs)
        .withColumn("rarity", F.pow("prior", disclosure.threshold - 1))
        .withColumn("opens", F.col("mentions.start") - context_start)
        .withColumn("closes", F.col("mentions.end") - context_start)
        .drop("mentions", "name")
    )


def _find_nearby_terms(mention_contexts: DataFrame, reach: int) -> DataFrame:
    """Return the terms within ``reach`` characters of each mention, with their ``closeness``."""
    word = F.lower("value")
    gap = F.expr("greatest(opens - end, start - closes, 0)")
    return (
        mention_contexts.select(
            "*", F.inline(find_match_spans(F.col("context"), _TERM_PATTERN))
        )
        .filter(f"start >= opens - {reach:d} AND end <= closes + {reach:d}")
        .withColumn("term", F.explode(F.array(word, _generalise_term(word))))
        .select(
            *_ENTITY_COLUMNS,
            "row",
            "term",
            (1 - F.pow(gap / reach, 2)).alias("closeness"),
        )
    )


def _extract_document_terms(
    texts_with_mentions: DataFrame, text_entities: DataFrame
) -> DataFrame:
    """Return each text's terms, with its entity count and its entities' document frequency bounds."""
    bounds = text_entities.groupBy("row").agg(
        F.count("*").alias("entities"),
        F.max("rarity").alias("rarity"),
        F.expr("max(n_c * rarity) AS ceiling"),
    )
    terms = F.explode(_terms(F.col("text"))).alias("term")
    return texts_with_mentions.join(bounds, "row").select(
        *bounds.columns, "copies", terms
    )


def _find_rare_terms(
    docs: DataFrame, text_terms: DataFrame, nearby_terms: DataFrame
) -> DataFrame:
    """Return ``(term, n_t, crowded)`` for terms that may disclose an entity.

    ``crowded`` is the row ID of the text with the most entities among those containing the term.
    A term found in only one text must be near a mention. Common terms are pruned because ``n_ct``
    is bounded by both ``n_c`` and the term's count across all texts that mention an entity.
    """
    term_limits = materialize(
        union_by_name(text_terms, nearby_terms.select("term", "closeness"))
        .groupBy("term")
        .agg(
            F.expr("sum(copies) * max(rarity) AS limit"),
            F.expr("max_by(row, entities) AS crowded"),
            F.expr("count(row) > 1 OR count(closeness) > 0 AS evident"),
            F.expr("sum(copies) > max(ceiling) AS common"),
        )
        .filter("evident AND NOT common")
    )
    corpus_terms = _prefilter_terms(
        docs.select(F.explode(_terms(text_or_empty())).alias("term")), term_limits
    )
    doc_frequencies = corpus_terms.groupBy("term").agg(F.count("*").alias("n_t"))
    term_stats = doc_frequencies.join(term_limits.hint("merge"), "term")
    return term_stats.filter("n_t <= limit").select("term", "n_t", "crowded")


def _count_cooccurrences(
    text_terms: DataFrame,
    nearby_terms: DataFrame,
    rare_terms: DataFrame,
    text_entities: DataFrame,
) -> DataFrame:
    """Compute ``n_ct``, ``shared_texts`` and ``closeness`` for candidate term-entity pairs.

    Pairs that are nearby or share two texts can be found without joining on the term's text with
    the most entities, so that text's counts are added afterwards. This avoids a cross product of
    names and entities in texts such as contact directories.
    """
    hot_keys = HotKeys(rare_terms.select("term", "n_t"))

    def join_term_stats(terms: DataFrame) -> DataFrame:
        return lookup_join(
            _prefilter_terms(terms, rare_terms), rare_terms, ["term"], hot_keys
        )

    candidates = join_term_stats(text_terms).filter("n_t <= ceiling AND row <> crowded")
    cooccurrences = skew_join(
        materialize(candidates.select("row", *rare_terms.columns)),
        text_entities,
        ["row"],
    )
    weighted_closeness = (F.max("closeness") / F.col("texts")).alias("closeness")
    pairs = materialize(
        union_by_name(
            cooccurrences,
            join_term_stats(nearby_terms)
            .groupBy(*_ENTITY_COLUMNS, *rare_terms.columns, "row")
            .agg(weighted_closeness),
        )
        .filter("n_t <= n_c * rarity")
        .groupBy(*_ENTITY_COLUMNS, *rare_terms.columns)
        .agg(
            total("copies").alias("n_ct"),
            F.count("copies").alias("shared_texts"),
            total("closeness").alias("closeness"),
        )
    )
    deferred_counts = text_entities.selectExpr("row AS crowded", "entity", "copies")
    return lookup_join(pairs, deferred_counts, ["crowded", "entity"]).withColumns(
        {
            "n_ct": F.expr("n_ct + zeroifnull(copies)"),
            "shared_texts": F.expr("shared_texts + nvl2(copies, 1, 0)"),
        }
    )


def _build_replacement_maps(
    texts: DataFrame, disclosure: DisclosurePolicy
) -> DataFrame:
    """Return the key and a term-to-replacement map for each document with disclosing terms."""
    disclosing_terms = materialize(
        find_disclosing_terms(texts, disclosure).drop("revealed")
    )
    generalised_term = _generalise_term(F.col("term"))
    plain_terms = disclosing_terms.filter("term NOT LIKE '%*'").withColumn(
        "general", generalised_term
    )
    unsafe_generalisations = disclosing_terms.selectExpr(
        "term AS general", "true AS unsafe"
    )
    safe_generalisation = F.when(
        F.isnull("unsafe") & (F.length("term") > _GENERALISED_PREFIX_LENGTH),
        F.col("general"),
    )
    replacement = F.coalesce(safe_generalisation, F.lit("<REDACTED>")).alias(
        "replacement"
    )
    replacements = materialize(
        lookup_join(plain_terms, unsafe_generalisations, ["general"]).select(
            "term", replacement
        )
    )
    postings = texts.select("key", F.explode(_words(F.col("text"))).alias("term"))
    return (
        lookup_join(
            _prefilter_terms(postings, replacements),
            replacements,
            ["term"],
            HotKeys(disclosing_terms),
        )
        .filter("replacement IS NOT NULL")
        .groupBy("key")
        .agg(F.map_from_entries(F.collect_set(F.struct("term", "replacement"))))
    )


def _mask(mention: Column) -> Column:
    return F.concat(F.lit("<"), F.upper(mention["kind"]), F.lit(">"))


def _validate_card_number(digits: Column) -> Column:
    return F.when(
        F.length(digits).between(13, 19) & F.call_function("luhn_check", digits), digits
    )


def _blank_spans(text: Column, spans: Column) -> Column:
    return replace_spans(
        text, spans, lambda s: F.repeat(F.lit(" "), s["end"] - s["start"])
    )


def _words(text: Column) -> Column:
    """Return the distinct plain terms in a text, lowercased."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)
    )


def _terms(text: Column) -> Column:
    """Return the distinct plain and generalised terms in a text."""
    return let(
        _words(text),
        lambda words: F.array_union(words, F.transform(words, _generalise_term)),
    )


def _generalise_term(term: Column) -> Column:
    return F.concat(F.substring(term, 1, _GENERALISED_PREFIX_LENGTH), F.lit("*"))


def _prefilter_terms(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    return _split_by_bitmap_filter(df, lookup_df, "term")[0]


def _split_by_bitmap_filter(
    df: DataFrame, lookup_df: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``lookup_df`` and the rest, using a fixed-size bitmap."""
    slot = F.pmod(F.xxhash64(key_col), _BITMAP_FILTER_BITS)
    bits_col = unique_column_name(df, "_bits")
    word_index = F.shiftright(slot, 6)
    bit_index = (slot % 64).cast("int")
    word_col = unique_column_name(df, "_word")
    bitmap = lookup_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        ).alias(bits_col)
    )
    joined = df.join(F.broadcast(bitmap), word_index == F.col(word_col), "left")
    is_set = F.getbit(bits_col, bit_index).eqNullSafe(1)
    return joined.filter(is_set).drop(word_col, bits_col), joined.filter(~is_set).drop(
        word_col, bits_col
    )
