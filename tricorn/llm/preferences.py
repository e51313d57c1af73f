"""Build preference pairs: a shared prompt plus chosen and rejected completions with loss masks.

A typical pair requires one shuffle. All processing runs in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tricorn.llm.columns import prefix_scan, span
from tricorn.plans.ordering import with_row_number
from tricorn.plans.scratch import materialize, store
from tricorn.plans.skew import HotKeys, lookup_join

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering a conversation turn. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    between_turns: str = "\n"
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    page_turns: int = 2048,
) -> DataFrame:
    """Pair two DataFrames of ``(conv_id, turn, role, text)`` by conversation.

    The longest common prefix of turns, compared by role and text, is rendered once as ``prompt``,
    and ``prompt_turns`` is its length. The remaining turns on each side form the ``chosen`` and
    ``rejected`` completions. ``chosen_mask`` and ``rejected_mask`` are the completion spans that
    contribute to the loss: the text and end-of-turn marker of each turn by the trained role. To
    bound row size, a new ``page`` starts every ``page_turns`` turns, and each text column
    continues across pages.

    Null text becomes an empty string and a null role becomes ``unknown``. Turns are sorted by
    number, nulls first, with ties broken by role and text. Duplicate rows count once, and rows with
    a null ``conv_id`` are dropped. Identical sides produce empty completions, and a missing side
    produces an empty prompt. Texts are never truncated or escaped. Extra columns are ignored
    regardless of name. Empty inputs produce no rows.
    """
    turns = _select_turns(chosen, "chosen").union(_select_turns(rejected, "rejected"))
    turn_counts = turns.groupBy("conv_id").count()
    long_conversations = store(turn_counts.filter(F.col("count") > page_turns))
    if long_conversations.count:
        turns_with_counts = lookup_join(
            turns,
            long_conversations.rows,
            ["conv_id"],
            HotKeys(long_conversations.rows),
        )
        pages = _group_turns_by_page(
            turns_with_counts.filter("count IS NULL").withColumn("page", F.lit(0))
        )
        pages = pages.unionByName(
            _paginate_long_conversations(
                turns_with_counts.filter("count IS NOT NULL"), page_turns
            )
        )
    else:
        pages = _group_turns_by_page(turns.withColumn("page", F.lit(0)))

    prompt_turns = F.col("prompt_turns")
    completions = {
        side: F.slice(side, prompt_turns + 1, F.size(side)) for side in _SIDES
    }
    return pages.select(
        "conv_id",
        "page",
        "prompt_turns",
        _render_turns(F.slice("chosen", 1, prompt_turns), template).alias("prompt"),
        *[
            _render_turns(completion, template).alias(side)
            for side, completion in completions.items()
        ],
        *[
            _mask(completion, template).alias(f"{side}_mask")
            for side, completion in completions.items()
        ],
    )


def _select_turns(df: DataFrame, side: str) -> DataFrame:
    return df.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.lit(side).alias("side"),
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def _group_turns_by_page(turns: DataFrame) -> DataFrame:
    """Collect each page's turns into one array per side and add their common prefix length."""

    def collect_sorted_turns(side: str) -> Column:
        turn = F.when(F.col("side") == side, F.struct("turn", "role", "text"))
        sorted_turns = F.sort_array(F.collect_set(turn))
        return F.transform(sorted_turns, lambda t: t.dropFields("turn")).alias(side)

    turns_match = F.zip_with(*_SIDES, lambda left, right: left.eqNullSafe(right))
    prompt_turns = (
        F.array_position(F.array_append(turns_match, False), False).cast("int") - 1
    )
    pages = turns.groupBy("conv_id", "page").agg(*map(collect_sorted_turns, _SIDES))
    return pages.withColumn("prompt_turns", prompt_turns)


def _paginate_long_conversations(turns: DataFrame, page_turns: int) -> DataFrame:
    """Paginate long conversations. Pages after the first divergent page have no prompt turns."""
    sort_columns = ["turn", "role", "text"]
    numbered_turns = with_row_number(
        materialize(turns.distinct()), sort_columns, "place", ["conv_id", "side"]
    )
    page = F.expr(f"int((place - 1) div {page_turns})")
    pages = materialize(_group_turns_by_page(numbered_turns.withColumn("page", page)))
    divergent_pages = pages.filter(
        "prompt_turns < greatest(size(chosen), size(rejected))"
    )
    first_divergent_pages = materialize(
        divergent_pages.groupBy("conv_id").agg(F.min("page").alias("fork"))
    )
    prompt_turns = F.expr("if(page > fork, 0, prompt_turns)")
    return (
        lookup_join(pages, first_divergent_pages, ["conv_id"])
        .withColumn("prompt_turns", prompt_turns)
        .drop("fork")
    )


def _written(turn: Column, template: ChatTemplate) -> Column:
    suffix = F.lit(template.end_of_turn + template.between_turns)
    prefix_parts = F.lit(template.before_role), turn["role"], F.lit(template.after_role)
    return F.concat(*prefix_parts, turn["text"], suffix)


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    return F.array_join(F.transform(turns, lambda turn: _written(turn, template)), "")


def _mask(turns: Column, template: ChatTemplate) -> Column:
    def build_loss_span(turn: Column, end_offset: Column) -> Column:
        end = end_offset - len(template.between_turns)
        start = end - len(template.end_of_turn) - F.length(turn["text"])
        return F.when(turn["role"] == template.trained_role, span(start, end))

    end_offsets = prefix_scan(
        F.transform(turns, lambda turn: F.length(_written(turn, template)))
    )
    return F.filter(
        F.zip_with(turns, end_offsets, build_loss_span),
        lambda loss_span: loss_span.isNotNull(),
    )
