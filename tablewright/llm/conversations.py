"""Repair the structure of chat logs using minimum-cost edits.

A valid conversation is either empty or has an optional system turn followed by user/assistant
pairs. Fault detection and edits run in Spark; only each turn's encoded role and status are passed
to the search in ``turn_edits``.

Long conversations are split into parts. The search finds each part's best transition for every
pair of entry and exit states, then finds the shortest path through those transitions. No task
holds more than one part's turns, and the result matches a search over the whole conversation.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    try_add,
    try_subtract,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tablewright.llm.lattice import Edge, find_shortest_path
from tablewright.llm.ordering import with_prefix_sum
from tablewright.llm.turn_edits import END, SOUND, START, TRUNCATED, UNUSABLE, EditCosts
from tablewright.llm.words import text_key
from tablewright.operators.joins import lookup_join, measured
from tablewright.runtime import materialize

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_PLAN = "struct<cost long, audit string, steps array<struct<edit string, place int, role string>>>"
_LAYER = "array<struct<label int, source int, target int, cost long>>"


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_turns: int = 1024
) -> DataFrame:
    """Repair a table of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Turns are sorted by turn number (nulls first), then by role and text. Null roles and texts are
    treated as empty, and null ids form a single conversation. Each turn gets the first fault that
    applies: *blank* if it has no visible characters, *duplicate* if an earlier turn has the same
    role and text (including duplicate rows), or *truncated* if it does not end in one of ``.!?``.
    Blank and duplicate turns are always deleted. Roles are identified by their first letter. Ties
    in repair cost are broken by the smallest audit string.

    Returns one row per part of at most ``part_turns`` turns, or no rows for empty input. Each row
    has ``conv_id``, the zero-based ``part`` index, the conversation's ``n_parts``, the part's
    ``COUNTS``, its ``audit`` (the initials of Delete, Insert, Keep and Rerole, in edit order) and
    the repaired ``turns`` with their full texts. ``gaps`` counts skipped turn numbers, and
    ``illegal`` counts invalid role transitions between adjacent turns. Pass the result to
    ``summarize_repairs``, ``explode_repaired_turns`` or ``build_repaired_table``.
    """
    normalized = turns.select(
        # Wrap the id in a struct, which is never null, to get a null-safe join key.
        struct("conv_id").alias("conv"),
        col("turn").cast("long").alias("turn"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    turn_counts = normalized.groupBy("conv").count()
    long_conv_ids = measured(
        turn_counts.where(col("count") > part_turns).select("conv")
    )
    if long_conv_ids.n_rows:
        short_df, long_df = (
            lookup_join(normalized, long_conv_ids, ["conv"], how)
            for how in ("left_anti", "left_semi")
        )
        parts = _group_conversations(short_df).unionByName(
            _split_long_conversations(long_df, costs, part_turns)
        )
    else:
        parts = _group_conversations(normalized)

    plan = _apply_memoized_udf(
        costs.plan, _PLAN, _encode_turn_shapes(), "entry", "leave"
    )
    return parts.withColumn("plan", plan).select(
        "conv.conv_id",
        "part",
        "n_parts",
        *(count.cast("long").alias(name) for name, count in _count_faults().items()),
        "plan.cost",
        "plan.audit",
        transform("plan.steps", _build_repaired_turn).alias("turns"),
    )


def summarize_repairs(parts: DataFrame) -> DataFrame:
    """Sum ``COUNTS`` and concatenate the ``audit`` (one letter per edit) for each ``conv_id``."""
    audits = sort_array(collect_list(struct("part", "audit")))["audit"]
    totals = (F.sum(name).alias(name) for name in COUNTS)
    return parts.groupBy("conv_id").agg(*totals, array_join(audits, "").alias("audit"))


def explode_repaired_turns(parts: DataFrame) -> DataFrame:
    """Return one row per repaired turn; ``conv_id``, ``part`` and ``place`` define the order.

    Each row has the ``edit`` that produced it, its original ``turn`` number (if any), ``role``
    and ``text``.
    """
    exploded = parts.select(
        "conv_id", "part", posexplode("turns").alias("place", "repaired")
    )
    return exploded.select("conv_id", "part", "place", "repaired.*")


def build_repaired_table(parts: DataFrame) -> DataFrame:
    """Return the repaired log with its original columns, renumbering each conversation from 0.

    For long conversations, only the part sizes are shuffled to a single task. Conversations whose
    turns were all deleted produce no rows.
    """
    conv_key = struct("conv_id").alias("conv")
    materialized = materialize(parts.select(conv_key, "part", "n_parts", "turns"))
    part_sizes = materialized.where("n_parts > 1").select(
        "conv", "part", size("turns").alias("n")
    )
    start_offset = F.sum("n").over(Window.partitionBy("conv").orderBy("part")) - col(
        "n"
    )
    offsets = measured(
        part_sizes.select("conv", "part", start_offset.alias("start"))
    ).join_side
    exploded = materialized.join(offsets, ["conv", "part"], "left").select(
        "conv.conv_id", "start", posexplode("turns").alias("place", "repaired")
    )
    turn_number = (coalesce("start", lit(0)) + col("place")).alias("turn")
    return exploded.select("conv_id", turn_number, "repaired.role", "repaired.text")


def _group_conversations(turns: DataFrame) -> DataFrame:
    """Group each conversation into a single part using one shuffle."""
    dedup_window = Window.partitionBy("conv", "role", "text").orderBy("turn")
    flagged = turns.repartition("conv").withColumn(
        "is_repeat", row_number().over(dedup_window) > 1
    )
    context = {
        "part": lit(0).cast("long"),
        "n_parts": lit(1).cast("long"),
        "before": lit(None).cast("struct<turn long, initial string>"),
        "entry": lit(START),
        "leave": lit(END),
    }
    return flagged.groupBy("conv").agg(_collect_turns()).withColumns(context)


def _split_long_conversations(
    turns: DataFrame, costs: EditCosts, part_turns: int
) -> DataFrame:
    """Split conversations into parts, each with its preceding turn and best entry/exit states."""
    sort_cols = [col(name) for name in turns.columns]
    ranked, _ = with_prefix_sum(materialize(turns), sort_cols, lit(1), "rank")
    keyed = ranked.withColumn(
        "said", struct("conv", "role", text_key("text").alias("key"))
    )
    occurrences = keyed.groupBy("said").agg(
        F.min("rank").alias("first"), F.count("*").alias("n")
    )
    flagged = lookup_join(
        keyed, occurrences.where("n > 1").drop("n"), ["said"]
    ).withColumn("is_repeat", col("rank") > coalesce("first", "rank"))
    block = call_function("div", col("rank"), lit(part_turns)).alias("block")
    parts = materialize(flagged.groupBy("conv", block).agg(_collect_turns()))

    block_bounds = parts.groupBy("conv").agg(
        F.min("block").alias("low"), F.max("block").alias("high")
    )
    boundary_flags = (col("block") == col(bound) for bound in ("low", "high"))
    last_turn = element_at("turns", -1)
    part_summary = struct(
        "block",
        struct(
            last_turn["turn"].alias("turn"), last_turn["initial"].alias("initial")
        ).alias("last"),
        _apply_memoized_udf(
            costs.passages, _LAYER, _encode_turn_shapes(), *boundary_flags
        ).alias("layer"),
    )
    contexts = (
        lookup_join(parts, block_bounds, ["conv"])
        .select("conv", part_summary.alias("outline"))
        .groupBy("conv")
        .agg(sort_array(collect_list("outline")).alias("all"))
        .withColumn(
            "path",
            _apply_memoized_udf(_find_best_transitions, _LAYER, to_json("all.layer")),
        )
        .select("conv", inline(transform("path", _build_part_context)))
    )
    return parts.join(measured(contexts).join_side, ["conv", "block"]).drop("block")


def _build_part_context(passage: Column, part: Column) -> Column:
    return struct(
        get("all", part)["block"].alias("block"),
        part.cast("long").alias("part"),
        size("all").cast("long").alias("n_parts"),
        get("all", part - 1)["last"].alias("before"),
        passage["source"].alias("entry"),
        passage["target"].alias("leave"),
    )


def _collect_turns() -> Column:
    """Aggregate rows into a sorted ``turns`` array, each with a role ``initial`` and ``fault``."""
    last_char = substring(btrim("text", lit(_WHITE_SPACE)), -1, 1)
    fault = (
        when(last_char == "", "blank")
        .when(col("is_repeat"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    initial = substring("role", 1, 1)
    role_code = when(initial.isin(*"sua"), initial).otherwise("?").alias("initial")
    turn = struct("turn", "role", "text", "is_repeat", role_code, fault.alias("fault"))
    return sort_array(collect_list(turn)).alias("turns")


def _encode_turn_shapes() -> Column:
    def encode_turn(turn: Column) -> Column:
        status = when(turn["fault"].isNull(), SOUND).when(
            turn["fault"] == "truncated", TRUNCATED
        )
        return concat(turn["initial"], status.otherwise(UNUSABLE))

    return array_join(transform("turns", encode_turn), "")


def _count_faults() -> dict[str, Column]:
    """Count faults per part. A fault between two turns is attributed to the later turn's part."""

    def get_previous(field: str, index: Column) -> Column:
        previous_in_part = get("turns", index - 1)[field]
        return when(index == 0, col("before")[field]).otherwise(previous_in_part)

    def count_skipped(turn: Column, index: Column) -> Column:
        return greatest(
            try_subtract(turn["turn"], get_previous("turn", index)) - 1, lit(0)
        )

    def is_illegal_transition(turn: Column, index: Column) -> Column:
        return ~concat(get_previous("initial", index), turn["initial"]).isin(
            "su", "ua", "au"
        )

    def count_turns_with_fault(name: str) -> Column:
        return size(F.filter("turns", lambda turn: turn["fault"] == name))

    return {
        "gaps": aggregate(
            transform("turns", count_skipped), lit(0).cast("long"), try_add
        ),
        **{
            name: count_turns_with_fault(name)
            for name in ("blank", "duplicate", "truncated")
        },
        "illegal": size(F.filter("turns", is_illegal_transition)),
    }


def _build_repaired_turn(step: Column) -> Column:
    original_turn = get("turns", step["place"])
    return struct(
        step["edit"].alias("edit"),
        original_turn["turn"].alias("turn"),
        coalesce(step["role"], original_turn["role"]).alias("role"),
        coalesce(original_turn["text"], lit("")).alias("text"),
    )


def _apply_memoized_udf(
    func: Callable, return_type: str, *input_cols: Column | str
) -> Column:
    """Apply ``func`` row by row in an Arrow UDF, evaluating each distinct input once per batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        column_values = (column.to_pylist() for column in columns)
        return pa.array(list(map(cache(func), *column_values)), arrow_type)

    return arrow_udf(apply, return_type)(*input_cols)


def _find_best_transitions(layers: str) -> list[Edge]:
    return find_shortest_path(
        json.loads(layers, object_hook=lambda edge: Edge(**edge)), START, END
    )
