"""Repair conversation structure: an optional system turn, followed by alternating user and assistant turns.

``alignment`` finds each conversation's minimum-cost repair from a one-character encoding of each turn; the texts stay
in the JVM. Conversations can be arbitrarily long, so they are processed in segments (the ``stretch`` column) with a
bounded number of turns. Nearly all fit in one segment. For the rest, each segment is first aligned for every pair of
start and end states. A tree reduction over those costs then gives each segment its boundary states on the
minimum-cost path through the whole conversation.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    rtrim,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    try_subtract,
    unhex,
    upper,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from claimloom.llm.alignment import (
    END,
    START,
    UNUSABLE,
    EditCosts,
    StatePath,
    compose_paths,
    cheapest_repair,
    routes_through,
)
from claimloom.llm.jobs import ship_library
from claimloom.llm.words import WHITE_SPACE
from claimloom.operators.joins import lookup_join
from claimloom.operators.ordering import running_totals, add_tiebreaker
from claimloom.sources.scratch import materialize, materialize_with_metric

FAULTS = ["blank", "duplicate", "truncated"]
COUNT_COLUMNS = ["gaps", *FAULTS, "illegal", "cost"]
SENTENCE_ENDS = ".!?"
DEFAULT_COSTS = EditCosts()

_SEGMENT_KEY = ["conversation", "stretch"]
_PATHS_SCHEMA = "array<struct<stands: string, cost: long>>"


def repair_conversations(
    turns: DataFrame, costs: EditCosts = DEFAULT_COSTS, stretch_turns: int = 64
) -> DataFrame:
    """Repair a table of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Turns are ordered by number (nulls first), then by role and text. A null role or text becomes a single space, and
    rows with a null ``conv_id`` form one conversation. A turn's fault is the first match among ``blank`` (only
    whitespace), ``duplicate`` (same role and text as an earlier turn, including repeated rows) and ``truncated`` (no
    sentence-ending punctuation). Blank and duplicate turns are always deleted. Any other turn is kept, deleted or
    relabelled as user or assistant, and empty turns may be inserted, so that the role initials match ``(s?(ua)+)?``.

    Returns one row per ``conv_id`` and segment (``stretch``) of up to ``stretch_turns`` turns, or no rows for empty
    input. ``whole`` marks single-segment conversations. ``turns`` holds the repaired turns and ``audit`` the initials
    of the edits, with cost ties broken by ASCII order. ``COUNT_COLUMNS`` report skipped turn numbers, faults, invalid
    role transitions and the repair cost. ``stretch_turns`` does not affect the repair.
    """
    if stretch_turns < 2:
        raise ValueError("A stretch must hold at least two turns")
    ship_library(turns.sparkSession)
    # Wrap the id in a struct to make it a null-safe join key.
    rows = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").cast("long").alias("turn"),
        *(coalesce(name, lit(" ")).alias(name) for name in ("role", "text")),
    )
    sizes = (
        rows.groupBy("conversation")
        .agg(count("*").alias("size"))
        .filter(col("size") > stretch_turns)
    )
    long_conversations, long_count = materialize_with_metric(sizes, count("*"))

    short_conversations = (
        lookup_join(rows, long_conversations, "conversation", "left_anti")
        if long_count
        else rows
    )
    single_segments = _collect_segments(
        short_conversations.withColumns(
            {"stretch": lit(0).cast("long"), "seen": lit(False)}
        )
    )
    boundary_defaults = {
        "stands": lit(START + END),
        "previous": lit(None).cast("struct<turn: long, initial: string>"),
    }
    repairs = _repair_segments(
        single_segments.withColumns(boundary_defaults), costs
    ).withColumn("whole", lit(True))
    if long_count:
        segments = materialize(
            _cut(
                lookup_join(rows, long_conversations, "conversation", "inner"),
                stretch_turns,
            )
        )
        paths = _make_row_udf(partial(routes_through, costs), _PATHS_SCHEMA)(
            "symbols", col("stretch") == 0, "is_last"
        )
        boundary_states = _select_boundary_states(
            segments.select(*_SEGMENT_KEY, paths.alias("routes")), stretch_turns
        )
        repairs = repairs.union(
            _repair_segments(
                segments.join(boundary_states, _SEGMENT_KEY), costs
            ).withColumn("whole", lit(False))
        )
    return repairs


def explode_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return one row per repaired turn. ``stretch`` and ``place`` give the order; inserted turns have a null ``turn``."""
    exploded = repairs.select(
        "conv_id", "stretch", posexplode("turns").alias("place", "repaired")
    )
    return exploded.select("conv_id", "stretch", "place", "repaired.*")


def summarise_repairs(repairs: DataFrame) -> DataFrame:
    """Return each conversation's ``COUNT_COLUMNS``, ``audit`` and ``repaired_sha256``, the digest of its ``role:text`` lines.

    Per-segment digests cannot be combined, so the segments of a long conversation are streamed through the hash in
    order, one batch at a time.
    """
    lines = transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"]))
    rendered = repairs.select(
        "conv_id",
        "stretch",
        "whole",
        *COUNT_COLUMNS,
        "audit",
        array_join(lines, "\n").alias("lines"),
    )
    short_summaries = rendered.filter("whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", sha2("lines", 256).alias("repaired_sha256")
    )
    schema = to_arrow_schema(short_summaries.schema)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segments = (segment for batch in batches for segment in batch.to_pylist())
        summaries = (
            _summarise_conversation(*conversation)
            for conversation in groupby(segments, itemgetter("conv_id"))
        )
        return (
            pa.RecordBatch.from_pylist(chunk, schema)
            for chunk in batched(summaries, 256)
        )

    sorted_segments = (
        rendered.filter("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "stretch")
    )
    return short_summaries.union(
        sorted_segments.mapInArrow(summarise_partition, short_summaries.schema)
    )


def _summarise_conversation(conv_id, segments: Iterator[dict]) -> dict:
    counts = Counter()
    audits = []
    digest = hashlib.sha256()
    separator = b""
    for segment in segments:
        counts.update({name: segment[name] for name in COUNT_COLUMNS})
        audits.append(segment["audit"])
        if segment["lines"]:
            digest.update(separator + segment["lines"].encode())
            separator = b"\n"
    return {
        "conv_id": conv_id,
        **counts,
        "audit": "".join(audits),
        "repaired_sha256": digest.hexdigest(),
    }


def _collect_segments(rows: DataFrame, *extra_keys: str) -> DataFrame:
    """Group turns into segments with their sorted ``rows``, their ``faults`` and their alignment ``symbols``."""
    content = rtrim("text", lit(WHITE_SPACE.decode()))
    is_complete = greatest(*(content.endswith(mark) for mark in SENTENCE_ENDS))
    fault = (
        when(content == "", "blank")
        .when(col("seen"), "duplicate")
        .when(~is_complete, "truncated")
    )
    row = struct(
        "turn",
        "role",
        "text",
        "seen",
        substring("role", 1, 1).alias("initial"),
        fault.alias("fault"),
    )
    segments = rows.groupBy(*_SEGMENT_KEY, *extra_keys).agg(
        sort_array(collect_list(row)).alias("rows")
    )

    def classify_fault(row: Column, index: Column) -> Column:
        earlier_rows = F.slice("rows", 1, index)
        is_duplicate = exists(
            earlier_rows,
            lambda other: (other["text"] == row["text"])
            & (other["role"] == row["role"]),
        )
        return when(
            ~row["fault"].eqNullSafe("blank") & is_duplicate, "duplicate"
        ).otherwise(row["fault"])

    def encode_turn(initial: Column, fault: Column) -> Column:
        letter = when(initial.isin(*"sua"), initial).otherwise("x")
        return (
            when(fault.isNull(), letter)
            .when(fault == "truncated", upper(letter))
            .otherwise(UNUSABLE)
        )

    symbols = array_join(zip_with("rows.initial", "faults", encode_turn), "")
    # The explode stops symbols from being inlined: Spark cannot plan a Python UDF with these expressions as its argument.
    return segments.withColumn("faults", transform("rows", classify_fault)).withColumn(
        "symbols", explode(array(symbols))
    )


def _cut(rows: DataFrame, stretch_turns: int) -> DataFrame:
    """Split long conversations into segments. ``previous`` holds the number and role initial of the preceding turn."""
    order_cols = ["turn", "role", "text", "copy"]
    dedup_key = ["conversation", "role", "digest"]
    numbered = running_totals(
        add_tiebreaker(rows, "copy"), ["conversation"], order_cols, {"place": lit(1)}
    )
    numbered = materialize(numbered.withColumn("digest", unhex(sha2("text", 256))))
    flagged = lookup_join(
        numbered,
        numbered.groupBy(*dedup_key).agg(F.min("place").alias("first")),
        dedup_key,
        "inner",
    ).withColumns(
        {
            "seen": expr("place > first"),
            "stretch": expr(f"(place - 1) div {stretch_turns}"),
            "is_last": expr(
                f"(place - 1) div {stretch_turns} = (size - 1) div {stretch_turns}"
            ),
        }
    )
    boundary_turns = numbered.filter(col("place") % stretch_turns == 0).selectExpr(
        "conversation",
        f"place div {stretch_turns} AS stretch",
        "struct(turn, left(role, 1) AS initial) AS previous",
    )
    return _collect_segments(flagged, "is_last").join(
        boundary_turns, _SEGMENT_KEY, "left"
    )


def _select_boundary_states(segments: DataFrame, fan_in: int) -> DataFrame:
    """Return each segment's start and end states (``stands``) on the minimum-cost path through its conversation.

    Paths are composed in a tree reduction, ``fan_in`` segments at a time, until one group per conversation remains.
    """

    def compose_group(group: list[dict]) -> list[StatePath]:
        return compose_paths(
            [[StatePath(**path) for path in segment["routes"]] for segment in group]
        )

    members = sort_array(collect_list(struct("stretch", "routes")))
    groups = segments.groupBy(
        "conversation", expr(f"stretch div {fan_in} AS group")
    ).agg(members.alias("parts"))
    paths = _make_row_udf(compose_group, _PATHS_SCHEMA)("parts").alias("routes")
    groups = groups.select("conversation", col("group").alias("stretch"), paths)
    groups, max_group_index = materialize_with_metric(groups, F.max("stretch"))
    if max_group_index:
        groups = groups.join(_select_boundary_states(groups, fan_in), _SEGMENT_KEY)
    else:
        groups = groups.withColumn("stands", lit(START + END))
    best_path = expr(
        "filter(routes.stands, way -> concat(left(way, 1), right(way, 1)) = stands)[0]"
    )
    steps = groups.withColumn("way", best_path).withColumn(
        "step", explode(expr("sequence(0, length(way) - 2)"))
    )
    boundary_states = "substr(way, step + 1, 2) AS stands"
    return steps.selectExpr(
        "conversation", f"stretch * {fan_in} + step AS stretch", boundary_states
    )


def _repair_segments(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Align each segment between its boundary states (``stands``) and apply the edits."""

    def plan_repair(symbols: str, boundary_states: str) -> tuple:
        repair = cheapest_repair(costs, symbols, *boundary_states)
        return *repair, repair.sources()

    def build_repaired_turn(source_index: Column, index: Column) -> Column:
        row = get("rows", source_index)
        initial = substring("plan.roles", index + 1, 1)
        role = (
            when(row["initial"] == initial, row["role"])
            .when(initial == "u", "user")
            .otherwise("assistant")
        )
        return struct(
            row["turn"].alias("turn"),
            role.alias("role"),
            coalesce(row["text"], lit("")).alias("text"),
        )

    def sum_adjacent_pairs(
        field: str, pair_fn: Callable[[Column, Column], Column]
    ) -> Column:
        field_values = col("rows")[field]
        pair_values = zip_with(
            array_prepend(field_values, col("previous")[field]), field_values, pair_fn
        )
        return aggregate(
            pair_values, lit(0).cast("long"), lambda acc, x: acc + greatest(x, lit(0))
        )

    counts = {
        "gaps": sum_adjacent_pairs(
            "turn", lambda prev, curr: try_subtract(curr, prev) - 1
        ),
        **{
            fault: expr(f"size(filter(faults, fault -> fault = '{fault}'))")
            for fault in FAULTS
        },
        "illegal": sum_adjacent_pairs(
            "initial",
            lambda prev, curr: when(~concat(prev, curr).isin("su", "ua", "au"), 1),
        ),
        "cost": col("plan.cost"),
    }
    plan_udf = _make_row_udf(
        plan_repair,
        "struct<cost: long, audit: string, roles: string, sources: array<int>>",
    )
    return segments.withColumn("plan", plan_udf("symbols", "stands")).select(
        "conversation.conv_id",
        "stretch",
        *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS),
        "plan.audit",
        transform("plan.sources", build_repaired_turn).alias("turns"),
    )


def _make_row_udf(function: Callable, result_type: str) -> Callable[..., Column]:
    """Wrap a row-wise ``function`` in a UDF that receives its columns in Arrow batches."""
    data_type = DataType.fromDDL(result_type)

    @arrow_udf(data_type)
    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(function, *(column.to_pylist() for column in columns))),
            to_arrow_type(data_type),
        )

    # Marked nondeterministic only to stop Spark from inlining the UDF into every expression that uses its result.
    return apply.asNondeterministic()
