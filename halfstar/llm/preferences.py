"""Format preference pairs for training as a shared prompt and two completions with loss masks.

Each turn is rendered as `<|im_start|>role\\ntext<|im_end|>\\n`. The two special tokens use the
first ids after the tokenizer's vocabulary, so input text cannot spoof them.

Turns are shuffled once into parts of bounded size. Almost all pairs fit in a single part, so their
status is computed locally. Only multi-part pairs need a second pass: their status is aggregated
across parts, and the parts are rendered separately and merged into one row as the last step.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.measures import sql_columns
from halfstar.llm.arrays import (
    ROW_OVERHEAD_BYTES,
    split_by_weight,
    counts_to_offsets,
    ranges,
    estimate_row_bytes,
)
from halfstar.llm.sharing import share
from halfstar.llm.tokens import Encoder
from halfstar.operators.skew import attach
from halfstar.sources.scratch import materialize, materialize_with_metrics

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SIDES = ("chosen", "rejected")

# Consecutive turn numbers per part. Each part is sorted, compared and encoded as a unit.
TURNS_PER_PART = 256

# Pair status, derived from `_part_summary_columns` for a single part or aggregated over all parts.
STATUS_EXPR = """CASE
    WHEN NOT (has_chosen AND has_rejected) THEN 'unpaired'
    WHEN parting IS NULL THEN 'identical'
    WHEN chosen_responds AND rejected_responds THEN 'ok'
    ELSE 'no_response'
END"""

RENDERED_SCHEMA = (
    "pair_id long, part long, status string, n_prompt_turns int,"
    " prompt string, prompt_ids array<int>,"
    " chosen string, chosen_ids array<int>, chosen_mask array<boolean>,"
    " rejected string, rejected_ids array<int>, rejected_mask array<boolean>"
)


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer_path: str,
    trained_role: str = "assistant",
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Split each conversation pair after its longest common prefix of turns, and render it.

    Both inputs have `conv_id`, `turn`, `role` and `text`. Paired conversations share an id and use
    the same turn numbering. Returns `pair_id`, `status`, `n_prompt_turns`, the text and token ids
    of `prompt`, `chosen` and `rejected`, and a loss mask per completion. The mask is true for the
    text and end token of `trained_role` turns. The prompt is always excluded from the loss.

    Each pair produces one row regardless of length; `part_turns` only controls how the work is
    partitioned. The status is `ok`, `identical`, `unpaired` (one side is missing) or `no_response`
    (a completion has no trainable tokens).

    Null roles become `unknown`, null texts become empty, null turn numbers sort before turn 0, and
    rows with a null id are dropped. Identical rows are deduplicated, and ties on turn number are
    broken by role and text. Texts are never truncated, other columns are ignored, and empty inputs
    produce an empty result.
    """
    turns = _prepare_turns(chosen, "chosen").union(_prepare_turns(rejected, "rejected"))
    turns = turns.withColumn(
        "part", F.expr(f"greatest(entry.turn, 0) div {int(part_turns)}")
    )
    summary_cols = _part_summary_columns(trained_role)
    encoder = share(chosen.sparkSession, Encoder(tokenizer_path, plain_specials=True))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = (
                sum(_text_bytes(batch[name]) for name in ("prompt", *SIDES))
                + ROW_OVERHEAD_BYTES
            )
            for start, end in split_by_weight(sizes, 1 << 18):
                yield _render_pairs(batch[start:end], encoder.value, trained_role)

    def format_single_part_pairs(parts: DataFrame) -> DataFrame:
        with_status = parts.withColumns(summary_cols).selectExpr(
            "*", f"{STATUS_EXPR} AS status"
        )
        return (
            _split_prompt(with_status, F.col("n_common"))
            .mapInArrow(render, RENDERED_SCHEMA)
            .drop("part")
        )

    long_pairs, metrics = materialize_with_metrics(
        turns.filter("part > 0").select("pair_id").distinct(), n_long="count(*)"
    )
    if not metrics["n_long"]:
        return format_single_part_pairs(_parts(turns))
    long_pair_parts = materialize(_parts(attach(turns, "inner", pair_id=long_pairs)))
    statuses = _resolve_pair_status(long_pair_parts, summary_cols)
    join_keys = ["pair_id", "part"]
    split_parts = _split_prompt(
        long_pair_parts.join(statuses, join_keys), F.expr("if(has_parted, 0, n_common)")
    )
    merged = materialize(_merge_parts(split_parts.mapInArrow(render, RENDERED_SCHEMA)))
    return format_single_part_pairs(
        _parts(turns).join(statuses, join_keys, "left_anti")
    ).unionByName(merged)


def _split_prompt(parts: DataFrame, n_prompt_turns: Column) -> DataFrame:
    return parts.select(
        *("pair_id", "part", "status"),
        n_prompt_turns.alias("n_prompt_turns"),
        F.slice("chosen", 1, n_prompt_turns).alias("prompt"),
        *(_turns_after(side, n_prompt_turns).alias(side) for side in SIDES),
    )


def _merge_parts(rendered: DataFrame) -> DataFrame:
    """Merge each pair into one row, concatenating its text and array columns in part order."""
    dtypes = dict(rendered.drop("pair_id", "part", "status", "n_prompt_turns").dtypes)
    pairs = rendered.groupBy("pair_id", "status").agg(
        F.sum("n_prompt_turns").cast("int").alias("n_prompt_turns"),
        F.sort_array(F.collect_list(F.struct("part", *dtypes))).alias("parts"),
    )
    concatenated_cols = {
        name: (
            F.array_join(f"parts.{name}", "")
            if dtype == "string"
            else F.flatten(f"parts.{name}")
        )
        for name, dtype in dtypes.items()
    }
    return pairs.withColumns(concatenated_cols).drop("parts")


def _prepare_turns(conversations: DataFrame, side: str) -> DataFrame:
    entry = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    return conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("pair_id"),
        F.lit(side).alias("side"),
        entry.alias("entry"),
    )


def _parts(turns: DataFrame) -> DataFrame:
    """Collect each side's sorted turns per pair and part, with common prefix length `n_common`."""
    return (
        turns.repartition("pair_id", "part")
        .groupBy("pair_id", "part")
        .agg(*(_collect_sorted_turns(side).alias(side) for side in SIDES))
        .withColumn("n_common", _common_prefix_length())
    )


def _collect_sorted_turns(side: str) -> Column:
    return F.sort_array(F.collect_set(F.when(F.col("side") == side, F.col("entry"))))


def _common_prefix_length() -> Column:
    matches = F.zip_with(*SIDES, lambda left, right: left.eqNullSafe(right))
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _turns_after(side: str, n_turns: Column) -> Column:
    return F.slice(side, n_turns + 1, F.size(side))


def _part_summary_columns(trained_role: str) -> dict[str, Column]:
    """Build the per-part status inputs. `parting` is the part number if its two sides differ."""

    def has_response(turns: Column | str) -> Column:
        return F.exists(turns, lambda turn: turn["role"] == trained_role)

    sides_differ = F.col("n_common") < F.greatest(*map(F.size, SIDES))
    summary_cols = {"parting": F.when(sides_differ, F.col("part"))}
    for side in SIDES:
        summary_cols[f"has_{side}"] = F.size(side) > 0
        summary_cols[f"{side}_responds"] = has_response(
            _turns_after(side, F.col("n_common"))
        )
        summary_cols[f"{side}_response_part"] = F.when(
            has_response(side), F.col("part")
        )
    return summary_cols


def _resolve_pair_status(
    parts: DataFrame, summary_cols: dict[str, Column]
) -> DataFrame:
    """Return each part's pair `status` and `has_parted` (the sides diverged in an earlier part)."""
    summaries = materialize(
        parts.withColumns(summary_cols).select("pair_id", "part", *summary_cols)
    )
    agg_exprs = ["min(parting) AS parting"]
    for side in SIDES:
        has_later_response = f"max({side}_response_part) > min(parting)"
        agg_exprs.append(f"bool_or(has_{side}) AS has_{side}")
        agg_exprs.append(
            f"min_by({side}_responds, parting) OR {has_later_response} AS {side}_responds"
        )
    pairs = summaries.groupBy("pair_id").agg(*sql_columns(*agg_exprs))
    return materialize(
        summaries.select("pair_id", "part")
        .join(pairs, "pair_id")
        .selectExpr(
            "pair_id",
            "part",
            f"{STATUS_EXPR} AS status",
            "part > parting AS has_parted",
        )
    )


def _text_bytes(turns: pa.ListArray) -> np.ndarray:
    offsets = counts_to_offsets(turns.value_lengths().to_numpy())
    return np.diff(
        counts_to_offsets(estimate_row_bytes(turns.flatten().field("text")))[offsets]
    )


def _render_pairs(
    pairs: pa.RecordBatch, encoder: Encoder, trained_role: str
) -> pa.RecordBatch:
    result = {
        name: pairs[name] for name in ("pair_id", "part", "status", "n_prompt_turns")
    }
    for name in ("prompt", *SIDES):
        result[name], result[f"{name}_ids"], mask = _render_turns(
            pairs[name], encoder, trained_role
        )
        if name in SIDES:
            result[f"{name}_mask"] = mask
    return pa.record_batch(result)


def _render_turns(
    turn_lists: pa.ListArray, encoder: Encoder, trained_role: str
) -> tuple[pa.Array, ...]:
    """Return the rendered text, token ids and loss mask for each list of turns."""
    turns = turn_lists.flatten()
    turn_offsets = counts_to_offsets(turn_lists.value_lengths().to_numpy())
    roles = turns.field("role")
    texts = turns.field("text")
    headers = pc.binary_join_element_wise(roles, "\n", "")
    rendered = pc.binary_join_element_wise(
        TURN_START, headers, texts, TURN_END + "\n", ""
    )

    # Gather each turn from five spans of one buffer: start token, header, text, end token, newline.
    token_ids, offsets = encoder.encode(
        pa.concat_arrays([headers, texts, pa.array(["\n"])])
    )
    token_ids = np.append(token_ids, [encoder.n_ids, encoder.n_ids + 1]).astype(
        np.int32
    )
    offsets = np.append(offsets, offsets[-1] + [1, 2])
    header_idx = np.arange(len(turns))
    newline_idx = np.full(len(turns), 2 * len(turns))
    spans = np.stack(
        [
            newline_idx + 1,
            header_idx,
            header_idx + len(turns),
            newline_idx + 2,
            newline_idx,
        ],
        axis=1,
    )
    sizes = np.diff(offsets)[spans]
    span_mask = np.outer(
        pc.equal(roles, trained_role), [False, False, True, True, False]
    )
    id_offsets = counts_to_offsets(sizes.sum(axis=1))[turn_offsets].astype(np.int32)
    return (
        pc.binary_join(
            pa.ListArray.from_arrays(turn_offsets.astype(np.int32), rendered), ""
        ),
        pa.ListArray.from_arrays(
            id_offsets, token_ids[ranges(offsets[spans].ravel(), sizes.ravel())]
        ),
        pa.ListArray.from_arrays(
            id_offsets, np.repeat(span_mask.ravel(), sizes.ravel())
        ),
    )
