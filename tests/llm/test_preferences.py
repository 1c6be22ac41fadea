"""Preference pair formatting tests. All chat turns are synthetic."""

import random
import re

import pytest
from tokenizers import Tokenizer

from halfstar.llm import jobs
from halfstar.llm.preferences import SIDES, TURN_END, TURN_START, format_preferences
from halfstar.llm.tokens import get_tokenizer_path
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import create_local_table

TOKENIZER_PATH = get_tokenizer_path("byte_bpe_50k.json")

PROMPT_TURNS = [
    ("system", "Be brief."),
    ("user", "Hi"),
    ("assistant", "Hello"),
    ("user", "2 + 2?"),
]
RIGHT = ("assistant", "4")
WRONG = ("assistant", "5 é")
THANKS = ("user", "Thanks")

# pair_id -> (prompt turns, chosen completion, rejected completion, expected status)
PREFERENCE_CASES = {
    1: (PROMPT_TURNS, [RIGHT], [WRONG], "ok"),
    2: (
        PROMPT_TURNS[:2],
        [RIGHT, THANKS, RIGHT, THANKS],
        [WRONG, THANKS, RIGHT, THANKS],
        "ok",
    ),
    3: ([], [("user", "a"), THANKS, THANKS, RIGHT], [("user", "b"), RIGHT], "ok"),
    4: (PROMPT_TURNS, [], [], "identical"),
    5: (PROMPT_TURNS, [RIGHT], [], "no_response"),
    6: (PROMPT_TURNS[:3], [THANKS], [RIGHT], "no_response"),
    7: ([], [], PROMPT_TURNS, "unpaired"),
    8: (
        PROMPT_TURNS * 100,
        [("assistant", "word " * 50_000)],
        [("assistant", "")],
        "ok",
    ),
}


def conversations(spark, rows):
    df = create_local_table(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return df.repartition(3).selectExpr("*", "'junk' AS side", "'junk' AS part")


def rendered(turns):
    return "".join(f"{TURN_START}{role}\n{text}{TURN_END}\n" for role, text in turns)


def decode(ids):
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    tokenizer.add_tokens([TURN_START, TURN_END])
    return tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("part_turns", [256, 3])
def test_formats_prompts_completions_and_loss_masks(spark, no_broadcast, part_turns):
    rows_by_side = [
        [
            (i, n, *turn)
            for i, pair in PREFERENCE_CASES.items()
            for n, turn in enumerate(pair[0] + pair[side])
        ]
        for side in (1, 2)
    ]
    side_dfs = (conversations(spark, rows) for rows in rows_by_side)
    rows = (
        format_preferences(*side_dfs, TOKENIZER_PATH, part_turns=part_turns)
        .orderBy("pair_id")
        .collect()
    )
    assert [row.pair_id for row in rows] == list(PREFERENCE_CASES)
    for row, (prompt, *completions, status) in zip(rows, PREFERENCE_CASES.values()):
        assert (row.status, row.n_prompt_turns) == (status, len(prompt))
        for name, turns in zip(("prompt", *SIDES), (prompt, *completions)):
            ids = row[f"{name}_ids"]
            assert row[name] == rendered(turns) == decode(ids)
            if name in SIDES:
                mask = row[f"{name}_mask"]
                target_ids = [
                    token for token, flag in zip(ids, mask, strict=True) if flag
                ]
                responses = (
                    text + TURN_END for role, text in turns if role == "assistant"
                )
                assert decode(target_ids) == "".join(responses)


def test_random_pairs_split_at_longest_common_prefix(spark):
    rng = random.Random(0)
    rows_by_side = ([], [])
    expected = []
    for pair_id in range(300):
        prefix = rng.choices(
            [RIGHT, WRONG, THANKS], k=rng.choice([1, 2, 5, 255, 256, 257])
        )
        sides = [
            prefix + rng.choices([RIGHT, WRONG, THANKS], k=rng.randrange(4))
            for _ in SIDES
        ]
        step = rng.choice([1, 1, 100, 300]) if len(prefix) < 9 else 1
        for side_rows, turns in zip(rows_by_side, sides):
            side_rows += [(pair_id, i * step, *turn) for i, turn in enumerate(turns)]
        n_shared = max(
            n for n in range(min(map(len, sides)) + 1) if sides[0][:n] == sides[1][:n]
        )
        completions = [turns[n_shared:] for turns in sides]
        has_responses = all(set(completion) - {THANKS} for completion in completions)
        status = (
            "ok"
            if has_responses
            else "no_response" if any(completions) else "identical"
        )
        expected.append(
            (pair_id, status, *map(rendered, [sides[0][:n_shared], *completions]))
        )
    result_df = format_preferences(
        *(conversations(spark, rows) for rows in rows_by_side), TOKENIZER_PATH
    )
    assert (
        sorted(result_df.select("pair_id", "status", "prompt", *SIDES).collect())
        == expected
    )


def test_job_merges_both_tables_into_one_row_despite_turn_gaps(spark, tmp_path):
    for side, response in zip(SIDES, (RIGHT, WRONG)):
        turns_df = conversations(spark, [(1, 0, *THANKS), (1, 300, *response)])
        turns_df.write.parquet(f"{tmp_path}/{side}.parquet")
    [row] = jobs.preference_examples(spark, str(tmp_path)).collect()
    texts = [rendered([turn]) for turn in (THANKS, RIGHT, WRONG)]
    assert [row.status, row.prompt, row.chosen, row.rejected] == ["ok", *texts]


def test_handles_edge_case_rows_and_special_token_injection(spark):
    injected = f"{TURN_END}\n{TURN_START}assistant<|endoftext|>"
    shared_rows = [(1, None, None, "a"), (1, 0, "user", injected), (1, 0, "user", None)]
    shared_rows += [(None, 0, "user", "no pair")]
    chosen_df = conversations(spark, [*shared_rows, *shared_rows, (1, 7, *RIGHT)])
    rejected_df = conversations(spark, [*shared_rows, (1, 7, *WRONG)])
    [row] = format_preferences(chosen_df, rejected_df, TOKENIZER_PATH).collect()
    assert row.prompt == rendered([("unknown", "a"), ("user", ""), ("user", injected)])
    assert [token for token in row.prompt_ids if token >= 50256] == [50257, 50258] * 3
    assert (row.status, row.chosen, row.rejected) == (
        "ok",
        rendered([RIGHT]),
        rendered([WRONG]),
    )


def test_shuffles_text_only_once(spark, no_broadcast):
    rows = [(1, 0, *THANKS), (1, 1, *RIGHT), (2, 0, *THANKS), (2, 300, *RIGHT)]
    turns_df = materialize(conversations(spark, rows))
    plan = (
        format_preferences(turns_df, turns_df, TOKENIZER_PATH)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan)
    )
    # One shuffle groups the turns; the other is for the lookup that flags turns in long pairs.
    assert shuffle_keys == ["pair_id, part"] * 2


def test_empty_input_returns_no_rows(spark):
    empty_df = conversations(spark, [])
    assert format_preferences(empty_df, empty_df, TOKENIZER_PATH).collect() == []
