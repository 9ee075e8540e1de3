"""Tests for conversation repair, checked against exhaustive edit search. All turns are synthetic."""

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise, product

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import read_records, rows
from vulnscope.llm import derivations
from vulnscope.llm.repair import (
    repair_conversations,
    repair_log,
    repair_report,
    repaired_turns,
)

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SPACES = " \t\n\v\f\r"


def brute_force_repair(turns, faults):
    """Return (cost, audit, repaired turns) for the cheapest edits that give a well-formed result.

    The search state is the normalized sequence of role initials so far. Only the best candidate
    for each state is retained.
    """

    def apply_edit(repairs, edit, cost, turn):
        for state, (total_cost, audit, output_turns) in repairs.items():
            next_state = re.sub(
                "^s?(ua)+ua", "ua", state + (turn[0][:1] or "?" if turn else "")
            )
            if re.fullmatch("s?(ua)*u?", next_state):
                yield next_state, (
                    total_cost + cost,
                    audit + edit,
                    output_turns + [turn] * bool(turn),
                )

    def select_best_per_state(*candidates):
        return dict(
            sorted((pair for group in candidates for pair in group), reverse=True)
        )

    def expand_with_inserts(repairs):
        for role in ("user", "assistant") * 2:
            repairs = select_best_per_state(
                repairs.items(), apply_edit(repairs, "I", 2, (role, ""))
            )
        return repairs

    repairs = expand_with_inserts({"": (0, "", [])})
    for (role, text), fault in zip(turns, faults):
        candidates = [apply_edit(repairs, "D", 3, None)]
        if fault in (None, "truncated"):
            candidates.append(apply_edit(repairs, "K", bool(fault), (role, text)))
            for new_role in "user", "assistant":
                candidates.append(
                    apply_edit(repairs, "R", 2 + bool(fault), (new_role, text))
                )
        repairs = expand_with_inserts(select_best_per_state(*candidates))
    return min(
        repair for state, repair in repairs.items() if re.fullmatch("(s?(ua)+)?", state)
    )


def reference_report(records):
    """Compute the expected report values from one conversation's (turn, role, text) rows."""

    def sort_key(row):
        turn, role, text = row
        return (
            turn is not None,
            turn or 0,
            role,
            text[:64],
            hashlib.sha256(text.encode()).digest(),
        )

    sorted_rows = sorted(
        ((turn, role or "", text or "") for turn, role, text in records), key=sort_key
    )
    turns = [row[1:] for row in sorted_rows]
    faults = []
    for position, (role, text) in enumerate(turns):
        last_char = text.rstrip(SPACES)[-1:]
        fault_flags = {
            "blank": not last_char,
            "duplicate": (role, text) in turns[:position],
        }
        faults.append(
            next(
                filter(fault_flags.get, fault_flags),
                None if last_char in ".!?" else "truncated",
            )
        )
    turn_numbers = {turn for turn, *_ in sorted_rows} - {None}
    gaps = (
        min(max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers), 2**63 - 1)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(turns)
    )
    cost, audit, repaired = brute_force_repair(turns, faults)
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
    return gaps, *fault_counts, illegal_transitions, cost, audit, digest


def reference_reports(records):
    conv_ids = sorted(
        {row[0] for row in records}, key=lambda conv_id: (conv_id is None, conv_id)
    )
    return [
        (n, *reference_report([row[1:] for row in records if row[0] == n]))
        for n in conv_ids
    ]


def generate_malformed_turns(rng, conv_id, length):
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    texts = [
        None,
        "",
        " \v\n",
        "Yes.",
        "Yes. \t",
        "Is it?",
        "cut of",
        "\xa0",
        "é!",
        "x" * 70,
    ]
    for turn in range(length):
        text = (
            rng.choice(texts)
            if rng.random() < 0.3
            else f"{'x' * 64}{turn}{rng.choice('...,')}"
        )
        yield conv_id, rng.choice([turn] * 6 + [turn - 1, 0, None]), rng.choice(
            roles
        ), text


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hi, how can I"),
        (1, 5, "assistant", " "),
        (1, 6, "user", "Bye!"),
        (2, 0, "system", "Nobody came."),
        (3, 7, "assistant", "Welcome."),
    ]
    repaired_df = repair_conversations(spark.createDataFrame(turns, SCHEMA))
    # KKDRDKI also costs 11, but ties go to the lexicographically smallest audit string.
    assert [row[:8] for row in rows(repair_report(repaired_df))] == [
        (1, 2, 1, 1, 1, 2, 11, "KKDDDR"),
        (2, 0, 0, 0, 0, 0, 3, "D"),
        (3, 0, 0, 0, 0, 0, 2, "IK"),
    ]
    assert rows(repaired_turns(repaired_df)) == [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 2, "assistant", "Bye!"),
        (3, 0, "user", ""),
        (3, 1, "assistant", "Welcome."),
    ]
    assert rows(repair_log(repaired_df)) == [
        (1, 0, "K", 0, "system", None, 0, "system"),
        (1, 1, "K", 1, "user", None, 1, "user"),
        (1, 2, "D", 1, "user", "duplicate", None, None),
        (1, 3, "D", 2, "user", "truncated", None, None),
        (1, 4, "D", 5, "assistant", "blank", None, None),
        (1, 5, "R", 6, "user", None, 2, "assistant"),
        (2, 0, "D", 0, "system", None, None, None),
        (3, 0, "I", None, None, None, 0, "user"),
        (3, 1, "K", 7, "assistant", None, 1, "assistant"),
    ]


def test_cheapest_edits_match_brute_force_for_all_short_conversations():
    for kinds in (
        "".join(symbols) for n in range(5) for symbols in product("suaoUAx", repeat=n)
    ):
        faults = [
            "blank" if k == "x" else "truncated" if k.isupper() else None for k in kinds
        ]
        expected = brute_force_repair(
            [(kind.lower(), "text") for kind in kinds], faults
        )
        actual = derivations.cheapest_edits(
            f"{kinds}$", derivations.OPEN, derivations.CLOSED
        )
        assert actual[:2] == expected[:2], kinds


@pytest.mark.parametrize("section_rows", [256, 5])
def test_repair_of_malformed_conversations_is_independent_of_section_size(
    spark, many_tasks, section_rows
):
    rng = random.Random(3)
    lengths = {**{n: rng.randint(1, 14) for n in range(60)}, None: 17, -1: 125, -2: 130}
    records = [
        row
        for conv_id, n in lengths.items()
        for row in generate_malformed_turns(rng, conv_id, n)
    ]
    records += [(-3, None, "user", "Again.")] * 40 + [
        (-4, 0, "user", "long " * 400_000 + "?")
    ]
    records += [(-5, -(2**63), "user", "First."), (-5, 2**63 - 1, "assistant", "Last.")]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rng.sample(records, len(records)), SCHEMA)
    )
    repaired_df = repair_conversations(turns_df, section_rows).checkpoint()
    assert rows(repair_report(repaired_df)) == reference_reports(records)
    assert (
        max(len(audit.replace("I", "")) for (audit,) in rows(repaired_df, "audit"))
        <= section_rows
    )


def test_turns_and_edits_are_numbered_consecutively_across_sections(spark, many_tasks):
    rng = random.Random(5)
    lengths = {1: 3, 2: 60, None: 30}
    records = [
        row
        for conv_id, n in lengths.items()
        for row in generate_malformed_turns(rng, conv_id, n)
    ]
    records += [(2, 30, "user", "")] * 25
    repaired_df = repair_conversations(
        spark.createDataFrame(records, SCHEMA), 10
    ).checkpoint()
    all_turns = rows(repaired_turns(repaired_df))
    all_edits = rows(repair_log(repaired_df))
    for conv_id, *_, audit, digest in reference_reports(records):
        input_turns, turns, edits = (
            [row[1:] for row in table if row[0] == conv_id]
            for table in (records, all_turns, all_edits)
        )
        transcript = "\n".join(f"{role}:{text}" for _, role, text in turns)
        assert hashlib.sha256(transcript.encode()).hexdigest() == digest
        assert [turn for turn, *_ in turns] == list(range(len(turns)))
        assert [edit[:2] for edit in edits] == list(enumerate(audit))
        assert [edit[5:] for edit in edits if edit[1] != "D"] == [
            turn[:2] for turn in turns
        ]
        originals = Counter(edit[2:4] for edit in edits if edit[1] != "I")
        assert originals == Counter((turn, role or "") for turn, role, _ in input_turns)


def test_sample_conversations_match_brute_force(spark, sample_dir):
    records = [tuple(row.values()) for row in read_records(sample_dir, "conversations")]
    turns_df = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    assert rows(repair_report(repair_conversations(turns_df))) == reference_reports(
        records
    )


def test_empty_input_produces_empty_output(spark):
    repaired_df = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert all(
        view(repaired_df).isEmpty()
        for view in (repair_report, repaired_turns, repair_log)
    )
