"""Minimum-cost edits that make a conversation well-formed, as a lightest derivation problem.

An item `(position, state)` means that the rows before `position` can be edited into a prefix that
ends in `state`. An edit derives one item from another, and a section transition derives the item at
the end of a whole section. Each deduction adds to the cost and appends to the audit string (the
edit script), so `(cost, audit)` never decreases. Deductions also preserve ordering, because of two
equal-cost audits of the same item, neither is a prefix of the other. An item is therefore final
when it is first popped from the priority queue (Knuth, "A Generalization of Dijkstra's Algorithm",
1977).

Rows are encoded in the string `kinds`, one character each: the role's initial (`s`, `u` or `a`, or
`o` for any other role), in upper case if the text is truncated, or `DOOMED` if the row must be
deleted. `END` follows the last row.
"""

import heapq
from collections.abc import Callable, Collection, Iterator, Sequence

# States of the repaired prefix. CLOSED is reachable only from OPEN or ANSWERED.
STATES = OPEN, INSTRUCTED, ASKED, ANSWERED, CLOSED = range(5)
_ROLE_TRANSITIONS = {
    (OPEN, "s"): INSTRUCTED,
    (OPEN, "u"): ASKED,
    (INSTRUCTED, "u"): ASKED,
    (ANSWERED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
}

DOOMED, END = "x", "$"

KEEP, REROLE, DELETE, INSERT = "KRDI"
_EDIT_COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
_TRUNCATED_COST = 1

Item = tuple[int, int]
Deductions = Callable[[Item], Iterator[tuple[Item, int, str]]]

# A transition across a section: (start state, end state, minimum cost).
SectionTransition = Sequence[int]


def find_min_cost_derivations(
    axiom: Item, deductions: Deductions, goals: Collection[Item]
) -> dict[Item, tuple[int, str]]:
    """Return the minimum `(cost, audit)` for each goal derivable from the axiom."""
    queue = [(0, "", axiom)]
    visited = set()
    results = {}
    while queue and len(results) < len(goals):
        cost, audit, item = heapq.heappop(queue)
        if item in visited:
            continue
        visited.add(item)
        if item in goals:
            results[item] = cost, audit
        for next_item, step_cost, edit in deductions(item):
            if next_item not in visited:
                heapq.heappush(queue, (cost + step_cost, audit + edit, next_item))
    return results


def cheapest_edits(kinds: str, before: int, after: int) -> tuple[int, str, list[tuple]]:
    """Return the cost, audit and repaired rows of the minimum-cost edits between two states.

    Each repaired row is `(source position, new role)`. The position is None for an inserted row,
    and the role is None for a row that is kept as is.
    """
    goal = len(kinds), after
    cost, audit = find_min_cost_derivations(
        (0, before), _edit_deductions(kinds), [goal]
    )[goal]
    position, state, repaired = 0, before, []
    for edit in audit:
        if edit != DELETE:
            role = None if edit == KEEP else _expected_role(state)
            repaired.append((None if edit == INSERT else position, role))
            state = _ROLE_TRANSITIONS[state, (role or kinds[position].lower())[0]]
        position += edit != INSERT
    return cost, audit, repaired


def row_passages(kinds: str) -> list[SectionTransition]:
    """Return all transitions across a section of rows, sorted by audit string."""
    return _compute_section_transitions(_edit_deductions(kinds), len(kinds))


def joined_passages(
    sections: Sequence[Sequence[SectionTransition]],
) -> list[SectionTransition]:
    """Return all composed transitions across consecutive sections, sorted by audit string."""
    return _compute_section_transitions(_section_deductions(sections), len(sections))


def route(
    sections: Sequence[Sequence[SectionTransition]], before: int, after: int
) -> list[SectionTransition]:
    """Return each section's transition on the minimum-cost path between two states."""
    goal = len(sections), after
    _, encoded_ranks = find_min_cost_derivations(
        (0, before), _section_deductions(sections), [goal]
    )[goal]
    return [
        transitions[ord(rank)] for transitions, rank in zip(sections, encoded_ranks)
    ]


def _expected_role(state: int) -> str:
    return "assistant" if state == ASKED else "user"


def _edit_deductions(kinds: str) -> Deductions:
    """Build the deduction rules for row edits.

    A row is inserted only before another row or `END`, so never at the end of a section.
    """

    def deduce(item: Item) -> Iterator[tuple[Item, int, str]]:
        position, state = item
        if position == len(kinds):
            return
        kind = kinds[position]
        expected_state = _ROLE_TRANSITIONS[state, _expected_role(state)[0]]
        yield (position, expected_state), _EDIT_COSTS[INSERT], INSERT
        if kind == END:
            if state in (OPEN, ANSWERED):
                yield (position + 1, CLOSED), 0, ""
            return
        yield (position + 1, state), _EDIT_COSTS[DELETE], DELETE
        if kind != DOOMED:
            penalty = _TRUNCATED_COST * kind.isupper()
            yield (position + 1, expected_state), _EDIT_COSTS[REROLE] + penalty, REROLE
            if (state, kind.lower()) in _ROLE_TRANSITIONS:
                yield (
                    position + 1,
                    _ROLE_TRANSITIONS[state, kind.lower()],
                ), _EDIT_COSTS[KEEP] + penalty, KEEP

    return deduce


def _section_deductions(sections: Sequence[Sequence[SectionTransition]]) -> Deductions:
    """Build the deduction rules for section transitions, using ranks in place of audits.

    No audit of a section is a prefix of another, so the ranks sort the same way as the audits.
    """

    def deduce(item: Item) -> Iterator[tuple[Item, int, str]]:
        position, state = item
        transitions = sections[position] if position < len(sections) else ()
        for rank, (before, after, cost) in enumerate(transitions):
            if before == state:
                yield (position + 1, after), cost, chr(rank)

    return deduce


def _compute_section_transitions(
    deductions: Deductions, length: int
) -> list[SectionTransition]:
    goals = {(length, state) for state in STATES}
    derivations = [
        (audit, before, after, cost)
        for before in STATES[:CLOSED]
        for (_, after), (cost, audit) in find_min_cost_derivations(
            (0, before), deductions, goals
        ).items()
    ]
    return [derivation[1:] for derivation in sorted(derivations)]
