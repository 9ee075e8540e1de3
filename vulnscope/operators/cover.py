"""Greedy maximum coverage over weighted sets."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, arrays_overlap, desc, explode, lit

# Number of top candidates whose overlaps are collected per iteration (at most 2 ** 12 rows).
_SHORTLIST_SIZE = 12


def greedy_cover(sets: DataFrame, max_items: int) -> list[str]:
    """Greedily select up to `max_items` items, each covering the most remaining weight.

    `sets` has an `items` array of distinct strings and a positive `weight`. Ties go to the item
    that sorts first. Marginal gains never increase, so selections match the exact greedy result as
    long as the best shortlisted item beats the last known gain of the best excluded item. This
    allows several items to be selected for every two passes over the data.
    """
    selected: list[str] = []
    while len(selected) < max_items:
        uncovered = (
            sets.where(~arrays_overlap("items", lit(selected))) if selected else sets
        )
        candidates = (
            uncovered.select(explode("items").alias("item"), "weight")
            .groupBy("item")
            .agg(F.sum("weight").alias("gain"))
            .orderBy(desc("gain"), "item")
            .take(_SHORTLIST_SIZE + 1)
        )
        if not candidates:
            break
        shortlist = [candidate.item for candidate in candidates[:_SHORTLIST_SIZE]]
        overlaps = (
            uncovered.groupBy(array_intersect(lit(shortlist), "items").alias("items"))
            .agg(F.sum("weight").alias("weight"))
            .collect()
        )
        best_excluded = (
            candidates[_SHORTLIST_SIZE] if len(candidates) > _SHORTLIST_SIZE else None
        )
        selected += _select_guaranteed_choices(shortlist, overlaps, best_excluded)
    return selected[:max_items]


def _select_guaranteed_choices(
    shortlist: list[str], overlaps: list[Row], best_excluded: Row | None
) -> list[str]:
    selected = []
    while True:
        gains = {
            item: sum(overlap.weight for overlap in overlaps if item in overlap.items)
            for item in shortlist
        }
        best = min(shortlist, key=lambda item: (-gains[item], item))
        below_bound = best_excluded is not None and (
            -best_excluded.gain,
            best_excluded.item,
        ) < (-gains[best], best)
        if gains[best] == 0 or below_bound:
            return selected
        selected.append(best)
        overlaps = [overlap for overlap in overlaps if best not in overlap.items]
