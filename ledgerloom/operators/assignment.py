"""Which header serves which column when every alias may fall back on its second choice."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Alias = tuple[int, str, str]  # entry, source header, target column


def heaviest_matching(weights: list[dict[int, int]]) -> list[int | None]:
    """The column of each row, or none, so that no column serves twice and the weights add up to the most.

    ``weights`` has the positive weights of each row's possible columns. Rows are
    added one by one along the path that costs the least.
    """
    columns = sorted({c for row in weights for c in row})
    free = len(columns)  # a column of its own for each row, worth nothing
    n, m = len(weights), free + len(weights)
    barred = 1 + sum(max(row.values(), default=0) for row in weights)
    price = lambda i, j: 0 if j >= free else -weights[i].get(columns[j], -barred)
    of_row, of_column, holder = [0] * n, [0] * m, [-1] * m
    for new in range(n):
        reach, back, done = [None] * m, [-1] * m, [False] * m
        row, at = new, -1
        while row >= 0:
            for j in range(m):
                if not done[j]:
                    step = price(row, j) - of_row[row] - of_column[j]
                    if reach[j] is None or step < reach[j]:
                        reach[j], back[j] = step, at
            nearest = min((j for j in range(m) if not done[j]), key=lambda j: reach[j])
            move = reach[nearest]
            of_row[new] += move
            for j in range(m):
                if done[j]:
                    of_row[holder[j]] += move
                    of_column[j] -= move
                elif reach[j] is not None:
                    reach[j] -= move
            done[nearest], at, row = True, nearest, holder[nearest]
        while at >= 0:
            holder[at] = holder[back[at]] if back[at] >= 0 else new
            at = back[at]
    found: list[int | None] = [None] * n
    for j in range(free):
        if holder[j] >= 0 and columns[j] in weights[holder[j]]:
            found[holder[j]] = columns[j]
    return found


def best_headers(layout: list[str], aliases: list[Alias]) -> dict[str, str | None]:
    """The header of each target column: most equal headers, then most aliases served, then the leftmost for the highest entries."""
    width, ordered = len(layout), sorted(aliases)
    served = (width + 1) ** len(ordered)
    equal = served * (len(ordered) + 1)
    weights = []
    for rank, (_, source, _) in enumerate(ordered):
        fits = {}
        for pos, header in enumerate(layout):
            if header == source or source.lower() in header.lower() or header.lower() in source.lower():
                fits[pos] = (width - pos) * (width + 1) ** rank + served + equal * (header == source)
        weights.append(fits)
    chosen = heaviest_matching(weights)
    taken = {pos for pos in chosen if pos is not None}
    best: dict[str, str | None] = {}
    for target in dict.fromkeys(target for *_, target in ordered):
        own = [pos for pos, (*_, t) in zip(chosen, ordered) if t == target and pos is not None]
        own = own or [pos for pos, header in enumerate(layout) if header == target and pos not in taken]
        best[target] = layout[min(own)] if own else None
    return best


def best_header_assignment(layouts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per layout and target column the best header and the one that the load reads.

    ``layouts`` has one row per distinct ``layout`` with the column that each of its
    headers is ``mapped`` to, so the search runs once however many workbooks share it.
    """
    rules = [tuple(r) for r in aliases.select("entry_idx", "source_header", "target_column").collect()]  # a fixed, small table

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(list(layout), target, header) for layout in batch["layout"] for target, header in best_headers(list(layout), rules).items()]
            yield pd.DataFrame(rows, columns=["layout", "target_column", "best_header"])

    best = layouts.select("layout").mapInPandas(solved, "layout array<string>, target_column string, best_header string")
    at = F.array_position(F.transform("mapped", lambda c: F.coalesce(c, F.lit(""))), F.col("target_column")).cast("int")
    loaded = F.when(at > 0, F.get("layout", at - 1))
    return best.join(layouts.select("layout", "mapped"), "layout").select("layout", "target_column", "best_header", loaded.alias("loaded_header"))
