"""Which counts of a published table to withhold, so that small ones stay secret.

A table has a cell for each row and column and totals of both.  Each row and
each column gives one equation: its cells add up to its total.  Seen as a
graph, rows and columns (the totals among them) are nodes and withheld cells
are edges; a withheld cell can be worked out exactly if its edge lies on no cycle.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

Cell = tuple[Hashable, Hashable]


def derivable(cells: Iterable[Cell]) -> set[Cell]:
    """Those of the withheld ``cells`` (row, column) that follow from all others: the bridges of the graph."""
    around: dict[tuple, list[tuple[tuple, Cell]]] = {}
    for cell in cells:
        row, column = ("row", cell[0]), ("column", cell[1])
        around.setdefault(row, []).append((column, cell))
        around.setdefault(column, []).append((row, cell))
    found, entered, lowest = set(), {}, {}
    for root in around:
        if root in entered:
            continue
        entered[root] = lowest[root] = len(entered)
        path = [(root, None, iter(around[root]))]
        while path:
            node, came_by, rest = path[-1]
            for other, cell in rest:
                if other not in entered:
                    entered[other] = lowest[other] = len(entered)
                    path.append((other, cell, iter(around[other])))
                    break
                if cell != came_by:
                    lowest[node] = min(lowest[node], entered[other])
            else:
                path.pop()
                if path:
                    before = path[-1][0]
                    lowest[before] = min(lowest[before], lowest[node])
                    if lowest[node] > entered[before]:
                        found.add(came_by)
    return found


def withheld(counts: dict[Cell, int], least: int) -> set[Cell]:
    """Cells to withhold: all below ``least``, and no more others than their secrecy needs.

    A row or column None holds totals.  Starts with everything withheld and
    publishes one count after the other, totals and large ones first, unless a
    small one would follow from it.  A count that cannot be published at its turn
    cannot be later either, since fewer cells are withheld then.
    """
    small = {cell for cell, n in counts.items() if n < least}
    hidden = set(counts) if small else set()
    for cell in sorted(counts.keys() - small, key=lambda c: (-c.count(None), -counts[c], str(c))):
        if cell in hidden:
            follows = derivable(hidden - {cell})
            if not follows & small:
                hidden -= {cell} | follows
    return hidden


def protect(cells: DataFrame, table: str, row: str, column: str, count: str, least: int) -> DataFrame:
    """``cells`` with ``count`` NULL where it must be withheld; each value of ``table`` is a table of its own.

    A total has NULL as its row or column.  One task handles one table, so
    ``cells`` has to be aggregated: its size is that of the publication.
    """
    def hide(found: pa.Table) -> pa.Table:
        keys = list(zip(found[row].to_pylist(), found[column].to_pylist()))
        hidden = withheld(dict(zip(keys, found[count].to_pylist())), least)
        shown = [None if key in hidden else n for key, n in zip(keys, found[count].to_pylist())]
        return found.set_column(found.schema.get_field_index(count), count, pa.array(shown, pa.int64()))

    return cells.groupBy(table).applyInArrow(hide, cells.schema)
