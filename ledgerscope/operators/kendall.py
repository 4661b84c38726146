"""Exact Kendall tau-b of column pairs over rows where both are present, without emitting row pairs.

Each column is cut at estimated quantiles into slices: one for each cut value and one for the values between two
neighbouring cuts. A value that many rows share is a cut, so slices between cuts stay small whatever the skew.
Every discordant row pair is counted in exactly one place:

* in different slices of both columns: from the table of rows per pair of slices (a 2-D prefix sum);
* in the same slice of the first column: within that slice, by the values of both columns;
* in the same slice of the second column only: within that slice, by its values and the slices of the first.

The rows of a slice between cuts meet in one task, which counts inversions with numpy for all partner columns at once.
The rows of a cut value are tied and aren't moved at all. Ties are counted in the same two passes. The estimates decide
how large the slices are, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.ranks import materialize

#: Cuts per column, and the rows that a slice between two cuts should have.
MAX_BLOCKS = 512
MIN_BLOCK_ROWS = 250_000


def count_inversions(values: np.ndarray) -> int:
    """Pairs i < j with values[i] > values[j].

    The positions in value order form a permutation, filled up to a power of two. It is split by one bit after the
    other, from the highest: in a group of equal higher bits half of the numbers have the bit, so the ones that stand
    before a zero follow from the places of the zeros.
    """
    m = len(values)
    if m < 2:
        return 0
    bits = int(m - 1).bit_length()
    v = np.arange(1 << bits, dtype=np.int32 if bits < 31 else np.int64)
    v[:m] = np.argsort(values, kind="stable")
    total = 0
    for bit in range(bits - 1, -1, -1):
        half = 1 << bit
        one = (v >> bit & 1).astype(bool)
        zeros = np.flatnonzero(~one)
        total += int((zeros & (2 * half - 1)).sum()) - (len(v) // (2 * half)) * (half * (half - 1) // 2)
        v = np.concatenate([v[zeros].reshape(-1, half), v[one].reshape(-1, half)], axis=1).ravel()
    return total


def cross_cell_pairs(cells: np.ndarray) -> int:
    """Σ over cells (x2, y2) of N[x2, y2] · #rows with x1 < x2 and y1 > y2."""
    if cells.size == 0:
        return 0
    rows_before = np.cumsum(cells, axis=0) - cells
    above = np.cumsum(rows_before[:, ::-1], axis=1)[:, ::-1] - rows_before
    return int(np.sum(cells.astype(object) * above.astype(object)))


def _tied(*sorted_keys: np.ndarray, of: np.ndarray | None = None) -> int:
    """Row pairs with equal keys, which lie next to each other; only those where ``of`` holds, if given."""
    starts = np.flatnonzero(np.concatenate([[True], np.any([k[1:] != k[:-1] for k in sorted_keys], axis=0)]))
    size = np.diff(np.append(starts, len(sorted_keys[0])))
    return int(((size * (size - 1) // 2) if of is None else (size * (size - 1) // 2)[of[starts]]).sum())


def _slices(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Slice 2k lies below cut k, slice 2k + 1 is its value; -1 is a missing value."""
    at = np.searchsorted(cuts, values)
    on_cut = cuts[np.minimum(at, len(cuts) - 1)] == values if len(cuts) else np.zeros(len(values), bool)
    return np.where(np.isnan(values), -1, 2 * at + on_cut)


def _slice_counts(pdf: pd.DataFrame, columns: int) -> pd.DataFrame:
    """Of one slice of one column, for each partner column: discordant, tied and doubly tied row pairs within it."""
    own = int(pdf["own"].iloc[0])
    values = pdf[[f"v{i}" for i in range(columns)]].to_numpy(float)
    values = values[np.argsort(values[:, own], kind="stable")]
    found = []
    for other in range(columns):
        both = values[~np.isnan(values[:, other])]
        if other == own or len(both) < 2:
            continue
        x, y = both[:, own], both[:, other]
        if (x[1:] == x[:-1]).any():
            order = np.lexsort((y, x))
            x, y = x[order], y[order]
        # Partners before the own column come as slices, in which only those of cuts hold equal values.
        found.append((own, other, count_inversions(y), _tied(x), _tied(x, y, of=None if other > own else y % 2 == 1)))
    return pd.DataFrame(found, columns=["own", "other", "discordant", "tied", "both_tied"])


def kendall_tau_b_pairs(df: DataFrame, pairs: list[tuple[str, str]]) -> list[tuple[str, str, int, float | None]]:
    """(a, b, n, tau_b) for every column pair, from two passes over the rows; NaN counts as missing."""
    names = sorted({c for pair in pairs for c in pair}, key=[c for pair in pairs for c in pair].index)
    index = {c: i for i, c in enumerate(names)}
    numbers = [F.col(c).cast("double") for c in names]
    rows = materialize(df.select(*[F.when(~F.isnan(c), c).alias(f"v{i}") for i, c in enumerate(numbers)]))
    n_cuts = max(1, min(MAX_BLOCKS, math.ceil(rows.count() / MIN_BLOCK_ROWS)))
    probs = [k / n_cuts for k in range(n_cuts + 1)]
    estimated = rows.agg(*[F.percentile_approx(c, probs, 20 * n_cuts + 100).alias(c) for c in rows.columns]).first()
    cuts = [np.unique(np.array(estimated[c] or [], float)) for c in rows.columns]
    width = 2 * max(map(len, cuts), default=0) + 1
    wanted = sorted({tuple(sorted((index[a], index[b]))) for a, b in pairs})

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        return np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros((len(wanted), width * width), np.int64)
        for batch in batches:
            values = matrix(batch)
            at = [_slices(values[:, i], c) for i, c in enumerate(cuts)]
            for k, (i, j) in enumerate(wanted):
                both = (at[i] >= 0) & (at[j] >= 0)
                np.add.at(cells[k], at[i][both] * width + at[j][both], 1)
        k, cell = np.nonzero(cells)
        yield pa.RecordBatch.from_pydict({"k": k, "cell": cell, "n": cells[k, cell]})

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch)
            at = np.column_stack([_slices(values[:, i], c) for i, c in enumerate(cuts)])
            as_slices = np.where(at < 0, np.nan, at)
            for own in range(len(names)):
                between = np.flatnonzero((at[:, own] >= 0) & (at[:, own] % 2 == 0))
                sent = np.concatenate([as_slices[between, :own], values[between, own:]], axis=1)
                yield pa.RecordBatch.from_pydict({"own": np.full(len(between), own, np.int32), "slice": at[between, own].astype(np.int32)}
                                                 | {f"v{i}": sent[:, i] for i in range(len(names))})

    cells = (rows.mapInArrow(count_cells, "k long, cell long, n long").groupBy("k", "cell").agg(F.sum("n").alias("n"))).toPandas()
    dealt = rows.mapInArrow(deal, "own int, slice int, " + ", ".join(f"{c} double" for c in rows.columns))
    within = (dealt.groupBy("own", "slice").applyInPandas(
        lambda pdf: _slice_counts(pdf, len(names)), "own int, other int, discordant long, tied long, both_tied long")
        .groupBy("own", "other").agg(*[F.sum(c).alias(c) for c in ("discordant", "tied", "both_tied")]))
    inside = {(r["own"], r["other"]): r for r in within.collect()}
    out = []
    for a, b in pairs:
        i, j = sorted((index[a], index[b]))
        own = cells[cells["k"] == wanted.index((i, j))]
        grid = np.zeros(width * width, np.int64)
        grid[own["cell"]] = own["n"]
        grid = grid.reshape(width, width)
        n = int(grid.sum())
        part = lambda name: [int(inside[k][name]) if k in inside else 0 for k in ((i, j), (j, i))]
        paired = lambda counts: int((counts * (counts - 1) // 2).sum())
        tied_i, tied_j = part("tied")
        tied_i += paired(grid[1::2].sum(axis=1))
        tied_j += paired(grid[:, 1::2].sum(axis=0))
        all_pairs, both_tied = n * (n - 1) // 2, sum(part("both_tied")) + paired(grid[1::2, 1::2])
        denominator = (all_pairs - tied_i) * (all_pairs - tied_j)
        discordant = cross_cell_pairs(grid) + sum(part("discordant"))
        s = all_pairs - tied_i - tied_j + both_tied - 2 * discordant
        out.append((a, b, n, s / math.sqrt(denominator) if denominator > 0 else None))
    return out


def kendall_tau_b(df: DataFrame, a: str, b: str) -> tuple[int, float | None]:
    """(n, tau_b) of columns ``a`` and ``b`` over rows where both are present; tau_b None when undefined."""
    _, _, n, tau = kendall_tau_b_pairs(df, [(a, b)])[0]
    return n, tau
