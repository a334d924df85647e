"""The few NumPy routines that run inside tasks, each on an aggregate or a partition of bounded size.

This module travels with the task, so executors need NumPy, pandas and PyArrow but no copy of this package.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SALES_PER_BATCH = 10_000


def trim_outliers_until_stable(counts: pa.Table, fence_width: float) -> pa.Table:
    """Apply the interquartile fences to one group's `price` and `n` until they remove nothing more."""
    ascending = counts.select(["price", "n"]).sort_by("price")
    prices = ascending["price"].to_numpy().astype(float)
    weights = ascending["n"].to_numpy()
    priced, trims = weights.sum(), 0
    while True:
        reached = weights.cumsum()
        ranks = np.floor((reached[-1] - 1) * np.array([0.25, 0.75]) + 0.5)
        q1, q3 = prices[np.searchsorted(reached, ranks, side="right")]
        lower = q1 - fence_width * (q3 - q1)
        upper = q3 + fence_width * (q3 - q1)
        inside = (prices >= lower) & (prices <= upper)
        if inside.all():
            break
        prices = prices[inside]
        weights = weights[inside]
        trims = trims + 1

    outcome = {
        "priced_count": priced,
        "kept_count": reached[-1],
        "rounds": np.int32(trims),
        "lower": lower,
        "upper": upper,
        "avg_price": prices @ weights / reached[-1],
    }
    group = {
        name: counts[name][:1]
        for name in counts.column_names
        if name not in ascending.column_names
    }
    return pa.table(
        group | {name: np.array([value]) for name, value in outcome.items()}
    )


def solve_anchored_effects(
    normal_matrix: np.ndarray, right_side: np.ndarray
) -> np.ndarray:
    """Solve the normal equations of period effects, with the first period's effect fixed at 0.

    Only differences between linked periods are determined, so a period that no chain of links joins to the
    first gets NaN.
    """
    linked = np.arange(len(right_side)) == 0
    newly_linked = linked
    while newly_linked.any():
        newly_linked = (normal_matrix[newly_linked] != 0).any(axis=0) & ~linked
        linked = linked | newly_linked

    free = np.flatnonzero(linked)[1:]
    effects = np.where(linked, 0.0, np.nan)
    effects[free] = np.linalg.solve(normal_matrix[np.ix_(free, free)], right_side[free])
    return effects


def index_from_resales(spans: pd.DataFrame) -> pd.DataFrame:
    """One county's yearly index from its `pairs` and their `log_growth` between the years `bought` and `sold`."""
    years, ends = np.unique(spans[["bought", "sold"]].to_numpy().T, return_inverse=True)
    bought, sold = ends.reshape(2, -1)
    pairs = spans["pairs"].to_numpy()
    growth = spans["log_growth"].to_numpy()

    links = np.zeros((len(years), len(years)))
    links[bought, sold] = links[sold, bought] = pairs
    pair_counts = links.sum(axis=1)
    right_side = np.bincount(sold, growth, len(years)) - np.bincount(
        bought, growth, len(years)
    )
    effects = solve_anchored_effects(np.diag(pair_counts) - links, right_side)
    return pd.DataFrame(
        {
            "county": spans["county"].iloc[0],
            "year": years,
            "pair_count": pair_counts.astype("int64"),
            "price_index": 100 * np.exp(effects),
        }
    )


def partial_gram_matrix(
    batches: Iterator[pd.DataFrame], size: int
) -> Iterator[pd.DataFrame]:
    """Sum the outer products of one task's sparse vectors, given as `indices` and `values`, row by row."""
    gram = np.zeros((size, size))
    for batch in batches:
        if len(batch):
            vectors = np.zeros((len(batch), size))
            rows = np.repeat(np.arange(len(batch)), batch["indices"].map(len))
            vectors[rows, np.concatenate(batch["indices"].tolist())] = np.concatenate(
                batch["values"].tolist()
            )
            gram += vectors.T @ vectors
    row, column = np.nonzero(gram)
    yield pd.DataFrame({"row": row, "column": column, "value": gram[row, column]})


def with_comparables(
    batches: Iterator[pa.RecordBatch],
    shown: Sequence[str],
    compared: Mapping[str, str],
    wanted: int,
    max_days: int,
) -> Iterator[pa.RecordBatch]:
    """Pair the sales of a few whole markets, each sorted with the best candidates first, with their comparables."""
    if not (batches := list(batches)):
        return
    sales = pa.Table.from_batches(batches).combine_chunks()
    batches.clear()
    area, kind, postcode, premises = (
        sales[name].dictionary_encode().combine_chunks().indices.to_numpy()
        for name in ("postcode_area", "property_type", "postcode", "premises")
    )
    day = sales["day"].to_numpy()
    market_end = _find_run_ends(area, kind)
    in_area = _find_comparable_indices(market_end, day, postcode, wanted, max_days)

    order = np.lexsort((postcode, market_end))
    postcode_end = _find_run_ends(market_end[order], postcode[order])
    in_postcode = np.empty_like(in_area)
    in_postcode[order] = np.append(order, -1)[
        _find_comparable_indices(
            postcode_end, day[order], premises[order], wanted, max_days
        )
    ]

    for start in range(0, len(sales), _SALES_PER_BATCH):
        found = np.hstack(
            [rows[start : start + _SALES_PER_BATCH] for rows in (in_postcode, in_area)]
        )
        best = np.take_along_axis(
            found, np.argsort(found < 0, axis=1, kind="stable")[:, :wanted], axis=1
        )
        best = np.pad(best, ((0, 0), (0, 1)), constant_values=-1)
        own, place = np.nonzero((best >= 0) | (np.arange(wanted + 1) == 0))
        other = best[own, place]
        answer = sales.select(shown).take(start + own)
        answer = answer.append_column(
            "position", pa.array(place + 1, pa.int32(), mask=other < 0)
        )
        for name, suffix in compared.items():
            answer = answer.append_column(
                f"comparable_{suffix}",
                sales[name].take(pa.array(other, mask=other < 0)),
            )
        yield from answer.to_batches()


def _find_run_ends(*columns: np.ndarray) -> np.ndarray:
    """For every row, the first later one that differs from it in a column, or else the number of rows."""
    changes = np.flatnonzero(
        np.any([column[1:] != column[:-1] for column in columns], axis=0)
    )
    ends = np.append(changes + 1, len(columns[0]))
    return np.repeat(ends, np.diff(ends, prepend=0))


def _find_comparable_indices(
    end: np.ndarray, day: np.ndarray, source: np.ndarray, wanted: int, max_days: int
) -> np.ndarray:
    """For every row, the next `wanted` before its `end` that are of another source and a recent earlier day, or -1."""
    found = np.empty((len(day), wanted), np.int32)
    last = len(day) - 1
    place = _find_run_ends(end, day)
    past_source = _find_run_ends(source)
    for position in range(wanted):
        at = np.minimum(place, last)
        place = np.maximum(place, np.where(source[at] == source, past_source[at], 0))
        found[:, position] = np.where(
            (place < end) & (day - day[np.minimum(place, last)] <= max_days), place, -1
        )
        place += 1
    return found
