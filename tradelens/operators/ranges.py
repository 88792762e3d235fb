"""Lowest and highest quotes within many spans of one stretch of time."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Ship this module's code with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A block of time has 2 ** BLOCK_BITS seconds.
BLOCK_BITS = 20


def lowest(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The minimum of ``values[first:last]`` for each pair; none may be empty.

    Two stretches of 1, 2, 4, 8, ... values cover any pair's, and only one length is kept at a time.
    """
    found = np.empty(len(first), values.dtype)
    level = np.frexp(last - first)[1] - 1
    for k in range(level.max(initial=-1) + 1):
        now, width = np.flatnonzero(level == k), 1 << k
        found[now] = np.minimum(values[first[now]], values[last[now] - width])
        values = np.minimum(values[:-width], values[width:])
    return found


def lowest_prices(prices: pa.Array, first: np.ndarray, last: np.ndarray, order: str = "ascending") -> pa.Array:
    """As :func:`lowest`, or the maximum for ``descending``. Ranks are compared, so decimals stay exact."""
    by_price = pc.array_sort_indices(prices, order=order)
    rank = np.empty(len(prices), np.int32)
    rank[by_price.to_numpy()] = np.arange(len(prices), dtype=np.int32)
    return prices.take(by_price.take(pa.array(lowest(rank, first, last))))


def ranges_within(quotes: pa.Table, spans: pa.Table) -> pa.Table:
    """``spans`` that hold any of ``quotes``, with the quotes' number ``n``, ``low`` and ``high``."""
    quotes = quotes.sort_by("at")
    at = quotes["at"].to_numpy()
    first, last = np.searchsorted(at, spans["start"].to_numpy()), np.searchsorted(at, spans["end"].to_numpy(), "right")
    some = first < last
    spans, first, last = spans.filter(pa.array(some)).drop_columns("block"), first[some], last[some]
    so_far = np.concatenate([[0], np.cumsum(quotes["n"].to_numpy())]).astype(np.int64)
    low, high = (pa.concat_arrays(quotes[name].chunks) if len(at) else pa.array([], quotes[name].type) for name in ("low", "high"))
    return (spans.append_column("n", pa.array(so_far[last] - so_far[first])).append_column("low", lowest_prices(low, first, last))
            .append_column("high", lowest_prices(high, first, last, "descending")))
