"""Helpers for Arrow tasks: whole groups of a sorted partition, links inside a group, saved tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lodestar.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back, which also cuts its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables holding only whole groups of a partition sorted by ``key``, with the groups' row bounds."""

    def bounded(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        keys = table.column(key).to_numpy()
        return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and cut == 0 and held[-1].column(key)[-1].as_py() == keys[-1]:
            held.append(batch)
            continue
        ready = [*held, batch.slice(0, cut)]
        held = [batch.slice(cut)]
        if table := pa.Table.from_batches(ready):
            yield bounded(table)
    if held:
        yield bounded(pa.Table.from_batches(held))


def spanning_links(n: int, linked_to: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect ``n`` items exactly as all their links would, at most n - 1 of them.

    ``linked_to(i)`` gives every item that item i links to. It is asked only
    for items outside the largest component, since a link between two
    components always has an end there.
    """
    label = np.arange(n)
    asked = np.zeros(n, bool)
    found: list[tuple[int, int]] = []
    while True:
        sizes = np.bincount(label, minlength=n)
        open_items = ~asked & (label != sizes.argmax())
        if not open_items.any():
            return found
        i = int(open_items.argmax())
        asked[i] = True
        others = linked_to(i)
        joined, first = np.unique(label[others], return_index=True)
        found += [(i, int(others[k])) for c, k in zip(joined, first, strict=True) if c != label[i]]
        label[np.isin(label, joined)] = label[i]
