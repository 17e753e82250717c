"""Pack documents into training windows without changing their order.

The token stream of a task is cut into windows of at most 4096 ids. Dynamic
programming picks the cuts: padding costs one per id, a cut between sentences a
little, a cut inside a sentence more. The best earlier cut for each place is
the head of a monotone queue, so the work is linear in the number of places.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.tokens import encode, sentence_ends

WINDOW = 4096
SENTENCE_CUT = 4  # in padded ids
INNER_CUT = 64
INNER_STEP = 256  # places for a cut in sentences longer than this

PIECE = "id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"


def cut_places(ids: np.ndarray, ends: np.ndarray, closing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where the stream may be cut, from 0 to its length, and the penalty of each.

    ``ends`` are the ends of its documents, ``closing`` tells which ids close a sentence.
    """
    cost = np.full(len(ids) + 1, INNER_CUT + 1, np.int64)
    cost[1:][closing[ids]] = SENTENCE_CUT
    cost[ends] = 0
    cost[[0, -1]] = 0
    places = np.flatnonzero(cost <= INNER_CUT)
    gaps = np.diff(places)
    inner = np.maximum(gaps - 1, 0) // INNER_STEP
    extra = np.repeat(places[:-1], inner) + INNER_STEP * (np.arange(inner.sum()) - np.repeat(np.cumsum(inner) - inner, inner) + 1)
    cost[extra] = INNER_CUT
    places = np.union1d(places, extra)
    return places, cost[places]


def best_cuts(places: np.ndarray, penalties: np.ndarray, window: int = WINDOW) -> list[int]:
    """Cuts from the first place to the last, at most ``window`` apart, of least padding plus penalties."""
    at, cost = places.tolist(), penalties.tolist()
    before = [0] * len(at)
    # Padding of a window is window - (end - begin), so a begin is ranked by its total plus its place.
    queue: deque[tuple[int, int, int]] = deque([(at[0], at[0], 0)])
    for k in range(1, len(at)):
        place = at[k]
        while queue[0][1] < place - window:
            queue.popleft()
        rank, _, before[k] = queue[0]
        rank += window + cost[k]
        while queue and queue[-1][0] >= rank:
            queue.pop()
        queue.append((rank, place, k))
    cuts, k = [at[-1]], len(at) - 1
    while k:
        k = before[k]
        cuts.append(at[k])
    return cuts[::-1]


def _pieces(names: pa.Array, ends: np.ndarray, totals: np.ndarray, skipped: int, ids: np.ndarray, cuts: np.ndarray, sequence: int) -> pa.RecordBatch:
    """One row for each part of a document in a window. ``skipped``: ids of the first document already packed."""
    edges = np.union1d(ends[ends < cuts[-1]], cuts)
    begin, stop = edges[:-1], edges[1:]
    owner = np.searchsorted(ends, begin, "right")
    window = np.searchsorted(cuts, begin, "right") - 1
    opens = np.concatenate([[-skipped], ends[:-1]])
    offsets = (edges * 4).astype(np.int64)
    tokens = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(ids[: cuts[-1]].astype("<u4"))]
    )
    columns = [
        names.take(pa.array(owner)),
        pa.array(begin - opens[owner]),
        pa.array(stop - begin),
        pa.array(totals[owner]),
        pa.array(sequence + window),
        pa.array(begin - cuts[window]),
        tokens.cast(pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])


def _pack(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        closing = sentence_ends(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        names, ids = pa.array([], pa.int64()), np.zeros(0, np.uint16)
        ends, totals, skipped = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        for batch in batches:
            for first, more, offsets in encode(tokenizer, batch.column(1)):
                names = pa.concat_arrays([names, batch.column(0).slice(first, len(offsets) - 1)])
                ends = np.concatenate([ends, offsets[1:] + len(ids)])
                totals = np.concatenate([totals, np.diff(offsets)])
                ids = np.concatenate([ids, more])
                cuts = np.array(best_cuts(*cut_places(ids, ends, closing)))[:-1]
                if len(cuts) < 2:
                    continue
                yield _pieces(names, ends, totals, skipped, ids, cuts, sequence)
                sequence += len(cuts) - 1
                # The last window is opened again, since more documents may follow.
                done = int(np.searchsorted(ends, cuts[-1], "right"))
                opened = ends[done - 1] if done else -skipped
                skipped = int(cuts[-1] - opened)
                names, totals, ends, ids = names.slice(done), totals[done:], ends[done:] - cuts[-1], ids[cuts[-1] :]
        if len(ids):
            yield _pieces(names, ends, totals, skipped, ids, np.array([0, len(ids)]), sequence)

    return run


def pack_documents(documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut the token stream of the documents, in table order, into windows of at most 4096 ids.

    Every id, the end id of each document included, lies in exactly one piece.
    Returns a row for each piece: ``id``, ``start`` and ``length`` in the document,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the window and ``tokens``
    (32-bit little-endian). Null texts count as empty, ids may be null or
    repeated. Only the last window of each task is filled by chance.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_pack(tokenizer), PIECE)
