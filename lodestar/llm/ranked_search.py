"""The best-scoring documents for every item of a query set, ranked by term weights.

Scores are sums over an item's terms, so an upper bound for a whole group of
documents against a whole group of items follows from the largest term count and
the largest term score in each. Both sides form a tree of such maxima: all
items, nodes of similar items, single items; and a batch of documents, small
groups, single documents. The two trees are walked together. A pair of nodes
whose bound lies below the weakest ``k``-th score of its items cannot change any
result and is left out with all that is under it. Scores are whole numbers, so
the result equals that of a search through everything.

Two passes read the documents: one counts terms, one searches. Each task keeps
the best ``k`` for each item, and those few rows are ranked together at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm import textbytes

NODE_ITEMS = 8
GROUP_DOCUMENTS = 4
ITEM_BYTES = 8 << 20  # text of items that one pair of passes searches for

# Terms are runs of digits, letters and all characters beyond ASCII.
TERM_CLASS = textbytes.lower_class("".join(chr(c) for c in range(128) if not chr(c).isalnum()))


@dataclass
class ItemNode:
    """A few items, the terms that any of them holds, how often each holds them, and the largest of these counts."""

    items: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    largest: np.ndarray


def _terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, numbers of terms, their hashes in order) for runs of texts."""
    for row, data, offsets in textbytes.slices(texts):
        found = textbytes.words(data, offsets, TERM_CLASS)
        yield row, np.diff(found.offsets), found.hashes


def _known_terms(sizes: np.ndarray, hashes: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(term, text, count) of all terms of some texts that are in the vocabulary, in this order."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[at] == hashes
    pairs, counts = np.unique(at[known] * len(sizes) + np.repeat(np.arange(len(sizes)), sizes)[known], return_counts=True)
    return pairs // len(sizes), pairs % len(sizes), counts


class Items:
    """A query set: sorted hashes of all its terms, and how often each item holds each term."""

    def __init__(self, texts: list[str]):
        parts = list(_terms(pa.array(texts, pa.string())))
        sizes = np.concatenate([part[1] for part in parts])
        hashes = np.concatenate([part[2] for part in parts])
        self.count, self.vocabulary = len(texts), np.unique(hashes)
        self.entries = _known_terms(sizes, hashes, self.vocabulary) if len(hashes) else None

    def nodes(self, weights: np.ndarray) -> list[ItemNode]:
        """Group items with weighty terms in common: each node takes an open item and those most like it."""
        term, item, count = self.entries
        is_open = np.bincount(item, minlength=self.count) > 0
        found = []
        while is_open.any():
            shared = np.zeros(len(self.vocabulary))
            first = int(is_open.argmax())
            own = term[item == first]
            shared[own] = weights[own] + 1
            likeness = np.where(is_open, np.bincount(item, shared[term], minlength=self.count), -1)
            likeness[first] = np.inf
            members = np.argsort(-likeness, kind="stable")[:NODE_ITEMS]
            members = np.sort(members[is_open[members]])
            is_open[members] = False
            rows = np.flatnonzero(np.isin(item, members))
            terms, column = np.unique(term[rows], return_inverse=True)
            counts = np.zeros((len(members), len(terms)))
            counts[np.searchsorted(members, item[rows]), column] = count[rows]
            found.append(ItemNode(members, terms, counts, counts.max(axis=0)))
        return found


@dataclass
class Statistics:
    """Documents with a term, all their terms, and the number of documents that hold each term of the query set."""

    documents: int
    terms: int
    holders: np.ndarray

    def weights(self) -> np.ndarray:
        top = 2 * self.documents + 2
        return np.array([math.floor(1000 * math.log(top / (2 * n + 1))) for n in self.holders.tolist()], np.int64)


class Search:
    """The best documents so far for every item; batches of documents are added one after another."""

    def __init__(self, items: Items, statistics: Statistics, k: int):
        self.vocabulary, self.statistics, self.k = items.vocabulary, statistics, k
        self.weights = statistics.weights()
        self.nodes = items.nodes(self.weights)
        self.scores = np.zeros((items.count, k), np.int64)  # best first, 0 where there is none
        self.ids = np.zeros((items.count, k), np.int64)
        self.measured = 0  # how many scores of an item and a document were worked out

    def _entries(self, sizes: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(term, document, score) of every known term of a batch, by term and document."""
        term, document, count = _known_terms(sizes, hashes, self.vocabulary)
        length = 100 - 25 + 25 * sizes.astype(np.int64) * self.statistics.documents // max(self.statistics.terms, 1)
        return term, document, self.weights[term] * (1_000_000_000 * count // (1000 * count + 12 * length[document]))

    def add(self, ids: np.ndarray, sizes: np.ndarray, hashes: np.ndarray) -> None:
        term, document, score = self._entries(sizes, hashes)
        if not len(term):
            return
        begin = np.searchsorted(term, np.arange(len(self.vocabulary) + 1))
        # The document tree: maxima of the whole batch and of each small group, by term.
        group = document // GROUP_DOCUMENTS
        starts = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(group, prepend=-1))
        group_score, group_of = np.maximum.reduceat(score, starts), group[starts]
        group_begin = np.searchsorted(term[starts], np.arange(len(self.vocabulary) + 1))
        batch_score = np.zeros(len(self.vocabulary), np.int64)
        held = np.flatnonzero(np.diff(begin))
        batch_score[held] = np.maximum.reduceat(score, begin[held])
        groups = -(-len(ids) // GROUP_DOCUMENTS)
        for node in self.nodes:
            weakest = max(int(self.scores[node.items, -1].min()), 1)
            if node.largest @ batch_score[node.terms] < weakest:
                continue
            rows, column = _runs(group_begin, node.terms)
            tops = np.zeros((len(node.terms), groups))
            tops[column, group_of[rows]] = group_score[rows]
            near = (node.counts @ tops >= np.maximum(self.scores[node.items, -1:], 1)).any(axis=0)
            rows, column = _runs(begin, node.terms)
            kept = near[group[rows]]
            rows, column = rows[kept], column[kept]
            if len(rows):
                self._measure(node, ids, document[rows], column, score[rows])

    def _measure(self, node: ItemNode, ids: np.ndarray, document: np.ndarray, column: np.ndarray, score: np.ndarray) -> None:
        """Score single documents for the items of a node, and keep the best."""
        present = np.zeros(len(ids), bool)
        present[document] = True
        place = np.cumsum(present) - 1
        each = np.zeros((len(node.terms), place[-1] + 1))
        each[column, place[document]] = score
        total = (node.counts @ each).astype(np.int64)  # whole numbers below 2^53, so sums are exact
        self.measured += total.size
        found_ids = ids[present]
        for item, scores in zip(node.items, total, strict=True):
            least = max(int(self.scores[item, -1]), 1)
            if len(scores) > self.k:
                least = max(least, int(np.partition(scores, -self.k)[-self.k]))
            better = np.flatnonzero(scores >= least)
            if len(better):
                scores = np.concatenate([self.scores[item], scores[better]])
                owners = np.concatenate([self.ids[item], found_ids[better]])
                order = np.lexsort((owners, -scores))[: self.k]
                self.scores[item], self.ids[item] = scores[order], owners[order]


def _runs(begin: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all entries of some terms, and which of these terms each belongs to."""
    lengths = begin[terms + 1] - begin[terms]
    column = np.repeat(np.arange(len(terms)), lengths)
    return np.arange(len(column)) + (begin[terms] - np.cumsum(lengths) + lengths)[column], column


def _count(documents: DataFrame, items: Items) -> Statistics:
    """First pass: what the weights depend on, over all documents."""
    sent, size = documents.sparkSession.sparkContext.broadcast(items.vocabulary), len(items.vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size + 2, np.int64)
        for batch in batches:
            for _, sizes, hashes in _terms(batch.column(0)):
                counts[:size] += np.bincount(_known_terms(sizes, hashes, sent.value)[0], minlength=size)
                counts[size:] += [np.count_nonzero(sizes), len(hashes)]
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["term", "n"])

    found = documents.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size + 2, np.int64)
    counts[found["term"].to_numpy()] = found["n"].to_numpy()
    return Statistics(int(counts[size]), int(counts[size + 1]), counts[:size])


def _search(documents: DataFrame, items: Items, k: int) -> DataFrame:
    """Second pass: ``item, id, score`` of the best documents of every task."""
    sent = documents.sparkSession.sparkContext.broadcast((items, _count(documents, items)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(*sent.value, k)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, sizes, hashes in _terms(batch.column(1)):
                search.add(ids[row : row + len(sizes)], sizes, hashes)
        item, place = np.nonzero(search.scores)
        columns = [pa.array(item), pa.array(search.ids[item, place]), pa.array(search.scores[item, place])]
        yield pa.RecordBatch.from_arrays(columns, ["item", "id", "score"])

    return documents.where("id is not null").mapInArrow(run, "item long, id long, score long")


def best_documents(
    documents: DataFrame, items: DataFrame, k: int = 20, *, id_column: str = "doc_id", item_column: str = "item_id"
) -> DataFrame:
    """``item_id, rank, id, score``: the ``k`` best-scoring documents of every item, ties to the smaller id.

    Both tables have a ``text``; document ids are whole numbers. A NULL text has no
    terms, and an item or document without a known term is in no result. Documents
    with a NULL id count in the statistics but are not ranked. Every row of
    ``items`` is ranked by itself, repeated and NULL ids included. Items are read
    in blocks of bounded size, each of which takes two passes over the documents.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), "text")
    item_type = items.select(item_column).schema[0].dataType.simpleString()
    schema = f"item_id {item_type}, rank int, id long, score long"
    result = documents.sparkSession.createDataFrame([], schema)
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    for block in _blocks(items.select(F.col(item_column).alias("item_id"), "text")):
        parsed = Items([text for _, text in block])
        if parsed.entries is None:
            continue
        names = documents.sparkSession.createDataFrame(
            [(number, item) for number, (item, _) in enumerate(block)], f"item long, item_id {item_type}"
        )
        best = _search(rows, parsed, k).withColumn("rank", place).where(F.col("rank") <= k)
        result = result.unionByName(best.join(F.broadcast(names), "item").select("item_id", "rank", "id", "score"))
    return result


def _blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """(id, text) of all items, in lists of bounded text size."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= ITEM_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block
