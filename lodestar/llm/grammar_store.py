"""Token ids stored as grammars: frequent id pairs become new symbols, again and again.

Documents are kept in ascending id order, in shards that are cut into blocks of
bounded size. Each block has its own rules (Re-Pair). The number of ids that
every symbol stands for is kept too, so any run of ids can be decoded without
expanding the rest of its block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.tokens import encode, take_runs

BLOCK_IDS = 1 << 20
FIRST_RULE = 49_408  # ids below this are token ids; all symbols fit 16 bits
MAX_RULES = (1 << 16) - FIRST_RULE
RULES_PER_ROUND = MAX_RULES // 8
LEAST_COUNT = 16  # occurrences that make a pair worth a rule

BLOCK = (
    "shard int, first_id long, ids array<long>, lengths array<long>, "
    "symbols binary, rules binary, rule_lengths binary, n_ids long"
)


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, rules (pairs of symbols) and the number of ids behind each rule."""
    symbols = ids.astype(np.uint32)
    sizes = np.ones(1 << 16, np.uint32)
    rules = [np.zeros((0, 2), np.uint32)]
    following, newest = FIRST_RULE, 0
    while len(symbols) > 1 and following < 1 << 16:
        pairs = (symbols[:-1] << np.uint32(16)) | symbols[1:]
        # Once all frequent pairs were replaced, only pairs with a symbol made since can be frequent.
        recent = symbols >= newest
        places = np.flatnonzero(recent[:-1] | recent[1:]) if newest else np.arange(len(pairs))
        pairs = pairs[places] if newest else pairs
        ordered = np.sort(pairs)
        begin = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        counts = np.diff(begin, append=len(ordered))
        chosen = np.flatnonzero(counts >= LEAST_COUNT)
        if not len(chosen):
            break
        room = min(RULES_PER_ROUND, (1 << 16) - following)
        newest = following if len(chosen) <= room else 0
        if len(chosen) > room:
            chosen = np.sort(chosen[np.argsort(-counts[chosen], kind="stable")[:room]])
        wanted = ordered[begin[chosen]]
        made = np.stack([wanted >> np.uint32(16), wanted & np.uint32(0xFFFF)], axis=1)
        # A table of all first by all second halves tells the rule of a pair, counted from 1; other symbols have number 0.
        (opens, rows), (closes, columns) = (np.unique(half, return_inverse=True) for half in made.T)
        row, column = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int32)
        row[opens], column[closes] = np.arange(1, len(opens) + 1) * (len(closes) + 1), np.arange(1, len(closes) + 1)
        table = np.zeros((len(opens) + 1) * (len(closes) + 1), np.int16)
        table[(rows + 1) * (len(closes) + 1) + columns + 1] = np.arange(1, len(made) + 1)
        place = table[row[pairs >> np.uint32(16)] + column[pairs & np.uint32(0xFFFF)]]
        found = np.flatnonzero(place)
        at, place = places[found], place[found].astype(np.int64) - 1
        # Of pairs that overlap in a row, every second one is replaced.
        starts = np.concatenate([[True], np.diff(at) != 1])
        run = at[starts][np.cumsum(starts) - 1]
        second = (at - run) % 2 == 1
        at, place = at[~second], place[~second]
        symbols[at] = following + place
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols = symbols[kept]
        sizes[following : following + len(made)] = sizes[made].sum(axis=1)
        rules.append(made)
        following += len(made)
    return symbols.astype(np.uint16), np.concatenate(rules).astype(np.uint16), sizes[FIRST_RULE:following]


class Grammar:
    """Decoder of one block."""

    def __init__(self, symbols: np.ndarray, rules: np.ndarray, rule_lengths: np.ndarray):
        self.symbols = symbols
        self.sizes = np.concatenate([np.ones(FIRST_RULE, np.int64), rule_lengths])
        self.ends = np.cumsum(self.sizes[symbols])
        # What every symbol stands for, one after another; token ids stand for themselves.
        self.spelled = np.concatenate([np.arange(FIRST_RULE), self._spell(np.arange(FIRST_RULE, len(self.sizes)), rules)])
        self.begins = np.cumsum(self.sizes) - self.sizes

    @staticmethod
    def _spell(part: np.ndarray, rules: np.ndarray) -> np.ndarray:
        while (nested := part >= FIRST_RULE).any():
            place = np.cumsum(nested + 1) - nested - 1
            wider = np.empty(len(part) + nested.sum(), np.int64)
            wider[place[~nested]] = part[~nested]
            wider[place[nested]], wider[place[nested] + 1] = rules[part[nested] - FIRST_RULE].T
            part = wider
        return part

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Token ids from place ``start`` up to ``stop`` of the block."""
        first, last = np.searchsorted(self.ends, [start, stop - 1], "right")
        part = self.symbols[first : last + 1]
        skipped = start - (self.ends[first] - self.sizes[part[0]])
        spelled = take_runs(self.spelled, self.begins[part], self.sizes[part])
        return spelled[skipped : skipped + stop - start]


def _write(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, written = TaskContext.get().partitionId(), 0
        names: list[pa.Array] = []
        lengths: list[np.ndarray] = []
        parts: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            symbols, rules, sizes = compress(ids)
            columns = {
                "shard": pa.array([shard], pa.int32()),
                "first_id": pa.array([written]),
                "ids": pa.array([pa.concat_arrays(names).to_pylist()], pa.list_(pa.int64())),
                "lengths": pa.array([np.concatenate(lengths)], pa.list_(pa.int64())),
                "symbols": pa.array([symbols.tobytes()]),
                "rules": pa.array([rules.tobytes()]),
                "rule_lengths": pa.array([sizes.tobytes()]),
                "n_ids": pa.array([len(ids)]),
            }
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            for first, ids, offsets in encode(tokenizer, batch.column(1)):
                a = 0
                while a < len(offsets) - 1:
                    room = BLOCK_IDS - sum(map(len, parts))
                    b = int(np.searchsorted(offsets, offsets[a] + room, "right")) - 1
                    if b <= a and parts:
                        yield block()
                        written += sum(map(len, parts))
                        names, lengths, parts = [], [], []
                        continue
                    b = max(b, a + 1)
                    names.append(batch.column(0).slice(first + a, b - a))
                    lengths.append(np.diff(offsets[a : b + 1]))
                    parts.append(ids[offsets[a] : offsets[b]])
                    a = b
        if parts:
            yield block()

    return run


def write_tokens(documents: DataFrame, path: str, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, end id included, and store the ids in ascending document order.

    Null texts count as empty. Rows without id come first; rows that repeat an
    id are all kept, in the order of their texts' hashes.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    order = ["id", F.xxhash64("text")]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_write(tokenizer), BLOCK).write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k] for name in batch.schema.names}
            unpacked = lambda name, kind: np.frombuffer(row[name].as_py(), kind)
            grammar = Grammar(unpacked("symbols", np.uint16), unpacked("rules", np.uint16).reshape(-1, 2), unpacked("rule_lengths", np.uint32))
            lengths = row["lengths"].values.to_numpy()
            ends = np.cumsum(lengths)
            a = 0
            while a < len(lengths):  # some documents at a time, to keep batches small
                b = max(a + 1, int(np.searchsorted(ends, ends[a] - lengths[a] + BLOCK_IDS // 4, "right")))
                start = ends[a] - lengths[a]
                ids = grammar.ids(int(start), int(ends[b - 1])).astype("<u4")
                offsets = np.concatenate([[0], ends[a:b] - start]) * 4
                tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), b - a, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids)])
                columns = {
                    "id": row["ids"].values.slice(a, b - a),
                    "shard": pa.array(np.full(b - a, row["shard"].as_py(), np.int32)),
                    "start": pa.array(ends[a:b] - lengths[a:b] + row["first_id"].as_py()),
                    "n_tokens": pa.array(lengths[a:b]),
                    "tokens": tokens.cast(pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)
                a = b


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Stored documents: ``id``, ``start`` (ids of all documents before it), ``n_tokens``, ``tokens`` (32-bit little-endian)."""
    blocks = spark.read.parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # one row for each shard
    offsets = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    found = blocks.mapInArrow(_read, "id long, shard int, start long, n_tokens long, tokens binary")
    return found.join(F.broadcast(offsets), "shard").select("id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "tokens")
