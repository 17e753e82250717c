"""Token ids of whole texts with a tokenizers file, at the cost of encoding each distinct word about once per worker.

The vocabulary must drop white space and mark word ends with ``</w>``, so that a
text's ids are the ids of its space-separated words in a row.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

END_ID = 2  # appended to every document
VOCABULARY = "word_bpe_49k.json"

_WORD_END = "</w>"
# Letters with ASCII punctuation behind them are two tokens' worth of words; apostrophes bind to letters.
_TAILED = r"^(\pL+)([!-&(-/:-@\[-`{-~]+)$"
_PLAIN = r"^(\pL+|[!-&(-/:-@\[-`{-~]+)$"
_LOWER_ASCII = r"^([a-z]+|[!-&(-/:-@\[-`{-~]+)$"
_BYTES_AT_ONCE = 16 << 20
_WORDS_AT_ONCE = 1 << 18
# Encoded words kept for the next batches of a stage: the words, their ids and where each word's ids end.
_KNOWN_BYTES = 64 << 20
_known: dict[tuple[str, int | None], tuple[pa.Array, np.ndarray, np.ndarray]] = {}


def default_tokenizer() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@cache
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith(_WORD_END)]] = True
    return tokenizer, ends


@cache
def sentence_ends(path: str) -> np.ndarray:
    """For every id, whether its token closes a sentence."""
    tokenizer, ends = _tokenizer(path)
    closing = np.zeros(len(ends), bool)
    closing[[i for token, i in tokenizer.get_vocab().items() if token.removesuffix(_WORD_END).rstrip("\"')").endswith((".", "!", "?")) and ends[i]]] = True
    return closing


def take_runs(flat: np.ndarray, begin: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the runs of ``flat`` that start at ``begin`` and hold ``lengths`` values."""
    shift = begin - np.cumsum(lengths) + lengths
    return flat[np.repeat(shift, lengths) + np.arange(lengths.sum())]


def _lower_ascii_ids(path: str, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words that hold one run and that normalizing leaves as they are, so that the model can take them at once."""
    model = _tokenizer(path)[0].model
    encoded = [[token.id for token in model.tokenize(word)] for word in words]
    return np.array([i for ids in encoded for i in ids], np.uint16), np.cumsum(np.array([len(ids) for ids in encoded], np.int64))


def _joined_ids(path: str, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words that each hold one run of letters or of punctuation, encoded together."""
    tokenizer, ends = _tokenizer(path)
    parts = [np.zeros(0, np.uint16)]
    for i in range(0, len(words), 500):
        (line,) = tokenizer.encode_batch_fast([" ".join(words[i : i + 500])], add_special_tokens=False)
        parts.append(np.array(line.ids, np.uint16))
    ids = np.concatenate(parts)
    close = np.flatnonzero(ends[ids]) + 1
    # Lower-casing takes some letters apart; then the word ends do not tell the words.
    return (ids, close) if len(close) == len(words) else _separate_ids(path, words)


def _separate_ids(path: str, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    tokenizer, _ = _tokenizer(path)
    parts, lengths = [np.zeros(0, np.uint16)], []
    for i in range(0, len(words), 500):
        encoded = [e.ids for e in tokenizer.encode_batch_fast(words[i : i + 500], add_special_tokens=False)]
        lengths += map(len, encoded)
        parts.append(np.array([i for ids in encoded for i in ids], np.uint16))
    return np.concatenate(parts), np.cumsum(np.array(lengths, np.int64))


def _new_word_ids(path: str, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    ways = (_separate_ids, _joined_ids, _lower_ascii_ids)
    way = sum(pc.match_substring_regex(words, kind).to_numpy(zero_copy_only=False).astype(np.int8) for kind in (_PLAIN, _LOWER_ASCII))
    parts = [encode_words(path, words.filter(pa.array(way == n)).to_pylist()) for n, encode_words in enumerate(ways)]
    ids, lengths = np.concatenate([p[0] for p in parts]), np.concatenate([np.diff(p[1], prepend=0) for p in parts])
    begin = np.cumsum(lengths) - lengths
    order = np.empty(len(words), np.int64)
    order[np.argsort(way, kind="stable")] = np.arange(len(words))
    return take_runs(ids, begin[order], lengths[order]), np.cumsum(lengths[order])


def _word_ids(path: str, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of distinct words, and where each word's ids end. Only words new to this worker and stage are encoded."""
    task = TaskContext.get()
    key = path, task and task.stageId()
    known, ids, close = _known.get(key) or (words.slice(0, 0), np.zeros(0, np.uint16), np.zeros(0, np.int64))
    _known.clear()
    place = pc.index_in(words, value_set=known)
    fresh = words.filter(place.is_null())
    at = place.fill_null(-1).to_numpy().astype(np.int64)
    at[at < 0] = len(known) + np.arange(len(fresh))
    more, more_close = _new_word_ids(path, fresh)
    ids, close = np.concatenate([ids, more]), np.concatenate([close, more_close + len(ids)])
    lengths = np.diff(close, prepend=0)
    found = take_runs(ids, (close - lengths)[at], lengths[at]), np.cumsum(lengths[at])
    # When all words are too many, those of this batch are the likeliest to come again.
    for kept in ((pa.concat_arrays([known, fresh]), ids, close), (words, *found)):
        if sum(part.nbytes for part in kept) <= _KNOWN_BYTES:
            _known[key] = kept
            break
    return found


def encode(path: str, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, ids, offsets) for runs of texts; each text ends with ``END_ID``, null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    step = max(1, len(texts) * _BYTES_AT_ONCE // max(texts.nbytes, 1))
    for a in range(0, len(texts), step):
        for first, ids, offsets in _encode_run(path, texts.slice(a, step)):
            yield a + first, ids, offsets


def _encode_run(path: str, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
    words = split.flatten().dictionary_encode()
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))]).astype(np.int64)
    distinct, index = words.dictionary, words.indices.to_numpy()
    del split, words
    # Every distinct word is a stem and perhaps a tail of punctuation.
    tailed = pc.match_substring_regex(distinct, _TAILED)
    stems = pc.if_else(tailed, pc.replace_substring_regex(distinct, _TAILED, r"\1"), distinct)
    tails = pc.if_else(tailed, pc.replace_substring_regex(distinct, _TAILED, r"\2"), "")
    lower = pc.string_is_ascii(stems)
    stems = pc.if_else(lower, pc.ascii_lower(stems), stems)
    pieces = pa.chunked_array([stems, tails]).combine_chunks().dictionary_encode()
    if isinstance(pieces, pa.ChunkedArray):
        pieces = pieces.combine_chunks()
    flat, close = _word_ids(path, pieces.dictionary)
    lengths = np.diff(close, prepend=0)
    both = pieces.indices.to_numpy().reshape(2, -1).T.ravel()
    flat = take_runs(flat, (close - lengths)[both], lengths[both])
    word_lengths = lengths[both].reshape(-1, 2).sum(axis=1)
    # The end id is one more word.
    flat = np.append(flat, np.uint16(END_ID))
    word_lengths = np.append(word_lengths, 1)
    word_begin = np.cumsum(word_lengths) - word_lengths
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + _WORDS_AT_ONCE, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        own = bounds[first : last + 1] - bounds[first]
        at = np.insert(index[bounds[first] : bounds[last]], own[1:], len(distinct))
        sizes = word_lengths[at]
        sums = np.concatenate([[0], np.cumsum(sizes)])
        yield first, take_runs(flat, word_begin[at], sizes), sums[own + np.arange(len(own))]
        first = last
