"""Fill-in-the-middle training texts: cut each text twice and move the middle to the end.

Cuts fall between units, which are runs of ASCII letters and all other single
characters, so no word is cut. Units are counted on eight UTF-8 bytes at a time:
arithmetic on a 64-bit word marks the last byte of every unit, the marks of each
word are counted, and a cut is found by a search over the running count and then
inside one word. No character is looked at on its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.llm import textbytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKER = "<[PSM]>"

_EACH = 0x0101010101010101


def _all(byte: int) -> np.uint64:
    """A word holding ``byte`` eight times."""
    return np.uint64(byte * _EACH)


_HIGH = _all(0x80)


def _from_next(flags: np.ndarray) -> np.ndarray:
    """The flag of the byte behind each byte."""
    following = np.append(flags[1:], np.uint64(0))
    return (flags >> np.uint64(8)) | (following << np.uint64(56))


def unit_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Words whose high bits mark the last byte of every unit of the texts in ``data``."""
    padded = np.zeros((len(data) + 7) // 8 * 8, np.uint8)
    padded[: len(data)] = data
    words = padded.view("<u8")
    lower = (words | _all(0x20)) & _all(0x7F)
    from_a, past_z = lower + _all(0x80 - ord("a")), lower + _all(0x80 - ord("z") - 1)
    letter = from_a & ~past_z & ~words & _HIGH
    continued = words & ~(words << np.uint64(1)) & _HIGH  # bytes 10xxxxxx
    ends = _HIGH & ~(letter & _from_next(letter)) & ~_from_next(continued)
    marks = ends.view(np.uint8)
    marks[offsets[1:][np.diff(offsets) > 0] - 1] = 0x80  # a unit never runs into the next text
    marks[len(data) :] = 0
    return ends


def _before(ends: np.ndarray, counted: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many units end before the given byte positions."""
    word, byte = at >> 3, (at & 7).astype(np.uint64)
    part = np.append(ends, np.uint64(0))[word] & ((np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1))
    return counted[word] + np.bitwise_count(part)


def _end_of(ends: np.ndarray, counted: np.ndarray, unit: np.ndarray) -> np.ndarray:
    """Byte position behind the given units, which count from 1."""
    word = np.searchsorted(counted, unit) - 1
    wanted = (unit - counted[word]).astype(np.uint64)
    so_far = (ends[word] >> np.uint64(7)) * np.uint64(_EACH)  # byte k: units that end in bytes 0 to k
    reached = ((so_far | _HIGH) - wanted * np.uint64(_EACH)) & _HIGH
    return word * 8 + 9 - np.bitwise_count(reached)


def cut_texts(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Units of each text, and the byte positions of its two cuts in order.

    A text of n units is cut behind ``first % (n + 1)`` and ``second % (n + 1)`` of them.
    """
    units, cuts = np.zeros(len(texts), np.int64), np.zeros((2, len(texts)), np.int64)
    for row, data, offsets in textbytes.slices(texts):
        ends = unit_ends(data, offsets)
        counted = np.concatenate([[0], np.cumsum(np.bitwise_count(ends), dtype=np.int64)])
        before = _before(ends, counted, offsets)
        here = slice(row, row + len(offsets) - 1)
        units[here] = np.diff(before)
        drawn = np.sort(np.stack([first[here], second[here]]) % (units[here] + 1), axis=0)
        for cut, behind in zip(cuts, drawn, strict=True):
            inner = np.flatnonzero(behind)
            cut[here][inner] = _end_of(ends, counted, before[:-1][inner] + behind[inner]) - offsets[:-1][inner]
    return units, cuts


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("units", "first", "second")]))
def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    units, cuts = cut_texts(texts, first.to_numpy(), second.to_numpy())
    return pa.StructArray.from_arrays([pa.array(units), pa.array(cuts[0]), pa.array(cuts[1])], ["units", "first", "second"])


def fill_in_middle(
    documents: DataFrame, key: Column, text_column: str = "text", *, seed: int = 1, moved: int = 90, suffix_first: int = 20
) -> DataFrame:
    """Add ``fim``: ``units, form, prefix, middle, suffix, output`` of each text.

    ``key`` names a document and, with ``seed``, settles its cuts and form: about
    ``moved`` percent of texts are rearranged, of these ``suffix_first`` percent
    with the suffix in front. Forms: ``psm``, ``spm``, or ``plain``, where the
    output is the text and the parts are NULL. Empty texts and texts that hold a
    marker are plain. A NULL text counts as empty, a NULL key as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 1 + 8 * n, 8), 16, 10).cast("long") for n in range(4)]
    text = F.coalesce(F.col(text_column), F.lit(""))
    plain = (text == "") | text.rlike(MARKER) | (draw[2] % 100 >= moved)
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm")
    kept = F.struct(*documents.columns)
    rows = documents.select(kept.alias("row"), text.alias("text"), form.alias("form"), _cuts(text, draw[0], draw[1]).alias("cuts"))

    data, first, second = F.col("text").cast("binary"), F.col("cuts.first"), F.col("cuts.second")

    def part(begin: Column, end: Column | None, name: str) -> Column:
        length = F.octet_length("text") if end is None else end
        piece = F.substring(data, (begin + 1).cast("int"), (length - begin).cast("int")).cast("string")
        return F.when(F.col("form") != "plain", piece).alias(name)

    parts = rows.select(
        "row", "text", "form", "cuts.units",
        part(F.lit(0), first, "prefix"), part(first, second, "middle"), part(second, None, "suffix"),
    )
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle"))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle"))
        .otherwise(F.col("text"))
    )
    return parts.select("row.*", F.struct("units", "form", "prefix", "middle", "suffix", output.alias("output")).alias("fim"))


def restore(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, MARKER, -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
