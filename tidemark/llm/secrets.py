"""Secrets in texts: assigned passwords, access keys, long hexadecimal strings, and strings too random to be words.

Three formats are always found. On top of them, every other long string of letters and
digits goes through a battery of tests. Its characters are read as digits of the
narrowest encoding that has them all (base 16, 32, 36 or 64). If it was drawn at random, then
its digits are about evenly used (chi-squared test), they cross the middle of the
alphabet about as often as chance would have it (runs test), and neighbours don't depend
on each other (serial correlation). A string that fails one of these isn't random.

Passing is no proof, least of all for short strings. So each string also gets the chance that an
ordinary one of its length would have as few equal characters, and change as often between digits,
small letters and capitals. Over the whole corpus, and for each range of lengths by
itself, the Benjamini-Hochberg procedure then selects as many strings as it can
with an expected share of at most FALSE_SHARE ordinary ones among them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidemark.llm.tables import load
from tidemark.llm.words import Runs, blocks, word_spans
from tidemark.session import run_path, stage

#: The formats in their order of rank; strings found by the tests come last.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(rb"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]{14,}")
HEX = re.compile(rb"[0-9a-f]{16,}")
MIN_ASSIGNED = 12
#: The shortest string that the tests look at.
MIN_LENGTH = 16
#: A test rejects this share of random strings.
REJECTED = 0.001
FALSE_SHARE = 0.05

_DIGITS, _SMALL, _CAPITALS = b"0123456789", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Alphabets in order of size, and how often two, and three, characters of an ordinary
#: string are the same: a tenth and a hundredth for numbers, the rates of English letters otherwise.
_ENCODINGS = [
    (_DIGITS + _SMALL[:6], 0.1, 0.01),
    (_DIGITS + _CAPITALS[:6], 0.1, 0.01),
    (_CAPITALS + b"234567", 0.0655, 0.0054),
    (_DIGITS + _SMALL, 0.0655, 0.0054),
    (_DIGITS + _CAPITALS, 0.0655, 0.0054),
    (_CAPITALS + _SMALL + _DIGITS + b"+/", 0.0655, 0.0054),
    (_CAPITALS + _SMALL + _DIGITS + b"-_", 0.0655, 0.0054),
]
_VALUES = [({c: i for i, c in enumerate(alphabet)}, twice, thrice) for alphabet, twice, thrice in _ENCODINGS]
_CLASS = bytes(1 if c in _DIGITS else 2 if c in _SMALL else 3 if c in _CAPITALS else 0 for c in range(256))
#: How often the class of characters changes from one to the next in an ordinary string.
_CHANGES = 0.1
_MOST = 300.0
_OUTSIDE = np.array([not (chr(c).isascii() and chr(c).isalnum() or c in b"+/_-") for c in range(256)])


def _below(z: float) -> float:
    """The chance that a normal variable is under ``z``."""
    return math.erfc(-z / math.sqrt(2)) / 2


def looks_random(values: list[int], size: int) -> bool:
    """Whether digits from 0 to ``size - 1`` pass all three tests."""
    n = len(values)
    counts = [0] * size
    for v in values:
        counts[v] += 1
    # Mean and variance are exact, so short strings need no grouping of digits.
    uneven = (size / n * sum(c * c for c in counts) - n - (size - 1)) / math.sqrt(2 * (size - 1) * (n - 1) / n)
    if _below(-uneven) < REJECTED:
        return False
    high = sum(counts[size // 2 :])
    crossings = sum((a >= size // 2) != (b >= size // 2) for a, b in pairwise(values))
    if high in (0, n):
        return 0.5 ** (n - 1) >= REJECTED
    expected = 2 * high * (n - high) / n
    spread = math.sqrt(max(expected * (expected - 1) / (n - 1), 1e-9))
    if 2 * _below(-abs(crossings - expected) / spread) < REJECTED:
        return False
    mean = sum(values) / n
    total = sum((v - mean) ** 2 for v in values)
    serial = sum((a - mean) * (b - mean) for a, b in pairwise(values)) / total if total else 1.0
    return 2 * _below(-abs(serial + 1 / n) * math.sqrt(n)) >= REJECTED


def evidence(string: bytes) -> float:
    """How unlikely the string would be among ordinary ones: -10 log10 of the chance; 0 if it isn't random."""
    found = next(((v, s, t) for v, s, t in _VALUES if all(c in v for c in string)), None)
    if found is None or string.isdigit():
        return 0.0
    values, twice, thrice = found
    digits, n = [values[c] for c in string], len(string)
    if not looks_random(digits, len(values)):
        return 0.0
    pairs = n * (n - 1) / 2
    equal = sum(c * (c - 1) for c in np.bincount(digits).tolist()) / 2
    spread = math.sqrt(pairs * (twice - twice**2) + 2 * pairs * (n - 2) * (thrice - twice**2))
    changes = sum(a != b and a > 0 and b > 0 for a, b in pairwise(string.translate(_CLASS)))
    apart = (changes - 0.5 - (n - 1) * _CHANGES) / math.sqrt((n - 1) * _CHANGES * (1 - _CHANGES))
    # Fisher's way to combine the two chances.
    both = -sum(math.log(max(_below(z), 1e-300)) for z in ((equal + 0.5 - pairs * twice) / spread, -apart))
    return min(10 * (both - math.log1p(both)) / math.log(10), _MOST)


def _length_range(n: int) -> int:
    """Two ranges for each doubling of the length, up to 256."""
    return min(int(2 * math.log2(n / MIN_LENGTH)), 8)


def _spans(text: bytes, strings: list[tuple[int, int]]) -> tuple[list, list]:
    """Spans of the formats as (start, rank, end), and further strings with their length range and evidence."""
    base = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= MIN_ASSIGNED]
    for a, b in strings:
        base += [(m.start(), rank, m.end()) for rank, kind in ((1, ACCESS), (2, HEX)) for m in kind.finditer(text, a, b)]
    base.sort()
    more, k, covered = [], 0, 0
    for a, b in strings:
        while k < len(base) and base[k][0] < b:
            covered = max(covered, base[k][2])
            k += 1
        if covered <= a:
            more.append((a, b, _length_range(b - a), evidence(text[a:b])))
    return base, more


_TYPES = "spans array<struct<start:int,rank:int,end:int>>, strings array<struct<start:int,end:int,range:int,evidence:double>>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32())])
    string = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("range", pa.int32()), ("evidence", pa.float64())])
    for batch in batches:
        for row, texts in blocks(batch.column(1)):
            spans, strings = [], []
            for text, own, places in _long_strings(texts):
                base, more = _spans(text, own)
                spans.append([{"start": places(a), "rank": r, "end": places(b)} for a, r, b in base])
                strings.append([{"start": places(a), "end": places(b), "range": n, "evidence": e} for a, b, n, e in more])
            ids = batch.column(0).slice(row, len(spans))
            yield pa.RecordBatch.from_arrays([ids, pa.array(spans, pa.list_(span)), pa.array(strings, pa.list_(string))], ["doc_id", "spans", "strings"])


def _long_strings(texts: Runs) -> Iterator[tuple]:
    """Each text's bytes, its long strings of letters and digits, and a function from bytes to characters."""
    data, bounds = texts.values.tobytes(), texts.bounds
    starts, ends, _ = word_spans(texts, _OUTSIDE)
    long = ends - starts >= MIN_LENGTH
    starts, ends = starts[long], ends[long]
    owned = np.searchsorted(starts, bounds)
    characters = np.concatenate([[0], np.cumsum((texts.values & 0xC0) != 0x80)])
    for i in range(len(bounds) - 1):
        a, b = int(bounds[i]), int(bounds[i + 1])
        own = slice(owned[i], owned[i + 1])
        pairs = list(zip((starts[own] - a).tolist(), (ends[own] - a).tolist()))
        yield data[a:b], pairs, lambda place, a=a: int(characters[a + place] - characters[a])


def least_evidence(counts: dict[tuple[int, int], int]) -> dict[int, int]:
    """The evidence from which strings are selected, by length range.

    ``counts`` holds the number of strings of each range by whole evidence. With m strings
    in a range, of which k have a chance of at most p, those are selected for the largest
    p with p * m <= FALSE_SHARE * k.
    """
    least = {}
    for own in {r for r, _ in counts}:
        levels = sorted((e, n) for (r, e), n in counts.items() if r == own)
        total = left = sum(n for _, n in levels)
        for e, n in levels:
            if e > 0 and 10 ** (-e / 10) * total <= FALSE_SHARE * left:
                least[own] = e
                break
            left -= n
    return least


def secret_spans(docs: DataFrame) -> DataFrame:
    """Each document's secrets: ``doc_id``, and ``spans`` with ``start``, ``rank``, ``end`` and ``kind``.

    Places count characters from 0, ``end`` is the first one after the span. Spans are sorted
    by start, then by the order of KINDS; those of the formats may overlap, random
    strings overlap none. A null or empty text has none. Rows with null or repeated ids
    are answered one by one, other columns are ignored. Nothing is shuffled but the
    counts of strings by length and evidence.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = StructType([StructField("doc_id", rows.schema["doc_id"].dataType), *StructType.fromDDL(_TYPES)])
    found = stage(rows.mapInArrow(_scan, schema), run_path(docs.sparkSession, "secrets"))
    # At most nine ranges and 300 levels, however many strings.
    levels = found.select(F.explode("strings").alias("s")).groupBy("s.range", F.floor("s.evidence").alias("level")).count()
    least = least_evidence({(r["range"], r["level"]): r["count"] for r in levels.collect()})

    def selected(s: Column) -> Column:
        enough = F.lit(False)
        for own, level in least.items():
            enough = enough | ((s["range"] == own) & (s["evidence"] >= level))
        return enough

    def named(start: Column, rank: Column, end: Column) -> Column:
        kind = F.element_at(F.array(*map(F.lit, KINDS)), rank + 1)
        return F.struct(start.alias("start"), rank.alias("rank"), end.alias("end"), kind.alias("kind"))

    base = F.transform("spans", lambda s: named(s["start"], s["rank"], s["end"]))
    more = F.transform(F.filter("strings", selected), lambda s: named(s["start"], F.lit(len(KINDS) - 1), s["end"]))
    return found.select("doc_id", F.array_sort(F.concat(base, more)).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts of the formats, a digest of their spans, and all spans as text."""
    rows = secret_spans(load(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(rank: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{KINDS[rank]}")

    base = F.filter("spans", lambda s: s["rank"] < len(KINDS) - 1)
    return rows.select("doc_id", *map(count, range(3)), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
