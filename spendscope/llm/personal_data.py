"""Personal data in texts: fixed patterns, plus spans that a trained segment tagger adds."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm import segment_tagger
from spendscope.llm.segment_tagger import Candidates
from spendscope.llm.texts import byte_batches
from spendscope.session import materialize

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:long,stop:long,by_pattern:boolean>>"
# An address is a name, then this. Names are read backwards from their "@", as searching for
# them forwards would read a long run of letters again from each of its characters.
_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Where the tagger looks: addresses, and numbers written in groups.
_REGION = re.compile(r"(?<![\w.%+-])[\w.%+-]*@[\w.-]+|[+(]?[0-9]+(?:[\x20().-]{1,2}[0-9]+)*", re.A)
_MOST_TOKENS = 16
_WINDOW = 1 << 13
_LEAST_DIGITS, _MOST_DIGITS = 7, 19
_LONGEST_EXAMPLE = 80


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost, non-overlapping e-mail addresses, found in one pass."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _NAME:
            start -= 1
        host = _HOST.match(text, at) if start < at else None
        last = host.end() if host else at + 1
        if host:
            yield start, last
        at = text.find("@", last)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, stop) of the fixed patterns, leftmost and non-overlapping for each kind."""
    found = [(start, 0, stop) for start, stop in _emails(text)]
    if "." in text:
        found += [
            (m.start(), 1, m.end())
            for m in _IP.finditer(text)
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))
        ]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _is_digit(chars: np.ndarray) -> np.ndarray:
    return (chars >= ord("0")) & (chars <= ord("9"))


def _is_letter(chars: np.ndarray) -> np.ndarray:
    return ((chars | 32) >= ord("a")) & ((chars | 32) <= ord("z"))


def _tokens(region: str) -> tuple[np.ndarray, np.ndarray]:
    """The characters of a region and the edges of its tokens: runs of digits, runs of letters, and single others."""
    chars = np.frombuffer(region.encode("ascii"), np.uint8)
    if not len(chars):
        return chars, np.zeros(1, int)
    sort = _is_digit(chars) + 2 * _is_letter(chars).view(np.uint8)
    return chars, np.r_[0, np.flatnonzero((sort[1:] != sort[:-1]) | (sort[1:] == 0)) + 1, len(chars)]


def _luhn_ends(digits: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the last of the ``sizes`` digits before each of the ``ends`` is the right check digit."""
    total = np.zeros(len(ends), int)
    for place in range(int(sizes.max(initial=0))):
        value = digits[np.maximum(ends - 1 - place, 0)].astype(int) * (1 + place % 2)
        total += np.where(place < sizes, value - 9 * (value > 9), 0)
    return total % 10 == 0


def _candidates(chars: np.ndarray, edges: np.ndarray, starting: int) -> Candidates:
    """All spans that could be personal data, with what each looks like as a whole.

    They begin with one of the first ``starting`` tokens between the edges and have up to 16
    tokens. A span without "@" has 7 to 19 digits and no loose separator at its ends.
    """
    n_tokens = len(edges) - 1
    heads, lengths = chars[edges[:-1]], np.diff(edges)
    number, word = _is_digit(heads), _is_letter(heads)
    opening = number | word | (heads == ord("+")) | (heads == ord("("))
    a = np.repeat(np.arange(min(starting, n_tokens)), _MOST_TOKENS)
    b = a + np.resize(np.arange(1, _MOST_TOKENS + 1), len(a))
    a, b = a[b <= n_tokens], b[b <= n_tokens]

    sums = lambda values: np.r_[0, np.cumsum(values)]
    within = lambda total: total[b] - total[a]
    total_digits, ats = sums(lengths * number), sums(heads == ord("@"))
    n = within(total_digits)
    trimmed = opening[a] & (number | word)[b - 1]
    possible = (within(ats) > 0) | (trimmed & (n >= _LEAST_DIGITS) & (n <= _MOST_DIGITS))
    a, b, n = a[possible], b[possible], n[possible]

    at, groups, dots = within(ats) > 0, within(sums(number)), within(sums(heads == ord(".")))
    letters, closed = within(sums(word)) > 0, within(sums(heads == ord(")"))) > 0
    # Up to three digits are read as a number; longer ones are above 255 anyway.
    value = sum(
        (chars[np.maximum(edges[1:] - 1 - place, 0)].astype(int) - ord("0")) * 10**place * (lengths > place)
        for place in range(3)
    )
    octets = within(sums(number & ((lengths > 3) | (value > 255)))) == 0
    last_number = np.maximum.accumulate(np.where(number, np.arange(n_tokens), 0))
    address = (groups == 4) & (dots == 3) & (n + 3 == edges[b] - edges[a])
    long = (n >= 14) & (n <= _MOST_DIGITS)
    checked = np.zeros(len(a), bool)
    own = chars[edges[0] : edges[-1]]
    checked[long] = _luhn_ends(own[_is_digit(own)] - ord("0"), total_digits[b[long]], n[long])

    # A region has one "@" at most.
    place = int(np.argmax(heads == ord("@"))) if ats[-1] else 0
    host = place + 1 + int(np.argmin(np.r_[heads[place + 1 :] == ord("."), False]))
    all_dots = sums(heads == ord("."))
    named, hosted = a < place, b > place + 1
    dotted = (b > host) & (all_dots[b] > all_dots[min(host, n_tokens)])
    before = np.where(edges[a] > 0, chars[np.maximum(edges[a] - 1, 0)], 0) if len(a) else a
    after = np.where(edges[b] < len(chars), chars[np.minimum(edges[b], len(chars) - 1)], 0) if len(a) else a
    glued = _is_digit(before) | _is_letter(before) | _is_digit(after) | _is_letter(after)
    features = [
        np.ones(len(a), bool),
        (n >= 7) & (n <= 9),
        (n >= 10) & (n <= 11),
        (n >= 12) & (n <= 13),
        long,
        n > _MOST_DIGITS,
        at & named & dotted & word[b - 1],
        at & ~(named & hosted),
        letters & ~at,
        heads[a] == ord("+"),
        (heads[a] == ord("(")) & closed,
        address & octets,
        address & ~octets,
        long & checked,
        long & ~checked,
        ((groups == 3) | (groups == 4)) & (lengths[last_number[b - 1]] == 4) & (n <= 12),
        (groups == 1) & ~at,
        glued | (before == ord("+")) | (before == ord("@")) | (after == ord("@")),
        ~trimmed[possible],
        at & ((after == ord(".")) | (after == ord("-")) | (after == ord(")"))),
    ]
    return Candidates(n_tokens, a, b, np.stack(features, axis=1))


_WIDTH = _candidates(*_tokens("0"), 1).features.shape[1]


def _tagged(region: str, weights: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The tagger's spans (start, stop, kind) of a region.

    A region is scored in windows of 8,192 tokens that overlap by the longest span. Only
    spans that score above 0 can be in the best segmentation, which covers the whole region.
    """
    chars, edges = _tokens(region)
    found = []
    for first in range(0, len(edges) - 1, _WINDOW):
        own = edges[first : first + _WINDOW + _MOST_TOKENS]
        run = _candidates(chars, own, _WINDOW)
        spans, kinds, scores = segment_tagger.promising(run, weights)
        found.append((own[run.starts[spans]], own[run.stops[spans]], kinds, scores))
    starts, stops, kinds, scores = (np.concatenate(part) for part in zip(*found, strict=True))
    for span in segment_tagger.best_segments(starts, stops, scores):
        yield int(starts[span]), int(stops[span]), int(kinds[span])


def _regions(text: str) -> Iterator[re.Match]:
    for match in _REGION.finditer(text):
        if "@" in match[0] or match.end() - match.start() >= _LEAST_DIGITS:
            start, stop = match.span()
            if not (text[start - 1 : start] if start else "").isalnum() and not text[stop : stop + 1].isalnum():
                yield match


class _Sample:
    """The ``size`` texts with the lowest hashes of all those added. The sample of several samples is that of all texts."""

    def __init__(self, size: int) -> None:
        self._size, self._found, self._most = size, {}, 1 << 63

    def add(self, text: str, hashed: int) -> None:
        if hashed <= self._most:
            self._found[text] = hashed
            if len(self._found) > 2 * self._size + 1_000:
                self._found = dict(self.lowest())
                self._most = max(self._found.values(), default=0)

    def lowest(self) -> list[tuple[str, int]]:
        return sorted(self._found.items(), key=lambda own: (own[1], own[0]))[: self._size]


def _examples(docs: DataFrame, text: str, sizes: list[int]) -> list[str]:
    """Different regions of all texts: of each kind that the patterns find, and last of those without any, a sample."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        samples = [_Sample(size) for size in sizes]
        for batch in batches:
            for texts in byte_batches(batch["text"]):
                for one in texts:
                    for region in (m[0] for m in _regions(one.decode()) if m.end() - m.start() <= _LONGEST_EXAMPLE):
                        hashed = xxh64_intdigest(region) >> 1
                        for kind in {kind for _, kind, _ in pattern_spans(region)} or {len(KINDS)}:
                            samples[kind].add(region, hashed)
        rows = [(kind, hashed, region) for kind, own in enumerate(samples) for region, hashed in own.lowest()]
        kinds, hashes, regions = zip(*rows, strict=True) if rows else ((), (), ())
        columns = [pa.array(kinds, pa.int32()), pa.array(hashes, pa.int64()), pa.array(regions, pa.string())]
        yield pa.record_batch(columns, ["kind", "hash", "region"])

    texts = docs.select(F.col(text).alias("text"))
    found = materialize(texts.mapInArrow(sample, "kind int, hash long, region string"), "tagger_examples")
    chosen = set()
    for kind, size in enumerate(sizes):
        own = found.where(F.col("kind") == kind).select("hash", "region").distinct()
        chosen.update((row["hash"], row["region"]) for row in own.orderBy("hash", "region").limit(size).collect())
    return [region for _, region in sorted(chosen)]


def train_tagger(docs: DataFrame, text: str = "text", labelled: int = 500, unlabelled: int = 1_000) -> np.ndarray:
    """Weights of the tagger, from regions of all documents that the fixed patterns label.

    For each kind of personal data, up to ``labelled`` different regions with it are
    picked by hash, and up to ``unlabelled`` without any. So a kind that is rare, or
    outnumbered by dates and other numbers, still has its examples. Regions of more
    than 80 characters are no examples.

    Each one is also shown in a form that the patterns miss or must refuse, so that
    the tagger learns what a span looks like as a whole: phone numbers without the
    leading plus sign, and card numbers with a wrong check digit.
    """
    runs, gold = [], []
    for region in _examples(docs, text, [labelled] * len(KINDS) + [unlabelled]):
        labels = [(start, stop, kind) for start, kind, stop in pattern_spans(region)]
        versions = [(region, labels)]
        if len(labels) == 1 and labels[0][2] == 3:
            bare = re.sub(r"^\+[0-9]{1,2}[\x20.-]?", "", region)
            versions.append((bare, [(0, len(bare), 3)]))
        if len(labels) == 1 and labels[0][2] == 2:
            versions.append((region[:-1] + str((int(region[-1]) + 1) % 10) if region[-1].isdigit() else "", []))
        for version, spans in versions:
            chars, edges = _tokens(version)
            run = _candidates(chars, edges, len(edges))
            places = zip(edges[run.starts].tolist(), edges[run.stops].tolist(), strict=True)
            own = {place: n for n, place in enumerate(places)}
            if all(span[:2] in own for span in spans):
                runs.append(run)
                gold.append([(own[start, stop], kind) for start, stop, kind in spans])
    return segment_tagger.fit(runs, gold, len(KINDS))


def _covered(spans: list[tuple]) -> tuple[list[int], list[int]]:
    """Starts and stops of the stretches that sorted spans cover together."""
    starts, stops = [], []
    for start, _, stop, _ in spans:
        if stops and start <= stops[-1]:
            stops[-1] = max(stops[-1], stop)
        else:
            starts.append(start), stops.append(stop)
    return starts, stops


def find_spans(text: str, weights: np.ndarray) -> list[tuple[int, int, int, bool]]:
    """All spans (start, kind, stop, by_pattern). The tagger only adds spans apart from those of the patterns."""
    spans = [(*span, True) for span in pattern_spans(text)]
    if not weights.size:
        return spans
    starts, stops = _covered(spans)
    for match in _regions(text):
        first, last = match.span()
        near = range(bisect_right(stops, first), bisect_left(starts, last))
        if near and starts[near[0]] <= first and stops[near[0]] >= last:
            continue
        for start, stop, kind in _tagged(match[0], weights):
            start, stop = first + start, first + stop
            if bisect_right(stops, start) >= bisect_left(starts, stop):
                spans.append((start, kind, stop, False))
    return sorted(spans)


def personal_spans(weights: np.ndarray):
    """A column function listing the personal data of a text, in code points with the end exclusive.

    Each span has its ``kind``, ``start``, ``stop`` and ``by_pattern``, false for
    what only the tagger found. They are sorted by start, then in the order of
    :data:`KINDS`. Null and empty texts have none.
    """

    @F.arrow_udf(SPANS)
    def spans(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("by_pattern", pa.bool_())])
        for column in columns:
            rows = []
            for texts in byte_batches(column):
                for text in texts:
                    found = find_spans(text.decode(), weights)
                    rows.append([(KINDS[own], start, stop, fixed) for start, own, stop, fixed in found])
            yield pa.array(rows, pa.list_(kind))

    def apply(text: Column) -> Column:
        return spans(text)

    return apply
