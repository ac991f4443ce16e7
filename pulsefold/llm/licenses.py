"""License detection by aligning templates with the text using patience diff."""

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, get, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pulsefold.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from pulsefold.llm.staging import limit_arrow_batch_size

_MATCHES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: long, end: long>>"
)
# Lowercases ASCII letters, keeps digits, and replaces every other ASCII character with a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
# Typographic quotes, dashes and spaces in UTF-8.
_PUNCTUATION = (
    re.compile(rb"\xc2[\x80-\xbf]"),
    re.compile(rb"\xe2[\x80\x81][\x80-\xbf]"),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    min_coverage: float = 0.8,
    max_span_ratio: float = 1.5,
) -> DataFrame:
    """Find all license notices in the ``text`` column, ignoring ASCII case, punctuation and line breaks.

    A template matches when at least ``min_coverage`` of its words align, in order, within a span of
    ``max_span_ratio`` times its length. Adds or replaces ``matches`` (license, coverage and character range, best
    first), plus the best match's ``license`` and ``coverage``. Overlapping matches are resolved by highest score
    (aligned words minus mismatches), then by earliest position, then by license name.

    Rows without a notice, including those with null or empty text, get no matches, a null license and coverage 0.
    Rows are scanned independently, without a shuffle, so duplicate rows get identical results.
    """
    patterns = [
        _Pattern.of(template, min_coverage, max_span_ratio) for template in templates
    ]
    vocabulary = frozenset(word for pattern in patterns for word in pattern.words)
    result_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))

    @arrow_udf(_MATCHES_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _scan_text(text or b"", patterns, vocabulary)
                for text in texts.to_pylist()
            ],
            result_type,
        )

    limit_arrow_batch_size(docs.sparkSession)
    best_match = get("matches", 0)
    scanned_df = docs.withColumn("matches", scan(col("text").cast("binary")))
    return scanned_df.withColumns(
        {
            "license": best_match.license,
            "coverage": coalesce(best_match.coverage, lit(0.0)),
        }
    )


def longest_increasing_subsequence(
    pairs: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of ``pairs`` with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1], chains[pile : pile + 1] = [pair[1]], [
            (pair, chains[pile - 1] if pile else None)
        ]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def patience_alignment(text: Sequence, template: Sequence) -> list[tuple[int, int]]:
    """Return the index pairs of matching words, ascending in both sequences.

    Words that occur exactly once in each sequence are candidate anchors, and their longest increasing subsequence
    is kept. The gaps between anchors are aligned in the same way, since more words are unique within a gap. If a
    gap has no anchor, its first or last word is used instead, provided it matches in both sequences.
    """

    def index_unique_words(words: Sequence, span: range) -> dict:
        counts = Counter(words[span.start : span.stop])
        return {words[i]: i for i in span if counts[words[i]] == 1}

    aligned = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        left, right = gaps.pop()
        if not left or not right:
            continue
        template_index = index_unique_words(template, right)
        candidates = [
            (i, template_index[word])
            for word, i in index_unique_words(text, left).items()
            if word in template_index
        ]
        matching_ends = [
            (left[end], right[end])
            for end in (0, -1)
            if text[left[end]] == template[right[end]]
        ]
        if anchors := longest_increasing_subsequence(candidates) or matching_ends[:1]:
            aligned += anchors
            boundaries = [
                (left.start - 1, right.start - 1),
                *anchors,
                (left.stop, right.stop),
            ]
            gaps += [
                (range(i + 1, k), range(j + 1, m))
                for (i, j), (k, m) in pairwise(boundaries)
            ]
    return sorted(aligned)


def _normalize_text(text: bytes) -> bytes:
    """Lowercase ASCII letters and replace punctuation and whitespace with spaces, preserving byte offsets."""
    for punctuation in _PUNCTUATION:
        text = punctuation.sub(lambda match: b" " * len(match[0]), text)
    return text.translate(_NORMALIZATION_TABLE)


class _Match(NamedTuple):
    penalty: int
    first: int
    last: int
    license: str
    coverage: float


class _Pattern(NamedTuple):
    license: str
    words: list[bytes]
    counts: Counter
    key_words: frozenset[bytes]
    needed: int
    reach: int

    @classmethod
    def of(
        cls, template: LicenseTemplate, min_coverage: float, max_span_ratio: float
    ) -> "_Pattern":
        words = _normalize_text(template.text.encode()).split()
        keywords = frozenset(_normalize_text(template.key_words.encode()).split())
        min_aligned = max(math.ceil(round(min_coverage * len(words), 9)), 1)
        return cls(
            template.license,
            words,
            Counter(words),
            keywords,
            min_aligned,
            math.ceil(max_span_ratio * len(words)),
        )

    def may_occur(self, text_words: frozenset[bytes]) -> bool:
        """Return whether ``text_words`` includes every keyword and could meet the minimum coverage."""
        return (
            self.key_words <= text_words
            and sum(map(self.counts.get, self.counts.keys() & text_words))
            >= self.needed
        )

    def find(self, words: list[bytes]) -> Iterator[_Match]:
        """Yield matches from each sliding window that starts at a template word and contains enough template words."""
        hits = [i for i, word in enumerate(words) if word in self.counts]
        window_counts = Counter()
        n_common = 0
        next_hit = 0
        for start in hits:
            while next_hit < len(hits) and hits[next_hit] < start + self.reach:
                word, next_hit = words[hits[next_hit]], next_hit + 1
                window_counts[word] += 1
                n_common += window_counts[word] <= self.counts[word]
            if n_common >= self.needed:
                yield from self._align(words, start)
            n_common -= window_counts[words[start]] <= self.counts[words[start]]
            window_counts[words[start]] -= 1

    def _align(self, words: list[bytes], start: int) -> Iterator[_Match]:
        # Also try a template-length window, since words from an adjacent notice can make anchors non-unique.
        for length in {len(self.words), self.reach}:
            aligned = [
                start + i
                for i, _ in patience_alignment(
                    words[start : start + length], self.words
                )
            ]
            if len(aligned) >= self.needed and self.key_words <= {
                words[i] for i in aligned
            }:
                n_mismatches = (
                    len(self.words) + aligned[-1] + 1 - aligned[0] - 2 * len(aligned)
                )
                yield _Match(
                    n_mismatches - len(aligned),
                    aligned[0],
                    aligned[-1],
                    self.license,
                    len(aligned) / len(self.words),
                )


def _scan_text(
    text: bytes, patterns: Sequence[_Pattern], vocabulary: frozenset[bytes]
) -> list[tuple]:
    normalized = _normalize_text(text)
    words = normalized.split()
    text_words = vocabulary.intersection(words)
    selected, covered = [], bytearray(len(words))
    for match in sorted(
        {
            match
            for pattern in patterns
            if pattern.may_occur(text_words)
            for match in pattern.find(words)
        }
    ):
        if not any(covered[match.first : match.last + 1]):
            covered[match.first : match.last + 1] = b"\x01" * (
                match.last + 1 - match.first
            )
            selected.append(match)
    if not selected:
        return []

    spans = [word.span() for word in re.finditer(rb"[^ ]+", normalized)]
    char_offsets, prev_offset = {0: 0}, 0
    for offset in sorted(
        {
            offset
            for match in selected
            for offset in (spans[match.first][0], spans[match.last][1])
        }
    ):
        char_offsets[offset] = char_offsets[prev_offset] + len(
            text[prev_offset:offset].decode(errors="replace")
        )
        prev_offset = offset
    return [
        (
            m.license,
            m.coverage,
            char_offsets[spans[m.first][0]],
            char_offsets[spans[m.last][1]],
        )
        for m in selected
    ]
