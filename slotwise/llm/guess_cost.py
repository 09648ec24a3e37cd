"""Estimate the guesses needed to crack a value from its minimum-cost segmentation into patterns.

Based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (USENIX Security 2016). Costs
are in bits (log2 of the guess count), so they are additive across segments. The number of matches
starting at each position is bounded, which keeps the runtime near-linear for long values.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate, chain, groupby, pairwise
from math import log2
from operator import attrgetter
from typing import NamedTuple

from slotwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

# US keyboard rows as (unshifted keys, shifted keys, offset in half-key widths).
_KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 3),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 4),
    ("zxcvbnm,./", "ZXCVBNM<>?", 5),
)
# Alphabetical sequences are matched as walks on a single-row keyboard.
_ALPHABET_ROWS = (("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", 0),)
_NEIGHBOUR_STEPS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}

# Maps leetspeak digits and symbols back to the letters they replace.
_LEET_SUBSTITUTIONS = str.maketrans("4@3!105$7", "aaeiiosst")

_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:1[0-2]|0[1-9])"
_DAY = r"(?:3[01]|[12]\d|0[1-9])"
_DATE_PATTERNS = (
    (re.compile(rf"(?=({_YEAR}([-/._]?){_MONTH}\2{_DAY}))"), log2(200 * 366 * 5)),
    (
        re.compile(rf"(?=({_DAY}([-/._]?){_MONTH}\2(?:19|20)?\d\d))"),
        log2(200 * 366 * 5),
    ),
    (
        re.compile(rf"(?=({_MONTH}([-/._]?){_DAY}\2(?:19|20)?\d\d))"),
        log2(200 * 366 * 5),
    ),
    (re.compile(rf"(?=({_YEAR}))"), log2(200)),
)
_REPEAT_PATTERN = re.compile(r"(.{1,32}?)\1+", re.DOTALL)

# Per-match overhead for guessing the pattern type.
_PATTERN_BITS = 2.0

# Number of printable ASCII characters, including space.
_PRINTABLE_CHAR_COUNT = 95


class PatternMatch(NamedTuple):
    """A matched span of a value, with its pattern type and cost in bits."""

    start: int
    end: int
    pattern: str
    bits: float


class GuessModel:
    """Attacker model built from a ranked list of ``words`` (most likely first) and common variants."""

    def __init__(self, words: Iterable[str]) -> None:
        self._ranks = {word: rank for rank, word in enumerate(dict.fromkeys(words), 1)}
        self._prefixes = {
            word[:end] for word in self._ranks for end in range(1, len(word) + 1)
        }
        self._layouts = [
            _key_positions(rows) for rows in (_KEYBOARD_ROWS, _ALPHABET_ROWS)
        ]

    def bits(self, value: str) -> float:
        """Return the total bits of the minimum-cost segmentation."""
        return sum(segment.bits for segment in self.segment(value))

    def segment(self, value: str) -> list[PatternMatch]:
        """Return the minimum-cost segmentation of ``value``, brute-forcing gaps between matches.

        Uses weighted interval scheduling over matches sorted by end position: the optimum for the
        first n either skips the last match or adds it to the optimum for those ending by its start.
        """
        cumulative_bits = array("d", accumulate(map(character_bits, value), initial=0))

        def brute_force_match(start: int, end: int) -> PatternMatch:
            return PatternMatch(
                start, end, "brute_force", cumulative_bits[end] - cumulative_bits[start]
            )

        def bits_saved(match: PatternMatch) -> float:
            return (
                cumulative_bits[match.end] - cumulative_bits[match.start] - match.bits
            )

        candidates = sorted(
            (m for m in self.matches(value) if bits_saved(m) > 0), key=attrgetter("end")
        )
        predecessors = [
            bisect_right(candidates, match.start, key=attrgetter("end"))
            for match in candidates
        ]
        best_savings = [0.0]
        for match, predecessor in zip(candidates, predecessors):
            best_savings.append(
                max(best_savings[-1], best_savings[predecessor] + bits_saved(match))
            )

        segments, end, index = [], len(value), len(candidates)
        while index:
            index -= 1
            if best_savings[index + 1] > best_savings[index]:
                segments += [
                    brute_force_match(candidates[index].end, end),
                    candidates[index],
                ]
                end, index = candidates[index].start, predecessors[index]
        segments.append(brute_force_match(0, end))
        return [
            segment for segment in reversed(segments) if segment.start < segment.end
        ]

    def matches(self, value: str) -> Iterator[PatternMatch]:
        """Yield all dictionary word, date, repeat and keyboard walk matches."""
        walks = (_match_keyboard_walks(value, layout) for layout in self._layouts)
        for match in chain(
            self._words(value), _match_dates(value), self._repeats(value), *walks
        ):
            yield match._replace(bits=match.bits + _PATTERN_BITS)

    def _words(self, value: str) -> Iterator[PatternMatch]:
        lower = "".join(character.lower()[0] for character in value)
        for variant in dict.fromkeys([lower, lower.translate(_LEET_SUBSTITUTIONS)]):
            for start in range(len(value)):
                end = start + 1
                while (
                    end <= len(value) and (word := variant[start:end]) in self._prefixes
                ):
                    if word in self._ranks:
                        substitutions = sum(
                            a != b for a, b in zip(word, lower[start:end])
                        )
                        bits = (
                            log2(self._ranks[word])
                            + substitutions
                            + _case_bits(value[start:end])
                        )
                        yield PatternMatch(start, end, "word", bits)
                    end += 1

    def _repeats(self, value: str) -> Iterator[PatternMatch]:
        for match in _REPEAT_PATTERN.finditer(value):
            repeat_count = len(match[0]) // len(match[1])
            yield PatternMatch(
                *match.span(), "repeat", self.bits(match[1]) + log2(repeat_count)
            )


def character_bits(character: str) -> float:
    """Return the brute-force cost of a character: one keyboard layout for ASCII, two otherwise.

    The full character set is used because an attacker does not know each position's character class.
    """
    return log2(
        _PRINTABLE_CHAR_COUNT if character.isascii() else 2 * _PRINTABLE_CHAR_COUNT
    )


def _case_bits(token: str) -> float:
    n_uppercase = sum(map(str.isupper, token))
    if n_uppercase and (token.isupper() or token[1:].islower()):
        return 1
    return min(len(token), n_uppercase * log2(len(token)))


def _match_dates(value: str) -> Iterator[PatternMatch]:
    for pattern, bits in _DATE_PATTERNS:
        yield from (
            PatternMatch(*match.span(1), "date", bits)
            for match in pattern.finditer(value)
        )


def _key_positions(rows: Iterable[tuple[str, str, int]]) -> dict[str, tuple[int, int]]:
    return {
        key: (row, offset + 2 * column)
        for row, (unshifted, shifted, offset) in enumerate(rows)
        for keys in (unshifted, shifted)
        for column, key in enumerate(keys)
    }


def _match_keyboard_walks(
    value: str, layout: Mapping[str, tuple[int, int]]
) -> Iterator[PatternMatch]:
    """Yield walks of three or more adjacent keys, as well as their straight segments.

    The cost covers the starting key plus a direction and a length for each segment.
    """
    steps = (
        (
            (layout[b][0] - layout[a][0], layout[b][1] - layout[a][1])
            if a in layout and b in layout
            else None
        )
        for a, b in pairwise(value)
    )

    def build_match(start: int, segment_lengths: list[int]) -> PatternMatch:
        end = start + sum(segment_lengths) + 1
        path_bits = sum(
            log2(len(_NEIGHBOUR_STEPS) * length) for length in segment_lengths
        )
        return PatternMatch(
            start,
            end,
            "walk",
            log2(len(layout) / 2) + path_bits + _case_bits(value[start:end]),
        )

    start = 0
    for is_adjacent, run in groupby(steps, _NEIGHBOUR_STEPS.__contains__):
        segment_lengths = [len(list(segment)) for _, segment in groupby(run)]
        if is_adjacent and len(segment_lengths) > 1:
            yield build_match(start, segment_lengths)
        for length in segment_lengths:
            if is_adjacent and length > 1:
                yield build_match(start, [length])
            start += length
