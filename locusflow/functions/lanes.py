"""Bit-pack small counters into 64-bit words so that one sum aggregates several at once."""

from collections.abc import Sequence
from dataclasses import dataclass

# Intermediate borrows and carries between counters are safe because they cancel out. Only the word
# itself must not overflow; this leaves headroom for partial sums of 1,024 times the final value.
_WORD_BITS = 53
MAX_SAFE_ADDENDS = 2 ** (63 - _WORD_BITS)
_LOW_BITS = 3


@dataclass(frozen=True)
class PackedCounters:
    """Bit layout for ``count`` counters whose final values are between 0 and ``most``.

    The methods take and return SQL expression strings.
    """

    count: int
    most: int

    @property
    def _bits(self) -> int:
        return max(self.most.bit_length(), 1)

    @property
    def _per_word(self) -> int:
        return _WORD_BITS // self._bits

    @property
    def _lows_per_lane(self) -> int:
        return max(self._bits // _LOW_BITS, 1)

    @property
    def _low_mask(self) -> int:
        lane_mask = 2 ** min(_LOW_BITS, self._bits) - 1
        return sum(lane_mask << lane * self._bits for lane in range(self._per_word))

    def words(self, prefix: str) -> list[str]:
        """Return a column name for each packed word."""
        return [f"{prefix}_{start}" for start in range(0, self.count, self._per_word)]

    def pack(self, counters: Sequence[str]) -> list[str]:
        """Pack the counters into words."""
        step = self._per_word
        shifted = [
            f"(bigint({c}) << {i % step * self._bits})" for i, c in enumerate(counters)
        ]
        return [
            " | ".join(shifted[start : start + step])
            for start in range(0, self.count, step)
        ]

    def unpack(self, words: Sequence[str]) -> list[str]:
        """Extract the counters from packed words."""
        return [
            self._cut(words[word_index], shift) for word_index, shift in self._places()
        ]

    def squeeze(self, words: Sequence[str]) -> list[str]:
        """Repack the words with the low bits of all counters first, followed by the high bits.

        The high bits of small counters are zero, and runs of zeros compress well in a shuffle.
        """
        step, mask = self._lows_per_lane, self._low_mask
        shifted = [
            f"(({word} & {mask}L) << {i % step * _LOW_BITS})"
            for i, word in enumerate(words)
        ]
        low_words = [
            " | ".join(shifted[start : start + step])
            for start in range(0, len(words), step)
        ]
        return [*low_words, *(f"{word} & {~mask}L" for word in words)]

    def unsqueeze(self, squeezed: Sequence[str]) -> list[str]:
        """Restore the original packed words from the output of ``squeeze``."""
        step, mask = self._lows_per_lane, self._low_mask
        return [
            f"{high_word} | (shiftright({squeezed[i // step]}, {i % step * _LOW_BITS}) & {mask}L)"
            for i, high_word in enumerate(squeezed[-len(self.words("")) :])
        ]

    def each(self, lane_col: str) -> str:
        """Build a generator of one row per counter, indexed by ``lane_col``, for ``pick``."""
        rows = ", ".join(
            f"{index, *position}" for index, position in enumerate(self._places())
        )
        return f"inline(array({rows})) AS ({lane_col}, _word, _shift)"

    def pick(self, words: str) -> str:
        """Extract the counter for a row generated by ``each`` from an array of words."""
        return self._cut(f"{words}[_word]", "_shift")

    def pick_at(self, words: str, lane: str) -> str:
        """Extract the counter at index ``lane`` from an array of words."""
        word_index, shift = (
            f"array({', '.join(map(str, lookup))})[{lane}]"
            for lookup in zip(*self._places())
        )
        return self._cut(f"{words}[{word_index}]", shift)

    def _places(self) -> list[tuple[int, int]]:
        step = self._per_word
        return [(lane // step, lane % step * self._bits) for lane in range(self.count)]

    def _cut(self, word: str, shift: int | str) -> str:
        return f"(shiftright({word}, {shift}) & {2**self._bits - 1}L)"
