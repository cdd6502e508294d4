"""Hashes of the words of a text, computed for all words at once."""

from __future__ import annotations

import numpy as np

_CHUNK = 1 << 18  # bytes looked at together, so that long texts need no more memory than short ones
_BASE = 0x9E3779B97F4A7C15


def _kinds(*groups: bytes) -> np.ndarray:
    """Kind of each byte: 0 for white space, then a number for each group, then one for the rest."""
    kinds = np.full(256, len(groups) + 1, np.uint8)
    for kind, members in enumerate((b" \t\n\x0b\x0c\r", *groups)):
        kinds[list(members)] = kind
    return kinds


_LETTERS = bytes([*range(65, 91), *range(97, 123), *range(128, 256)])
WHOLE = _kinds()  # anything between white space
PIECES = _kinds(_LETTERS)  # runs of letters, and runs of anything else
LETTERS = _kinds(_LETTERS + b"0123456789")  # runs of letters and digits; see ``only``

powers = np.full(_CHUNK + 1, _BASE, np.uint64)
powers[0] = 1
powers = np.multiply.accumulate(powers)
inverses = np.full(_CHUNK + 1, pow(_BASE, -1, 1 << 64), np.uint64)
inverses[0] = 1
inverses = np.multiply.accumulate(inverses)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values whose every bit depends on all bits of the input."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: str | bytes | None, kinds: np.ndarray = WHOLE, only: int = 0, first: int = _CHUNK) -> np.ndarray:
    """64-bit hash of each word of ``text``, in order; with ``only``, of the words of that kind.

    With ``first``, words that agree in so many leading bytes count as equal.

    A word is a run of bytes of one kind other than white space. Equal words have equal hashes everywhere. (A word
    longer than ``_CHUNK`` bytes counts as several.)
    """
    data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text or b""
    found, at = [], 0
    while at < len(data):
        end = min(at + _CHUNK, len(data))
        if end < len(data):
            space = max(data.rfind(b" ", at, end), data.rfind(b"\n", at, end))
            end = space + 1 if space >= at else end
        letters = np.frombuffer(data, np.uint8, end - at, at)
        kind = kinds[letters]
        starts = np.concatenate(([0], np.flatnonzero(kind[1:] != kind[:-1]) + 1))
        ends = np.append(starts[1:], len(letters))
        wanted = kind[starts] == only if only else kind[starts] != 0
        starts, ends = starts[wanted], ends[wanted]
        sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum((letters + np.uint64(1)) * powers[: len(letters)], out=sums[1:])
        found.append(mixed((sums[np.minimum(ends, starts + first)] - sums[starts]) * inverses[starts]))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """64-bit hash of every run of ``width`` successive words; none if there are fewer words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total += words[k : k + n] * powers[2 * k + 1]
    return mixed(total)
