"""Prefix polynomial hashes over a buffer of bytes, vectorised with numpy.

``prefix[i]`` is the sum of ``code[byte j] * base**j`` for j < i. The hash of any span then takes
one subtraction and one multiplication by an inverse power, so equal spans have equal hashes
wherever they start, and one pass over a text answers every span.

There are two hash functions. The first works modulo 2**64, which is fast, but strings of the
Thue-Morse pattern collide there whatever the base is. The second works modulo a prime, where they
don't; use both where a text could be built to collide.
"""

from __future__ import annotations

import numpy as np

#: The modulus of each hash function. Products modulo the second fit into 64 bits.
MODULI = (1 << 64, (1 << 31) - 1)
#: The first base leaves a remainder of 5 modulo 8, so that its powers repeat as late as possible.
BASES = (0x9E3779B97F4A7C15, 0x2545F491)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


#: A random-looking value for each byte, by hash function.
_BYTES = [mix(np.arange(1 + 1000 * k, 257 + 1000 * k, dtype=np.uint64)) for k in (0, 1)]
_BYTES[1] %= np.uint64(MODULI[1])


def _powers(which: int, base: int, count: int) -> np.ndarray:
    if not which:
        out = np.full(count, base, dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)
    out = np.ones(1, dtype=np.uint64)
    while len(out) < count:
        step = np.uint64(pow(base, len(out), MODULI[which]))
        out = np.concatenate([out, out[: count - len(out)] * step % np.uint64(MODULI[which])])
    return out


class PrefixHash:
    """Span hashes of one buffer. ``which`` picks one of two independent hash functions."""

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, codes: np.ndarray, which: int = 0):
        """codes: unsigned integers below 2**32, one per byte, code point or token."""
        size = len(codes)
        self.which = which
        held = self._powers.get(which)
        if held is None or len(held[0]) <= size:
            inverse = pow(BASES[which], -1, MODULI[which])
            held = _powers(which, BASES[which], size + 1), _powers(which, inverse, size + 1)
            if size <= 1 << 23:
                self._powers[which] = held
        up, self.down = held
        if codes.dtype == np.uint8:
            values = _BYTES[which][codes]
        else:
            values = self._reduced(mix(codes.astype(np.uint64) + np.uint64(1 + (which << 40))))
        values *= up[:size]
        self.prefix = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(self._reduced(values), out=self.prefix[1:])

    def _reduced(self, values: np.ndarray) -> np.ndarray:
        """``values`` modulo the prime; the first modulus is that of the numbers themselves."""
        return values % np.uint64(MODULI[self.which]) if self.which else values

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Mixed hashes of the spans [start, end)."""
        difference = self._reduced(self.prefix[ends] - self.prefix[starts])
        return mix(self._reduced(difference * self.down[starts]))

    def span(self, start: int, end: int) -> int:
        """The hash of the one span [start, end); compare it with other results of this method."""
        difference = int(self.prefix[end]) - int(self.prefix[start])
        return difference * int(self.down[start]) % MODULI[self.which]

    def windows(self, length: int) -> np.ndarray:
        """Mixed hashes of every span of ``length``, by start."""
        count = len(self.prefix) - length
        if count <= 0:
            return np.zeros(0, dtype=np.uint64)
        difference = self._reduced(self.prefix[length:] - self.prefix[:count])
        return mix(self._reduced(difference * self.down[:count]))
