"""Eigenvalues and eigenvectors of symmetric whole-numbered matrices from their exact characteristic polynomial."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np


def large_primes(bits: int) -> list[int]:
    """The largest primes below 2^31, as many as make a product of more than ``bits`` bits."""

    def prime(n: int) -> bool:  # these three bases are enough below 4.7 billion
        twos = ((n - 1) & (1 - n)).bit_length() - 1
        return all(
            (x := pow(base, (n - 1) >> twos, n)) == 1 or any(pow(x, 1 << i, n) == n - 1 for i in range(twos)) for base in (2, 7, 61))

    found, n = [], 2**31 - 1
    while len(found) * 30 <= bits:
        if prime(n):
            found.append(n)
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo ``prime``, the constant first, by reduction to Hessenberg form."""
    h = (matrix % prime).astype(np.int64)
    size = len(h)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        swap = [k + 1, k + 1 + below[0]]
        h[swap] = h[swap[::-1]]
        h[:, swap] = h[:, swap[::-1]]
        factor = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2:] = (h[k + 2:] - factor[:, None] * h[k + 1]) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factor % prime).sum(1)) % prime
    found = np.zeros((size + 1, size + 1), dtype=np.int64)  # row k: the polynomial of the leading k x k part
    found[0, 0] = 1
    chain = np.ones(size, dtype=np.int64)  # products of the entries below the diagonal
    for k in range(size):
        chain[:k] = chain[:k] * h[k, k - 1] % prime
        parts = (h[: k + 1, k] * chain[: k + 1] % prime)[:, None] * found[: k + 1] % prime
        found[k + 1] = (np.roll(found[k], 1) - parts.sum(0)) % prime
    return found[size]


def combine(residues: dict[int, np.ndarray]) -> list[int]:
    """The whole numbers, of either sign, with these residues modulo each prime (Chinese remainders)."""
    total, values = 1, [0] * len(next(iter(residues.values())))
    for prime, rest in residues.items():
        inverse = pow(total, -1, prime)
        values = [v + total * ((int(r) - v) * inverse % prime) for v, r in zip(values, rest, strict=True)]
        total *= prime
    return [v - total if 2 * v > total else v for v in values]


def largest_roots(coefficients: list[int], most: int, count: int, bits: int = 200) -> tuple[int, list[tuple[int, int]]]:
    """The ``count`` largest positive roots of a polynomial whose roots are all real and at most ``most``.

    Returns a shift and (root, multiplicity) in falling order, where a root is in units of 2^-shift, rounded up.
    As all roots are real, those above t are as many as the sign changes in the coefficients of p(x + t).
    """
    shift = max(1, bits - most.bit_length())
    scaled = [c << shift * (len(coefficients) - 1 - k) for k, c in enumerate(coefficients)]

    def above(t: int) -> int:
        moved = scaled[:]
        for i in range(len(moved) - 1):
            for j in range(len(moved) - 2, i - 1, -1):
                moved[j] += t * moved[j + 1]
        signs = [c > 0 for c in moved if c]
        return sum(a != b for a, b in zip(signs, signs[1:], strict=False))

    def value(t: int) -> int:
        total = 0
        for c in reversed(scaled):
            total = total * t + c
        return total

    def isolate(low: int, high: int, at_low: int, at_high: int) -> Iterator[tuple[int, int]]:
        """Roots above ``low`` and up to ``high``, of which ``at_low`` and ``at_high`` are the numbers above."""
        if at_low == at_high:
            return
        while at_low - at_high == 1 and high - low > 1:  # between single roots the sign alone tells the side
            middle = (low + high) // 2
            here = value(middle)
            if here == 0 or (here > 0) == (at_high % 2 == 0):
                high = middle
            else:
                low = middle
        if high - low == 1:
            yield high, at_low - at_high
            return
        middle = (low + high) // 2
        at_middle = above(middle)
        yield from isolate(middle, high, at_middle, at_high)
        yield from isolate(low, middle, at_low, at_middle)

    found: list[tuple[int, int]] = []
    for root in isolate(0, most << shift, above(0), 0):
        found.append(root)
        if sum(n for _, n in found) >= count:
            break
    return shift, found


def eigenvectors(matrix: np.ndarray, shift: int, root: int, number: int, digits: int = 120) -> np.ndarray:
    """``number`` orthonormal columns that span the eigenspace of an eigenvalue from ``largest_roots``.

    One step of inverse iteration in long decimals is enough: half a unit below the rounded root the matrix can be
    solved, and the solution lies in the eigenspace but for about 2^-shift over the distance to the next root.
    """
    with localcontext() as context:
        context.prec = digits
        size = len(matrix)
        start = np.random.default_rng(size).integers(1, 1000, (size, number))
        exact = (matrix << (shift + 1)) - np.diag(np.full(size, 2 * root - 1, dtype=object))
        left = np.array([[Decimal(int(x)) for x in row] for row in np.hstack([exact, start.astype(object)])], dtype=object)
        for k in range(size):
            swap = [k, k + int(np.argmax(np.abs(left[k:, k])))]
            left[swap] = left[swap[::-1]]
            left[k] = left[k] / left[k, k]
            left[k + 1:, k:] -= np.outer(left[k + 1:, k], left[k, k:])
        found = left[:, size:]
        for k in range(size - 1, 0, -1):
            found[:k] -= np.outer(left[:k, k], found[k])
        for i in range(number):
            for j in [*range(i), *range(i)]:
                found[:, i] -= found[:, j] * found[:, j].dot(found[:, i])
            found[:, i] /= found[:, i].dot(found[:, i]).sqrt()
        return found.astype(float)
