"""Exact integer matrix multiplication in float32, using a residue number system.

Matrix hardware is fastest in single precision, which only represents integers exactly up to 2**24. The
product is therefore computed modulo several small primes and reconstructed with the Chinese remainder theorem.
"""

import math

import numpy as np

# The eight largest primes below 256. Their product just fits in a signed 64-bit integer.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211)
MAX_PRODUCT = math.prod(PRIMES) // 2

# Residues are in [-125, 125], so one residue plus this many residue products stays below 2**23.
MAX_TERMS_PER_SUM = 2**23 // (PRIMES[0] // 2) ** 2 - 1


def select_primes(left: np.ndarray, right: np.ndarray) -> tuple[int, ...]:
    """Return the fewest `PRIMES` that can represent every inner product, using the Cauchy-Schwarz bound."""
    bound = math.prod(
        np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in (left, right)
    ) * (1 + 1e-9)
    for count in range(1, len(PRIMES) + 1):
        if bound <= math.prod(PRIMES[:count]) // 2:
            return PRIMES[:count]
    raise OverflowError(
        f"Inner products may pass {MAX_PRODUCT}; quantise with a smaller scale"
    )


def to_residues(integers: np.ndarray, primes: tuple[int, ...]) -> np.ndarray:
    """Convert `integers` to one float32 matrix of zero-centred residues per prime."""
    residues = np.empty((len(primes), *integers.shape), np.float32)
    for matrix, prime in zip(residues, primes):
        matrix[:] = _centred_mod(np.fmod(integers, prime).astype(np.float32), prime)
    return residues


def inner_products(
    left: np.ndarray, right: np.ndarray, primes: tuple[int, ...]
) -> np.ndarray:
    """Compute the signed inner products of all row pairs of `left` and `right`, both from `to_residues`.

    Garner's algorithm adds one mixed-radix digit per prime. The digits are centred on zero, so the
    sum is already the signed result. They are also small, so only the sum needs 64 bits.
    """
    total = np.zeros((left.shape[1], right.shape[1]), np.int64)
    digits = {}
    for prime_index, (left_residues, right_residues, prime) in enumerate(
        zip(left, right, primes)
    ):
        residue = np.zeros(total.shape, np.float32)
        for start in range(0, left.shape[2], MAX_TERMS_PER_SUM):
            terms = slice(start, start + MAX_TERMS_PER_SUM)
            residue += left_residues[:, terms] @ right_residues[:, terms].T
            residue = _centred_mod(residue, prime)
        radix = math.prod(primes[:prime_index])
        if digits:
            inverse = pow(radix, -1, prime)
            residue *= inverse
            for previous_radix, digit in digits.items():
                residue -= digit * (previous_radix * inverse % prime)
            residue = _centred_mod(residue, prime)
        digits[radix] = residue
        total += residue.astype(np.int32) * np.int64(radix)
    return total


def _centred_mod(values: np.ndarray, prime: int) -> np.ndarray:
    """Return zero-centred residues. Below 2**23, float32 error never moves a quotient onto a rounding tie."""
    multiples = values / np.float32(prime)
    np.rint(multiples, out=multiples)
    multiples *= prime
    return np.subtract(values, multiples, out=multiples)
