"""A keyed permutation of the non-negative integers below an arbitrary bound.

Implements the Feistel network with cycle walking from Black and Rogaway, "Ciphers with Arbitrary Finite Domains"
(2002), with SHAKE-256 as the round function. This is not a certified FF1 implementation.
"""

from hashlib import sha256, shake_256
from math import isqrt

ROUNDS = 10


class FeistelCipher:
    """A family of permutations keyed by `secret`. Set `inverse` to decrypt."""

    def __init__(self, secret: str | bytes, inverse: bool = False) -> None:
        if not secret:
            raise ValueError("the secret must not be empty")
        self._key = sha256(
            secret.encode() if isinstance(secret, str) else secret
        ).digest()
        self._inverse = inverse

    def permute(self, value: int, bound: int, tweak: str) -> int:
        """Permute `value` within `range(bound)`. Each tweak selects an independent permutation."""
        modulus = isqrt(bound - 1) + 1
        seed = self._key + f"{tweak}\0{bound:x}\0".encode()
        digest_size = modulus.bit_length() // 8 + 17

        def round_function(round_index: int, half: int) -> int:
            return int.from_bytes(
                shake_256(b"%b%d:%x" % (seed, round_index, half)).digest(digest_size),
                "big",
            )

        while True:
            left, right = divmod(value, modulus)
            if self._inverse:
                for round_index in reversed(range(ROUNDS)):
                    left, right = (
                        right - round_function(round_index, left)
                    ) % modulus, left
            else:
                for round_index in range(ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            value = left * modulus + right
            if value < bound:
                return value

    def permute_digits(
        self, digits: list[int], radixes: list[int], tweak: str
    ) -> list[int]:
        """Permute `digits` as a single mixed-radix number, so every digit affects all the others."""
        value, bound = 0, 1
        for digit, radix in zip(digits, radixes):
            value = value * radix + digit
            bound = bound * radix
        value = self.permute(value, bound, tweak)
        permuted = []
        for radix in reversed(radixes):
            value, digit = divmod(value, radix)
            permuted.append(digit)
        return permuted[::-1]
