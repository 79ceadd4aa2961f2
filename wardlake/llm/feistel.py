"""Keyed permutations over arbitrary finite domains of integers or strings, built on a Feistel network.

The network operates on the smallest even bit width that covers the domain, and uses cycle walking until the result
falls within the domain (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
"""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

NUM_ROUNDS = 12


@dataclass(frozen=True)
class FeistelPermutation:
    """A family of permutations derived from one secret key. Set ``inverse`` to apply the inverse permutations.

    Each combination of ``tweak`` and domain size selects an independent permutation.
    """

    key: bytes = field(repr=False)
    inverse: bool = False

    def number(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute ``value`` within the range ``[0, domain_size)``."""
        half_bits = ((domain_size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        num_bytes = half_bits // 8 + 1
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}:{domain_size:x}:".encode()
        )

        def round_function(round_idx: int, half_block: int) -> int:
            state = keyed_hash.copy()
            state.update(bytes([round_idx]) + half_block.to_bytes(num_bytes))
            return int.from_bytes(state.digest(num_bytes)) & mask

        while True:
            left, right = value >> half_bits, value & mask
            for round_idx in (
                reversed(range(NUM_ROUNDS)) if self.inverse else range(NUM_ROUNDS)
            ):
                left, right = right, left ^ round_function(round_idx, right)
            value = right << half_bits | left
            if value < domain_size:
                return value

    def fields(self, values: Sequence, domains: Sequence[Sequence], tweak: str) -> list:
        """Permute ``values`` jointly, keeping each within its own domain. Every output field depends on all inputs."""
        rank = 0
        for value, domain in zip(values, domains, strict=True):
            rank = rank * len(domain) + domain.index(value)
        rank = self.number(rank, math.prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]
