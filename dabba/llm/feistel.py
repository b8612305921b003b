"""Keyed permutations of numbers: a Feistel network with cycle walking.

A permutation of 0..size-1 maps equal numbers to equal numbers and different
ones to different ones, and only the key's owner can undo it.
"""

from __future__ import annotations

import hashlib

ROUNDS = 8


def _step(key: bytes, tweak: bytes, i: int, half: int, bits: int) -> int:
    data = half.to_bytes((bits + 7) // 8, "big")
    digest = hashlib.blake2b(data, key=key[:64], person=hashlib.md5(tweak + bytes([i])).digest(), digest_size=64).digest()
    while 8 * len(digest) < bits:
        digest += hashlib.blake2b(digest, key=key[:64]).digest()
    return int.from_bytes(digest, "big") & ((1 << bits) - 1)


def permuted(value: int, size: int, key: bytes, tweak: bytes = b"", undo: bool = False) -> int:
    """Where the permutation of 0..size-1 for ``key`` and ``tweak`` puts ``value``, or with ``undo`` what it put there."""
    if not 0 <= value < size:
        raise ValueError(f"{value} is not in 0..{size - 1}")
    bits = max((size - 1).bit_length() + 1, 2) // 2
    mask = (1 << bits) - 1
    while True:
        left, right = value >> bits, value & mask
        for i in range(ROUNDS - 1, -1, -1) if undo else range(ROUNDS):
            if undo:
                left, right = right ^ _step(key, tweak, i, left, bits), left
            else:
                left, right = right, left ^ _step(key, tweak, i, right, bits)
        value = left << bits | right
        if value < size:  # else walk on along the cycle
            return value
