"""Hashed byte n-grams of whole texts, computed with numpy inside tasks."""

from __future__ import annotations

import numpy as np

_MIX = np.uint32(0x9E3779B1)


def text_bytes(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text between two spaces; a null text counts as empty.

    Lone surrogates, which UTF-8 cannot hold, become question marks.
    """
    return np.frombuffer(b" " + (text or "").encode("utf-8", "replace") + b" ", dtype=np.uint8)


def hashed_ngrams(data: np.ndarray, size: int, bits: int) -> np.ndarray:
    """One bucket number below ``2**bits`` for every run of ``size`` (at most 4) bytes."""
    n = len(data) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint32)
    code = data[:n].astype(np.uint32)
    for k in range(1, size):
        code <<= np.uint32(8)
        code |= data[k : k + n]
    code += np.uint32(size)
    code *= _MIX
    code ^= code >> np.uint32(15)
    code *= np.uint32(0x85EBCA77)
    return code >> np.uint32(32 - bits)
