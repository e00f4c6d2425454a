"""Byte-for-byte changes to whole Arrow string columns, made before their words are split."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def recoded(texts: pa.Array, table: np.ndarray) -> pa.Array:
    """Each text with every byte looked up in ``table`` (null: empty); only ASCII bytes may map to others."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = table[np.frombuffer(held, dtype=np.uint8)[offsets[0] : offsets[-1]]] if held else np.empty(0, np.uint8)
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data)])
