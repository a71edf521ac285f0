"""Counts that tell prose from boilerplate and noise, for whole batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from .text_arrays import SEPARATORS, TextBlock, mix, slices, window_keys

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _in_text(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Keys that also tell the texts apart."""
    return mix(keys + owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def text_counts(block: TextBlock) -> dict[str, np.ndarray]:
    """Per text: words, code points in words, symbols, repeated lines, and words in repeated 3-word windows."""
    n = len(block.starts)
    starts, ends, owners = block.words()
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[np.append(block.starts, len(flags))])
    letters = ~SEPARATORS[block.data] & ((block.data & 0xC0) != 0x80)

    line_ends = np.flatnonzero(block.data == 10)
    line_starts = np.concatenate([[0], line_ends[:-1] + 1])
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_owners = np.searchsorted(block.ends, line_starts)
    _, first = np.unique(_in_text(block.keys(line_starts, line_ends), line_owners), return_index=True)

    windows = window_keys(block.keys(starts, ends), 3)
    whole = np.flatnonzero(owners[: len(windows)] == owners[2:][: len(windows)])
    _, same, times = np.unique(_in_text(windows[whole], owners[whole]), return_inverse=True, return_counts=True)
    again = whole[times[same] > 1]
    repeated = np.zeros(len(starts), dtype=bool)
    for i in range(3):
        repeated[again + i] = True
    return {
        "n_words": np.bincount(owners, minlength=n),
        "word_chars": per_text(letters),
        "n_symbols": per_text(_SYMBOL[block.data]),
        "n_dup_lines": np.bincount(line_owners, minlength=n) - np.bincount(line_owners[first], minlength=n),
        "n_repeat_words": np.bincount(owners[repeated], minlength=n),
    }


def counted(count: Callable[[TextBlock], dict[str, np.ndarray]]) -> Callable:
    """A mapInArrow function that replaces the binary column `text` by the counts of its texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            others = [c for c in batch.schema.names if c != "text"]
            for a, b in slices(texts):
                found = count(TextBlock(texts[a:b]))
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in others), *(pa.array(x) for x in found.values())],
                    names=[*others, *found],
                )

    return run
