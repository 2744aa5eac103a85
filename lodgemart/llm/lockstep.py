"""Advance many sequences of different lengths together, one item at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


TEXT_COST = 1000


def lockstep(lengths: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The order of the sequences, longest first, and for each step the flat positions it reads.

    The sequences lie one after another in a flat array.  Step t reads the
    t-th item of every sequence that is longer than t, in that order.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    longest = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths[order], -np.arange(longest), side="left")
    return order, [starts[:n] + t for t, n in enumerate(active)]


def slices(texts: list[str], most: int) -> Iterator[list[str]]:
    """Runs of texts of about ``most`` characters in all; a longer text runs alone.

    Each text counts as ``TEXT_COST`` characters more, so runs of short texts stay bounded too.
    """
    run, size = [], 0
    for text in texts:
        if run and size + len(text) + TEXT_COST > most:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text) + TEXT_COST
    if run:
        yield run
