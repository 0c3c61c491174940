"""Cutting texts where a byte-level tokenizer cuts them anyway.

A byte-level BPE tokenizer first splits a text into pre-tokens, and no merge
crosses their borders. Before a blank that a visible character follows there is
always such a border, so the parts between those blanks can be tokenized one by
one and remembered: a corpus repeats its words far more than its sentences.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

BORDER = re.compile(r" (?=\S)")


def joined_runs(pieces: list[str], most: int = 500) -> list[list[str]]:
    """Consecutive pieces in runs that a tokenizer cuts at every piece's begin.

    A piece that doesn't begin with a blank before a visible character begins a run.
    """
    runs: list[list[str]] = []
    for piece in pieces:
        if runs and len(runs[-1]) < most and BORDER.match(piece):
            runs[-1].append(piece)
        else:
            runs.append([piece])
    return runs


class PieceMemo(dict):
    """Results per piece, computed for a whole batch's unseen pieces at once.

    Keeps the first ``limit`` short pieces it meets, which hold a corpus's
    frequent words; others are computed again in each batch that has them, so
    memory stays bounded whatever the texts hold.

    A piece's key lacks the blank that leads it. A text's first piece, which has
    no such blank, gets one as its key: other keys never begin with a blank.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], limit: int = 300_000, longest: int = 32):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def look_up(self, texts: list[str], whole: tuple[str, ...] = ()) -> list[list]:
        """The results of each text's pieces, in order. Texts holding a string of ``whole`` stay uncut."""
        keys, ends = [], [0]
        for text in texts:
            parts = [text] if any(s in text for s in whole) else BORDER.split(text)
            parts[0] = " " + parts[0]
            keys += parts
            ends.append(len(keys))
        found = list(map(self.get, keys))
        missing = [i for i, value in enumerate(found) if value is None]
        new = list(dict.fromkeys([keys[i] for i in missing]))
        computed = dict(zip(new, self.compute([k[1:] if k[0] == " " else " " + k for k in new])))
        for i in missing:
            found[i] = computed[keys[i]]
        room = max(0, self.limit - len(self))
        self.update((k, computed[k]) for k in new[:room] if len(k) <= self.longest)
        return [found[a:b] for a, b in zip(ends[:-1], ends[1:])]
