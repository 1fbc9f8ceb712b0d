"""Surface features of a text: what its characters, words and lines look like.

All features are shares or logarithms computed over the whole text, so they do
not depend on the language or on what the text says.  A null or empty text has
all features zero.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

NAMES = ("log_chars", "word_length", "upper", "symbols", "punctuation", "digits", "non_ascii", "distinct_words",
         "top_word", "repeated_neighbours", "bare_symbols", "log_line", "repeated_lines", "word_end_symbols")

_CLASSES = np.zeros((256, 5))
_CLASSES[65:91, 0] = 1                                                    # A-Z
_CLASSES[[c for c in b"!#$%&*+/<=>@[\\]^_`{|}~"], 1] = 1                  # symbols
_CLASSES[[c for c in b".,;:?'\"()-"], 2] = 1                              # punctuation of prose
_CLASSES[48:58, 3] = 1                                                    # 0-9
_CLASSES[128:, 4] = 1
_SYMBOLS = frozenset("!#$%&*+/<=>@[\\]^_`{|}~")


def surface_features(text: str | None) -> list[float]:
    """The values of ``NAMES`` for one text."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(NAMES)
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    shares = np.bincount(raw, minlength=256) @ _CLASSES / len(raw)
    n, counts = len(words), Counter(words)
    lines = [x for x in text.split("\n") if x.strip()]
    return [math.log(len(raw)), len(raw) / n, *shares, len(counts) / n, max(counts.values()) / n,
            sum(map(str.__eq__, words, words[1:])) / n, sum(len(w) == 1 and w in _SYMBOLS for w in words) / n,
            math.log(len(raw) / len(lines)), 1 - len(set(lines)) / len(lines), sum(w[-1] in _SYMBOLS for w in words) / n]
