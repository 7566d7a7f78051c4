"""Regex-based credential matching and candidate token extraction. All offsets are in bytes."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from priceloom.llm.credentials.automata import END, BYTE_TO_SYMBOL

# Maps each kind to (regex, minimum credential length). The regex's only capture group is the credential.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
MIN_CANDIDATE_LENGTH = 12


def find_pattern_matches(texts: pa.Array) -> Iterator[tuple[int, str, int, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind whose credential meets the minimum length.

    Each result is (row, kind, match start, credential start, end). The match and credential end at the same offset.
    """
    texts = texts.cast(pa.binary()).fill_null(b"")
    for kind, (pattern, min_length) in PATTERNS.items():
        # Prefilter to the few matching rows with Arrow, which is much faster than re but returns no offsets.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in re.finditer(pattern.encode(), texts[row].as_py()):
                if len(match[1]) >= min_length:
                    yield row, kind, match.start(), *match.span(1)


def encode_symbols(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as ``END``-terminated symbols, with updated offsets. Dots are kept only inside a token."""
    delimited = np.insert(data, bounds[1:], ord(" "))
    symbols = BYTE_TO_SYMBOL.take(delimited)
    dots = np.flatnonzero(delimited == ord("."))
    symbols[dots] = END
    symbols[dots[(symbols[dots - 1] != END) & (symbols[dots + 1] != END)]] = (
        BYTE_TO_SYMBOL[ord(".")]
    )
    return symbols, bounds + np.arange(len(bounds))


def find_candidate_spans(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of all tokens long enough to be a credential."""
    ends = np.flatnonzero(symbols == END)
    starts = np.append(0, ends + 1)[:-1]
    is_candidate = ends - starts >= MIN_CANDIDATE_LENGTH
    return starts[is_candidate], ends[is_candidate]
