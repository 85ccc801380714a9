"""Counts of words, symbols and repetition of a text, shared by the quality rules and the classifier.

A word is a maximal run of characters other than ASCII white space. Null and empty texts count nothing.
"""

from __future__ import annotations

from collections import Counter

WORD = r"[^\x20\x09-\x0D]+"
SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"


def repeated_words(words: list[bytes]) -> int:
    """Number of words inside three-word windows that occur at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = reach = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + 3 - max(start, reach)
            reach = start + 3
    return covered


def repeated_lines(raw: bytes) -> int:
    """Number of lines that hold a word and equal an earlier line."""
    lines = [line for line in raw.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def count_text(text: str | None) -> tuple[int, int, int, int, int]:
    """(words, code points in words, symbols, repeated lines, repeated words) of a whole text."""
    if not text:
        return 0, 0, 0, 0, 0
    raw = text.encode("utf-8")
    words = raw.split()
    spaces = len(raw) - len(raw.translate(None, SPACES))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    return len(words), len(text) - spaces, symbols, repeated_lines(raw), repeated_words(words)
