"""Encoding whole texts with a public tokenizer, word by word.

Running prose repeats its words, so each distinct word goes through the tokenizer once and its ids are
kept as packed bytes. A text is then a join of byte strings. Word ends are token borders in the supported
vocabularies (byte-pair merges over byte-level symbols), so the ids are those of the whole text; texts
where that could fail, because they hold runs of white space, are encoded whole.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: A space between white space on both sides (or at the end) belongs to a token that spans the words.
SPANS_WORDS = re.compile(r"\s (?:\s|\Z)")
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Words that split into at most two pieces, letters and punctuation, in every supported vocabulary.
PLAIN_WORD = re.compile(rf"([{LETTERS}]*)([!-&(-/:-@\[-^`{{-~]*)")
#: Distinct words kept per Python worker; some 250 MB.
MAX_WORDS = 1_000_000


def pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """The ids of each word seen so far, as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer, before: str):
        super().__init__()
        self.tokenizer, self.model, self.before = tokenizer, tokenizer.model, before
        same = lambda a, b: tokenizer.encode(a).ids == tokenizer.encode(b).ids
        self.drops_space, self.lowers = same(" a", "a"), same("A", "a")
        symbols = ByteLevel(add_prefix_space=False, use_regex=False)
        self.symbols = {c: symbols.pre_tokenize_str(chr(c))[0][0] for c in range(32, 256)}

    def __missing__(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word)
        if plain and plain[0]:
            letters, signs = plain.groups()
            before = "" if self.drops_space else self.before
            pieces = [before + letters, signs] if letters else [before + signs]
            packed = b"".join(self.piece(piece) for piece in pieces if piece)
        else:
            packed = pack(self.tokenizer.encode(self.before + word, add_special_tokens=False).ids)
        if len(self) < MAX_WORDS:  # common words come early; once full, rare ones are not kept
            self[word] = packed
        return packed

    def piece(self, piece: str) -> bytes:
        symbols = (piece.lower() if self.lowers else piece).translate(self.symbols)
        return pack([token.id for token in self.model.tokenize(symbols)])


class WordTokenizer:
    """``encode(text)`` gives the ids of a whole text as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per Spark task
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.first, self.later = WordIds(self.tokenizer, ""), WordIds(self.tokenizer, " ")

    def encode_whole(self, text: str) -> bytes:
        return pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def token_ends(self, text: str | None) -> list[int]:
        """Where in the text, in code points, each of its tokens ends."""
        return [end for _, end in self.tokenizer.encode(text or "", add_special_tokens=False).offsets]

    def encode(self, text: str | None) -> bytes:
        """A null text counts as empty and has no ids."""
        if not text:
            return b""
        if SPANS_WORDS.search(text):
            return self.encode_whole(text)
        first, *rest = text.split(" ")  # each word keeps the space before it; the first has none
        return (self.first[first] if first else b"") + b"".join(map(self.later.__getitem__, rest))


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker and file, kept from task to task."""
    return WordTokenizer(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
