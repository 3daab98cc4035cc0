"""Token ids of whole texts by a tokenizer file, with each word encoded once."""

from __future__ import annotations

import re
from collections.abc import Callable
from struct import pack

from postlens.llm.texts import Remembered

# Words that a task remembers, some 200 bytes each.
MEMORY_WORDS = 300_000

# Letters, and then ASCII punctuation. Superscript digits and fractions count as
# word characters of regular expressions, but as numbers to the tokenizer.
_WORD = re.compile(r"([^\W\d_\xb2\xb3\xb9\xbc-\xbe]+)([!-/:-@\[-`{-~]*)")


class WordIds(Remembered):
    """From a word to its ids, as little-endian unsigned 32-bit bytes.

    Letters of Latin-1 with punctuation behind them, which is most words, go
    straight to the tokenizer's model; the steps before it would split them just
    there. Anything else takes the tokenizer's full path.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__(limit=MEMORY_WORDS)
        tokenizer = Tokenizer.from_file(path)
        self.model = tokenizer.model
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.high = {i: to_bytes.pre_tokenize_str(chr(i))[0][0] for i in range(0x80, 0x100)}
        self.full = Remembered(lambda word: _packed(tokenizer.encode(word, add_special_tokens=False).ids))

    def work(self, word: str) -> bytes:
        parts = _WORD.fullmatch(word)
        if parts is None or not word.isascii() and max(word) > "\xff":
            return self.full[word]
        core, marks = parts.groups()
        if marks:
            return self[core.lower()] + self.full[marks]
        if core != (lower := core.lower()):
            return self[lower]
        return _packed([t.id for t in self.model.tokenize(word if word.isascii() else word.translate(self.high))])


def _packed(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def word_encoder(path: str) -> Callable[[str], bytes]:
    """A function from a text to its ids, as little-endian unsigned 32-bit bytes.

    For tokenizer files that lower-case text and never join words across white
    space. The ids are those of encoding the whole text without special tokens
    added.
    """
    words = WordIds(path)

    def encode(text: str) -> bytes:
        words.trim()
        words.full.trim()
        return b"".join(map(words.__getitem__, text.replace("\n", " ").replace("\t", " ").split(" "))) if text else b""

    return encode
