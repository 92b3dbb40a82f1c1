"""Token ids of whole texts from a public tokenizer file, fast enough for a corpus.

The tokenizer never joins characters across white space, so the ids of a text are
the ids of its words one after the other. Most words of a corpus are repeats, and
looking a word up is many times faster than encoding it again.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

# Words kept by one Python worker, about 200 bytes each. A full store starts afresh.
CACHED_WORDS = 1_000_000

# Stands between words that are encoded together. Words that hold it are encoded alone.
_MARK = "\x00"


def default_tokenizer() -> str:
    """Path of the word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes texts with the tokenizer file at ``path``, without special tokens.

    Only for tokenizers that drop white space, such as the word tokenizer; the
    constructor refuses others. Ids come as little-endian unsigned 32-bit bytes.
    """

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers

        self.tokenizer = Tokenizer.from_file(path)
        self.cached_words = cached_words
        self.words: dict[bytes, bytes] = {}
        mark = self._encode([_MARK])[0]
        if self._encode([f" a {_MARK} b\n"])[0] != self._encode(["a"])[0] + mark + self._encode(["b"])[0]:
            raise ValueError(f"{path} does not encode words independently of the white space around them")
        self.mark = np.frombuffer(mark, "<u4")
        if len(self.mark) != 1:
            raise ValueError(f"{path} has no single id for a separator")
        # Lower-case ASCII words need no normalising, and case doesn't matter but in strings such as <|endoftext|>.
        self.ignores_case = self._encode(["Ab,c"]) == self._encode(["ab,c"])
        self.plain = Tokenizer.from_file(path)
        if self.ignores_case:
            self.plain.normalizer = normalizers.Sequence([])

    @property
    def vocabulary_size(self) -> int:
        return self.tokenizer.get_vocab_size(with_added_tokens=True)

    def _encode(self, texts: list[str], plain: bool = False) -> list[bytes]:
        tokenizer = self.plain if plain else self.tokenizer
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _learn(self, words: set[bytes]) -> None:
        marked = [w for w in words if b"\x00" in w]
        self.words.update(zip(marked, self._encode([w.decode() for w in marked])))
        words.difference_update(marked)
        ascii_words = [w for w in words if w.isascii() and w == w.lower()]
        for some, plain in ((ascii_words, True), (list(words.difference(ascii_words)), False)):
            for k in range(0, len(some), 128):
                self._learn_together(some[k:k + 128], plain)

    def _learn_together(self, words: list[bytes], plain: bool) -> None:
        ids = self._encode([f" {_MARK} ".join(w.decode() for w in words)], plain)[0]
        ends = np.flatnonzero(np.frombuffer(ids, "<u4") == self.mark[0]) * 4
        self.words.update(zip(words, map(ids.__getitem__, map(
            slice, [0, *(ends + 4).tolist()], [*ends.tolist(), len(ids)]))))

    def _split(self, text: str) -> list[bytes]:
        data = text.encode()
        return (data.lower() if self.ignores_case and b"|>" not in data else data).split()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null text has none."""
        if len(self.words) > self.cached_words:
            self.words.clear()
        split = [self._split(t or "") for t in texts]
        found = [list(map(self.words.get, words)) for words in split]
        gaps = [[i for i, ids in enumerate(parts) if ids is None] if None in parts else [] for parts in found]
        self._learn({words[i] for words, missing in zip(split, gaps) for i in missing})
        for words, parts, missing in zip(split, found, gaps):
            for i in missing:
                parts[i] = self.words[words[i]]
        return [b"".join(parts) for parts in found]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, shared by its tasks."""
    return WordEncoder(path)
