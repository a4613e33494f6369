"""Token ids of whole texts from a tokenizer that treats words one by one.

For tokenizers that fold A-Z to a-z, drop white space, never join characters
across it and part letters from punctuation, the ids of a text are those of its
lower-cased words in order, and a comma or full stop after a letter stands for
itself.  Each Python process keeps the ids of the words it has met, so only new
words reach the tokenizer, many at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_MAX_WORDS = 400_000
_LONG_WORD = 64
_GROUP_BYTES = 1 << 20
_MARKS = (b",", b".")
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


class WordTokens:
    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[bytes, bytes] = {}
        self.letters = self._plain_letters()

    def _plain_letters(self) -> dict[int, str]:
        """Small letters that reach the tokenizer's model alone or in a row without a change but
        for their spelling in bytes, and that spelling.  Words of such letters, nearly all there
        are, go straight to the model."""
        normal, parts = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if not (normal and parts):
            return {}
        found = {}
        for c in map(chr, range(0x61, 0x530)):
            if c.isalpha() and c == c.lower() != c.upper() and normal.normalize_str(c) == c:
                pieces = parts.pre_tokenize_str(c)
                if len(pieces) == 1:
                    found[ord(c)] = pieces[0][0]
        row = "".join(map(chr, found))
        alike = normal.normalize_str(row) == row and [x[0] for x in parts.pre_tokenize_str(row)] == ["".join(found.values())]
        return found if alike and all(found.get(c) == chr(c) for c in range(0x61, 0x7B)) else {}

    def encode_all(self, texts: list[str | None]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text; none for a null."""
        group, size = [], 0
        for t in texts:
            data = (t or "").encode()
            group.append(data.translate(_LOWER).split())  # parted at ASCII white space only
            size += len(data)
            if size >= _GROUP_BYTES:
                yield from self._join(group)
                group, size = [], 0
        yield from self._join(group)

    def _join(self, group: list[list[bytes]]) -> Iterator[bytes]:
        if len(self.known) > _MAX_WORDS:
            self.known.clear()
        known, once = self.known, {}
        missing = set().union(*group).difference(known)
        marked = [w for w in missing if w[-1:] in _MARKS and w[-2:-1].isalpha()]
        missing.difference_update(marked)
        missing.update(w for m in marked for w in (m[:-1], m[-1:]) if w not in known)
        new, letters, tokenize = [], self.letters, self.tokenizer.model.tokenize
        for word in missing:
            text = word.decode()
            if letters and word.isalpha():  # a to z, which stand for themselves
                pieces = tokenize(text)
            elif letters.keys() >= set(map(ord, text)):
                pieces = tokenize(text.translate(letters))
            else:
                new.append(word)
                continue
            (known if len(word) <= _LONG_WORD else once)[word] = b"".join([x.id.to_bytes(4, "little") for x in pieces])
        for at in range(0, len(new), 1000):
            part = new[at:at + 1000]
            for word, ids in zip(part, self._encode([w.decode() for w in part])):
                (known if len(word) <= _LONG_WORD else once)[word] = ids
        for word in marked:
            head, mark = word[:-1], word[-1:]
            (known if len(word) <= _LONG_WORD else once)[word] = (known.get(head) or once.get(head, b"")) + known[mark]
        for words in group:
            try:
                yield b"".join(map(known.__getitem__, words))
            except KeyError:
                yield b"".join([known[w] if w in known else once[w] for w in words])

    def _encode(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        owner = np.array(found.word_ids, np.int64)
        edges = np.searchsorted(owner, np.arange(len(words) + 1))
        return [ids[a:b].tobytes() for a, b in zip(edges, edges[1:])]


_shared: dict[str, WordTokens] = {}


def word_tokens(tokenizer_file: str) -> WordTokens:
    """This Python process's encoder for a tokenizer file."""
    if tokenizer_file not in _shared:
        _shared[tokenizer_file] = WordTokens(tokenizer_file)
    return _shared[tokenizer_file]
