"""Token ids of whole texts with a public byte-level BPE vocabulary.

The vocabulary file is always a parameter; its bytes travel to the executors
inside the task, so workers need no file of their own. Ids are those of the
``tokenizers`` library for the whole text, without special tokens put around
it; a special token that the text itself spells out gets its own id.

Texts are encoded piece by piece: a byte-level BPE of this kind never merges
across the start of a word, so a text's ids are the ids of its pieces, one
after the other. Prose repeats its words, and each worker encodes a piece
once while it stays in a memory of bounded size.
"""

from __future__ import annotations

import numpy as np

#: Pieces whose ids a worker remembers; rarer ones met later are encoded each time.
REMEMBERED_PIECES = 600_000

#: Unicode white space, as the vocabulary's own split rule understands it.
_SPACE = " \t\n\x0b\x0c\r\x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))

_encoders: dict[int, TextEncoder] = {}


class TextEncoder:
    """Encodes texts with one vocabulary; ids come back as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: bytes):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary.decode("utf-8"))
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[str, bytes] = {}
        entries = self._tokenizer.get_vocab(with_added_tokens=False)
        self.size = self._tokenizer.get_vocab_size()
        self._bytes_of_id = np.zeros(self.size, dtype=np.int64)
        for token, number in entries.items():  # a byte-level vocabulary spells each byte as one character
            self._bytes_of_id[number] = len(token)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as packed little-endian unsigned 32-bit integers."""
        if any(token in text for token in self._special):
            return self._direct(text)  # such a token cuts the text wherever it stands
        first, *rest = text.split(" ")
        known = self._known
        missing = [piece for piece in dict.fromkeys(rest) if piece not in known]
        new = {}
        if missing:
            if any(not piece or piece[0] in _SPACE or piece[-1] in _SPACE for piece in missing):
                return self._direct(text)  # a longer run of white space: its split depends on both sides
            new = self._encoded(missing)
            if len(known) < REMEMBERED_PIECES:
                known.update(new)
            else:
                known = {piece: known.get(piece) or new[piece] for piece in dict.fromkeys(rest)}
        if first and first[-1] in _SPACE:
            return self._direct(text)
        return self._direct(first) + b"".join([known[piece] for piece in rest])

    def _direct(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _encoded(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of each piece with a space before it, from one call over all of them."""
        text = " " + " ".join(pieces)
        packed = self._direct(text)
        ends = np.cumsum(self._bytes_of_id[np.frombuffer(packed, dtype="<u4")])
        spaces = np.flatnonzero(np.frombuffer(text.encode("utf-8"), dtype=np.uint8) == 32)
        cuts = (4 * np.append(np.searchsorted(ends, spaces, side="right"), len(ends))).tolist()
        return {piece: packed[start:end] for piece, start, end in zip(pieces, cuts, cuts[1:])}


def encoder_for(vocabulary: bytes) -> TextEncoder:
    """This worker's encoder for a vocabulary, built on first use."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(vocabulary)
    return _encoders[key]


def read_vocabulary(path: str) -> bytes:
    """The vocabulary file's bytes, read once where the job is planned."""
    with open(path, "rb") as file:
        return file.read()
