"""Token ids of texts from a tokenizer file, with repeated pieces encoded once.

A byte-level BPE never joins text across certain places: before a space next to a
visible character, and between letters and signs, for example. Texts are cut there,
each different piece is encoded once by the tokenizers library, and ids are put
together by lookup; the ids are those of encoding whole texts.
"""

from __future__ import annotations

import functools
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa

#: Pieces that a worker remembers.
MAX_PIECES = 600_000

_BYTES = np.arange(256)
_LETTER = np.isin(_BYTES, list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
#: ASCII that is no letter and no space.
_SIGN = (_BYTES < 128) & ~_LETTER & (_BYTES != 32)
_LINE_BREAK = np.isin(_BYTES, list(b"\t\n\v\f\r"))
#: Surely no white space. Characters that begin with the bytes C2, E1, E2 or E3 may be some.
_VISIBLE = ~np.isin(_BYTES, list(b"\t\n\v\f\r \x1c\x1d\x1e\x1f"))
_DOUBTFUL = np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
#: First bytes of the Latin letters from U+00C0 on, among which are two signs.
_LATIN = (_BYTES >= 0xC3) & (_BYTES <= 0xC9)
#: Visible signs and digits that a letter after them never joins; an apostrophe may begin "'s".
_BEFORE_LETTER = _SIGN & _VISIBLE & (_BYTES != ord("'"))


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _after(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each byte, the flag of the one before it in its text."""
    moved = np.zeros(len(flags), bool)
    moved[1:] = flags[:-1]
    moved[starts] = False
    return moved


def piece_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where the pieces of joined UTF-8 texts begin; ``starts`` are those of the texts that aren't empty."""
    letter, visible = _LETTER[data], _VISIBLE[data]
    at = np.flatnonzero(_DOUBTFUL[data])
    visible[at] = visible[at + 1] = False
    at = at[data[at] != 0xC2]
    visible[at + 2] = False
    at = np.flatnonzero(_LATIN[data])
    at = at[(data[at] != 0xC3) | ((data[at + 1] != 0x97) & (data[at + 1] != 0xB7))]
    letter[at] = letter[at + 1] = True

    visible_next = np.zeros(len(data), bool)
    visible_next[:-1] = visible[1:]
    visible_next[starts[1:] - 1] = False
    cut = (data == 32) & (_after(visible, starts) | visible_next)
    cut |= _SIGN[data] & _after(letter, starts)
    cut |= letter & _after(_BEFORE_LETTER[data], starts)
    # The last line break before a visible character stands alone.
    at = np.flatnonzero(_LINE_BREAK[data] & visible_next)
    cut[at] = cut[at + 1] = True
    cut[starts] = True
    return np.flatnonzero(cut)


def _values(array: pa.LargeBinaryArray, bounds: np.ndarray | None = None) -> list[bytes]:
    """The values of a new array without nulls, or with ``bounds`` those between each two places joined."""
    _, places, data = array.buffers()
    data = data.to_pybytes()
    places = np.frombuffer(places, np.int64)[: len(array) + 1]
    return [data[a:b] for a, b in pairwise((places if bounds is None else places[bounds]).tolist())]


class PieceEncoder:
    """Encodes texts to ids as little-endian unsigned 32-bit integers.

    Remembered pieces are in two halves. When the newer half is full, the older
    one is dropped and the newer takes its place, from where pieces that occur
    again move on, so frequent pieces stay.
    """

    def __init__(self, path: str, max_pieces: int = MAX_PIECES):
        self._max_pieces = max_pieces
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their strings are ordinary text
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self._after_space[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True  # how byte-level vocabularies write a space

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def _ids_after_space(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces that begin with a space and have no other white space.

        Many are encoded as one text and told apart by the ids that begin with a space.
        """
        result: list[bytes] = []
        for at in range(0, len(pieces), 2000):
            joined = self._ids(["".join(pieces[at : at + 2000])])[0]
            starts = 4 * np.flatnonzero(self._after_space[np.frombuffer(joined, "<u4")])
            result += [joined[a:b] for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(joined)], strict=True)]
        return result

    def _learn(self, pieces: list[bytes]) -> None:
        """Remember the ids of new pieces."""
        words, others = [], []
        for piece in pieces:
            text = piece.decode()
            (words if text[0] == " " and text.split() == [text[1:]] else others).append(text)
        for texts, ids in (words, self._ids_after_space(words)), (others, self._ids(others)):
            self._known.update(zip(map(str.encode, texts), ids, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self._known) > self._max_pieces // 2:
            self._older, self._known = self._known, {}
        known, older = self._known, self._older
        raw = [t.encode() for t in texts]
        ends = np.cumsum([0, *map(len, raw)])
        data = b"".join(raw)
        if not data:
            return [b""] * len(texts)
        starts = piece_starts(np.frombuffer(data, np.uint8), np.unique(ends[:-1][np.diff(ends) > 0]))
        offsets = np.append(starts, len(data))
        cut = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        pieces = _values(cut.dictionary)
        if missing := [p for p in pieces if p not in known]:
            known.update((p, older[p]) for p in missing if p in older)
            if new := [p for p in missing if p not in known]:
                self._learn(new)
        found = list(map(known.__getitem__, pieces))
        return _values(pa.array(found, pa.large_binary()).take(cut.indices), np.searchsorted(offsets, ends))


@functools.cache
def encoder(path: str) -> PieceEncoder:
    """One encoder per worker process and file."""
    return PieceEncoder(path)
