"""Token ids of whole texts, the same as the tokenizer gives, at a fraction of its time.

A tokenizer cuts a text into words before it looks up ids, and most words of a
corpus are repeats.  :class:`TextEncoder` cuts all texts of a slice at once, at
places where the tokenizer always cuts too and where what follows has no say in
what stands before.  Each different piece is then looked up once per slice, and
its ids are kept for the next ones.  Beside characters outside ASCII, other than
Western European letters, nothing is cut, and texts with special tokens go through the tokenizer whole, as do all
texts of tokenizers that work in another way.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidewater.llm.texts import Texts

SLICE_BYTES = 4 << 20  # of texts encoded at once
KEPT_WORDS = 600_000  # that a worker remembers for as long as it lives
KEPT_BYTES = 32 << 20
LONGEST_KEPT = 64  # bytes
PLAIN_WORD = re.compile(rb" ?(?:(?:[A-Za-z]|\xc3[^\x97\xb7])+|[0-9]+|[!-/:-@\[-`{-~]+)")

# kinds of bytes: other signs, letters, digits, space, other white space, parts of other characters
SIGN, LETTER, DIGIT, SPACE, BREAK, WIDE = range(6)
KIND = np.full(256, SIGN, np.uint8)
KIND[[*range(65, 91), *range(97, 123)]] = LETTER
KIND[48:58] = DIGIT
KIND[32], KIND[9:14], KIND[128:] = SPACE, BREAK, WIDE


def cuts_between(single_digits: bool) -> np.ndarray:
    """Whether a cut stands between two bytes, by ``8 * kind before + kind after``, whatever surrounds them."""
    out = np.zeros((8, 8), bool)
    for before in (SIGN, LETTER, DIGIT):
        for after in (SIGN, LETTER, DIGIT, SPACE, BREAK):
            out[before, after] = before != after
    out[BREAK, [SIGN, LETTER, DIGIT]] = True  # only a space belongs to the word after it
    out[DIGIT, DIGIT] = single_digits
    return out.reshape(-1)


def byte_symbols() -> dict[int, int]:
    """Byte-level BPE writes each byte as a visible character: unprintable ones move up to 256 and on."""
    moved = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]
    return {b: 256 + i for i, b in enumerate(moved)}


_SYMBOLS = byte_symbols()


class _Words:
    """Ids of pieces of text.  When there are too many, the half that was asked for least often is forgotten."""

    def __init__(self, tokenizer: Tokenizer, cuts: bool, bare: bool) -> None:
        self.tokenizer, self.model, self.cuts, self.bare = tokenizer, tokenizer.model, cuts, bare
        self.words, self.uses = pa.array([], pa.large_binary()), np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)  # word ``i`` has ``ids[ends[i]:ends[i + 1]]``

    def _encode(self, word: bytes) -> list[int]:
        if self.cuts and PLAIN_WORD.fullmatch(word):
            space, seen = word[:1] == b" ", word.lstrip(b" ").decode()
            if not seen.isascii():
                seen = (seen.lower() if self.bare else seen).encode().decode("latin-1").translate(_SYMBOLS)
            return [t.id for t in self.model.tokenize("\u0120" + seen if space and not self.bare else seen)]
        return self.tokenizer.encode(word.decode(), add_special_tokens=False).ids

    def places(self, words: pa.Array) -> np.ndarray:
        """Where the table has each of some different words; new ones are added."""
        found = pc.index_in(words, value_set=self.words)
        new = words.filter(found.is_null())
        at = found.fill_null(-1).to_numpy().astype(np.int64)
        at[at < 0] = len(self.words) + np.arange(len(new))
        ids = list(map(self._encode, new.to_pylist()))
        self.words = pa.concat_arrays([self.words, new])
        self.uses = np.append(self.uses, np.zeros(len(new), np.int64))
        self.uses[at] += 1
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(ids), np.uint32)))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))))
        return at

    def joined(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at some places, and where those of each begin and end."""
        n = np.diff(self.ends)[at]
        done = np.concatenate(([0], np.cumsum(n)))
        return self.ids[np.repeat(self.ends[at] - done[:-1], n) + np.arange(done[-1])], done

    def forget(self) -> None:
        if len(self.words) <= KEPT_WORDS and self.words.nbytes <= KEPT_BYTES:
            return
        short = np.flatnonzero(pc.binary_length(self.words).to_numpy() <= LONGEST_KEPT)
        keep = np.sort(short[np.argsort(-self.uses[short], kind="stable")[: KEPT_WORDS // 2]])
        self.ids, self.ends = self.joined(keep)
        self.words, self.uses = self.words.take(pa.array(keep)), self.uses[keep] // 2


class TextEncoder:
    """Ids of texts, without special tokens of the tokenizer's own."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        cut = spec["pre_tokenizer"] or {}
        spaced = cut.get("type") == "ByteLevel" and cut.get("use_regex") and not cut.get("add_prefix_space") and not spec["normalizer"]
        # white space is dropped and case ignored
        self.bare = bool(spec["model"].get("end_of_word_suffix")) and cut.get("type") == "Sequence" and cut["pretokenizers"][0].get("behavior") == "Removed"
        self.cuts = (spaced or self.bare) and not any(t["normalized"] for t in spec["added_tokens"])
        self.special = [t["content"].encode().lower() if self.bare else t["content"].encode() for t in spec["added_tokens"]]
        self.between = cuts_between(single_digits=self.bare)
        self.words = _Words(self.tokenizer, self.cuts, self.bare)

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of one text."""
        data = np.frombuffer(text.encode(), np.uint8)
        return self.encode_all(Texts(data, np.array([0, len(data)])))[0].tobytes()

    def encode_all(self, texts: Texts, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id`` if there is one, and where each text's ids begin and end."""
        starts, data = self._pieces(texts)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]).dictionary_encode()
        ids, done = self.words.joined(self.words.places(pieces.dictionary)[pieces.indices.to_numpy()])
        self.words.forget()
        ends = done[np.searchsorted(starts, texts.offsets)]
        if end_id is None:
            return ids, ends
        return np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))

    def _pieces(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Where the pieces of all texts begin, and the bytes they are made of."""
        data, offsets = texts.data, texts.offsets
        cut = np.zeros(len(data) + 1, bool)
        if self.cuts and len(data):
            kind = KIND[data]
            letter = np.flatnonzero(data == 0xC3)
            letter = letter[(data[letter + 1] != 0x97) & (data[letter + 1] != 0xB7)]  # not the signs for times and divided by
            kind[letter] = kind[letter + 1] = LETTER
            cut[1:-1] = self.between[8 * kind[:-1] + kind[1:]]
            cut[1:-1] &= (data[:-1] != ord("'")) | (kind[1:] != LETTER)  # endings like 's are words
            # of the white space before a word, the last character stands apart from the others
            last = np.zeros(len(data), bool)
            last[:-1] = ((kind[:-1] == SPACE) | (kind[:-1] == BREAK)) & (kind[1:] < SPACE)
            last[offsets[offsets > 0] - 1] = False
            cut[:-1] |= last
            data = texts.lower().data if self.bare else data
            seen = data.tobytes()
            for token in self.special:
                at = seen.find(token)
                while at >= 0:
                    row = int(np.searchsorted(offsets, at, side="right")) - 1
                    whole = slice(offsets[row], offsets[row + 1])
                    cut[whole] = False
                    if self.bare:
                        data[whole] = texts.data[whole]
                    at = seen.find(token, offsets[row + 1])
        cut[offsets] = True
        return np.flatnonzero(cut[:-1]), data


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder per tokenizer and Python worker."""
    return TextEncoder(definition)


def tokenizer_definition(path: str) -> str:
    """Read a tokenizer file where the job starts; tasks get its content, not its path."""
    with open(path, encoding="utf-8") as f:
        return f.read()
