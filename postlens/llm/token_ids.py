"""Token ids of whole texts with a word-level BPE vocabulary.

The vocabulary first splits a text at white space and between letters and
signs, and then merges within each unit alone.  So the ids of a text are those
of its units in a row.  Most units come again and again: their ids are looked
up by hash, many texts at a time, and only new ones go through the tokenizer.
"""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer

from postlens.llm.text_arrays import WHITE_SPACE, lowered, span_hashes

LETTER = np.zeros(256, bool)
LETTER[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
SIGN = ~LETTER & ~WHITE_SPACE
SIGN[0x80:] = False
PLAIN_WORD = re.compile(r"[a-zß-öø-ÿ]+")
SLOT_BITS = 21


def unit_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where units start and end: at white space, and where a sign follows a letter or digit.

    Both cuts are always borders of the vocabulary's own split; a unit may still hold several of its pieces.
    """
    white = WHITE_SPACE[data]
    letter = LETTER[data]
    # é and its like: two bytes, C3 and any but those of the signs × and ÷
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    start, end = ~white, white.copy()
    start[1:] &= white[:-1] | (SIGN[data[1:]] & letter[:-1])
    end[1:] &= ~white[:-1]
    end[1:] |= start[1:] & ~white[:-1]
    if len(end):
        end[0] = False
    return np.flatnonzero(start), np.flatnonzero(end)


class UnitEncoder:
    """Bytes of texts to ids, equal to encoding each text whole without special tokens.

    The table of known units has a fixed size and the pool of their ids is
    emptied when it exceeds ``most_ids``, so memory is bounded; a unit that was
    displaced is encoded anew.
    """

    def __init__(self, path: str, most_ids: int = 8_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.most_ids = most_ids
        self.keys = np.zeros(1 << SLOT_BITS, np.uint64)
        self.places = np.zeros(1 << SLOT_BITS, np.int32)
        self.counts = np.zeros(1 << SLOT_BITS, np.int32)
        self.pool = np.zeros(1 << 20, np.uint32)
        self.used = 0

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start and, last, end."""
        text = data.tobytes()
        if any(token in text for token in self.special):  # they are found in a text before it is split
            return self._whole(text, starts)
        if not ((data == 0xCC) | (data == 0xCD)).any():
            data = lowered(data)  # combining marks could join with a small letter alone
            text = data.tobytes()
        first, last = unit_bounds(data)
        keys = span_hashes(data, first, last)
        slots = (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        missed = np.flatnonzero(self.keys[slots] != keys)
        places, counts = self.places[slots], self.counts[slots]
        if len(missed):
            new, at, which = np.unique(keys[missed], return_index=True, return_inverse=True)
            if self.used > self.most_ids:
                self.keys[:] = 0
                self.used = 0
                return self.encode(data, starts)
            spans = missed[at]
            place, count = self._learn([text[a:b].decode() for a, b in zip(first[spans].tolist(), last[spans].tolist())])
            places[missed], counts[missed] = place[which], count[which]
            slots = (new >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            self.keys[slots], self.places[slots], self.counts[slots] = new, place, count
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.pool[np.repeat(places - (ends - counts), counts) + np.arange(total)]
        bounds = np.concatenate(([0], ends))[np.searchsorted(first, starts)]
        return ids, bounds

    def _whole(self, text: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        texts = [text[a:b].decode() for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
        ids = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        return np.concatenate(ids), np.cumsum([0, *map(len, ids)])

    def _learn(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Add the units' ids to the pool; return their places and counts."""
        counts = np.zeros(len(units), np.int64)
        plain = [i for i, unit in enumerate(units) if PLAIN_WORD.fullmatch(unit)]
        rest = [i for i, unit in enumerate(units) if not PLAIN_WORD.fullmatch(unit)]
        found = []
        if plain:  # each is one unit of the vocabulary's split too: encode them as one text
            encoding = self.tokenizer.encode(" ".join([units[i] for i in plain]), add_special_tokens=False)
            found.append(np.array(encoding.ids, np.uint32))
            counts[plain] = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(plain))
        if rest:
            encodings = self.tokenizer.encode_batch([units[i] for i in rest], add_special_tokens=False)
            found += [np.array(encoding.ids, np.uint32) for encoding in encodings]
            counts[rest] = [len(encoding.ids) for encoding in encodings]
        order = np.array(plain + rest, np.int64)
        places = np.zeros(len(units), np.int64)
        places[order] = self.used + np.cumsum(counts[order]) - counts[order]
        new = np.concatenate(found)
        while self.used + len(new) > len(self.pool):
            self.pool = np.concatenate((self.pool, np.zeros_like(self.pool)))
        self.pool[self.used:self.used + len(new)] = new
        self.used += len(new)
        return places, counts
