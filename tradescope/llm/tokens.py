"""Token ids of whole texts, with each distinct word encoded once.

Works with tokenizer files that lower-case, drop white space, and never join a letter or digit
with a neighbouring mark other than an apostrophe.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np

from tradescope.llm.flat import hash_spans

#: Word count at which a task forgets the words it has seen, so that its memory stays bounded.
MOST_WORDS = 1_000_000
#: Bytes of text encoded at once; words that repeat in them are looked up once.
PIECE_BYTES = 1 << 19
#: Kinds of bytes: 0 white space, 1 letters and digits, 2 marks, 3 whatever may belong to either side.
SPACE, ALNUM, MARK, ANY = range(4)
KINDS = np.full(256, ANY, np.uint8)
KINDS[[9, 10, 12, 13, 32]] = SPACE
KINDS[33:127] = MARK
KINDS[ord("'")] = ANY
for _first, _last in ("09", "AZ", "az"):
    KINDS[ord(_first):ord(_last) + 1] = ALNUM
LOWER = bytes(range(256)).lower()


class _Growing:
    """An array that can be appended to."""

    def __init__(self, dtype: type):
        self.data, self.n = np.zeros(1 << 16, dtype), 0

    def add(self, values: np.ndarray) -> None:
        while self.n + len(values) > len(self.data):
            self.data = np.concatenate([self.data, np.zeros_like(self.data)])
        self.data[self.n:self.n + len(values)] = values
        self.n += len(values)


class WordTokenizer:
    """Cuts texts where the tokenizer always does, and looks up the ids of each part."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [x.content.encode() for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        """Drop all words seen so far."""
        # Hashes in ascending order with the words' numbers: a tenth of what a dictionary would take.
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.ids, self.starts, self.lengths = _Growing(np.uint32), _Growing(np.int64), _Growing(np.int64)

    def _plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        coded = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        return np.fromiter(chain.from_iterable(coded), np.uint32, int(lengths.sum())), lengths

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and the number of ids of each text."""
        raw = data.tobytes()
        if any(x in raw for x in self.special):  # such marks count as one token wherever they stand
            return self._plain([raw[a:b].decode() for a, b in zip(offsets, offsets[1:])])
        if len(self.hashes) > MOST_WORDS:
            self.forget()
        kinds = np.frombuffer(raw.translate(KINDS.tobytes()), np.uint8)
        cut = (kinds[1:] != kinds[:-1]) & ((kinds[1:] != ANY) & (kinds[:-1] != ANY)
                                           | (kinds[1:] == SPACE) | (kinds[:-1] == SPACE))
        first = np.ones(len(data) + 1, bool)
        first[1:-1] = cut
        first[offsets] = True
        starts = np.flatnonzero(first)
        starts, ends = starts[:-1], starts[1:]
        words = kinds[starts] != SPACE
        starts, ends = starts[words], ends[words]
        raw = raw.translate(LOWER)
        data = np.frombuffer(raw, np.uint8)
        known, at = np.unique(hash_spans(data, starts, ends), return_inverse=True)
        n = len(self.hashes)
        places = np.searchsorted(self.hashes, known)
        seen = np.zeros(len(known), bool)
        seen[places < n] = self.hashes[places[places < n]] == known[places < n]
        numbers = np.zeros(len(known), np.int64)
        numbers[seen] = self.numbers[places[seen]]
        if len(new := np.flatnonzero(~seen)):
            where = np.zeros(len(known), np.int64)
            where[at] = np.arange(len(at))
            where = where[new]
            ids, lengths = self._plain([raw[a:b].decode() for a, b in
                                        zip(starts[where].tolist(), ends[where].tolist())])
            numbers[new] = np.arange(n, n + len(new))
            self.hashes = np.insert(self.hashes, places[new], known[new])
            self.numbers = np.insert(self.numbers, places[new], numbers[new])
            self.starts.add(self.ids.n + np.cumsum(lengths) - lengths)
            self.lengths.add(lengths)
            self.ids.add(ids)
        at = numbers[at]
        lengths = self.lengths.data[at]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids.data[np.repeat(self.starts.data[at] - upto[:-1], lengths) + np.arange(upto[-1])]
        return ids, np.diff(upto[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each definition and Python worker."""
    return WordTokenizer(definition)


def read_definition(tokenizer_dir: str, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer's JSON text; tasks get the text, so that only the driver needs the file."""
    with open(os.path.join(tokenizer_dir, name), encoding="utf-8") as f:
        return f.read()
