"""Token ids of whole Arrow columns with a shared vocabulary, each distinct piece of text encoded once.

The vocabulary lower-cases texts, drops white space and merges letters only inside runs of letters,
digits or symbols.  So a text may be cut between two ASCII characters of different classes (and at
white space) without changing its ids.  Pieces repeat far more often than texts do; a task keeps the
ids of those it has met and looks them up by hash.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fleetlens.llm.hashing import LOWER, SPACE, run_hashes, text_chunks

VOCABULARY = "word_bpe_49k.json"
WORDS_A_CALL = 200
CACHED_PIECES = 3_000_000  # then the task starts a new cache

_LETTER, _DIGIT, _SYMBOL, _OTHER = 1, 2, 3, 4
CLASS = np.full(256, _SYMBOL, dtype=np.uint8)
CLASS[97:123] = CLASS[65:91] = _LETTER
CLASS[48:58] = _DIGIT
CLASS[128:] = _OTHER
CLASS[SPACE] = 0


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class TextEncoder:
    """Encodes texts to token ids, without special tokens."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        suffix = self.tokenizer.model.end_of_word_suffix
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)  # ids that end a run of letters
        for token, i in self.tokenizer.get_vocab().items():
            self.closes[i] = bool(suffix) and token.endswith(suffix)
        self.reserved = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._clear()

    def _clear(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)  # sorted hashes
        self.slot = np.zeros(0, dtype=np.int64)  # of each hash, into starts
        self.starts = np.zeros(1, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        return np.fromiter((i for ids in found for i in ids), dtype=np.uint32, count=int(lengths.sum())), lengths

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of letters only, many to a call, told apart by the ids that end a word."""
        groups = [words[i : i + WORDS_A_CALL] for i in range(0, len(words), WORDS_A_CALL)]
        ids, lengths = self._whole([" ".join(g) for g in groups])
        ends = np.flatnonzero(self.closes[ids]) + 1
        per_group = np.diff(np.searchsorted(ends, np.cumsum(np.concatenate([[0], lengths])), side="right"))
        if per_group.tolist() != [len(g) for g in groups]:  # a letter that lower-cases to more than letters
            return self._whole(words)
        return ids, np.diff(ends, prepend=0)

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        pieces = [raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())]
        letters = np.fromiter(map(str.isalpha, pieces), dtype=bool, count=len(pieces))
        words, others = np.flatnonzero(letters), np.flatnonzero(~letters)
        parts = [self._words([pieces[i] for i in words]), self._whole([pieces[i] for i in others])]
        ids, lengths = (np.concatenate(part) for part in zip(*parts))
        slots = np.empty(len(pieces), dtype=np.int64)
        slots[np.concatenate([words, others])] = len(self.starts) - 1 + np.arange(len(pieces))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, ids])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known, self.slot = known[order], np.concatenate([self.slot, slots])[order]

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.known, hashes)
        at[at == len(self.known)] = 0
        return at, (self.known[at] == hashes) if len(self.known) else np.zeros(len(hashes), dtype=bool)

    def _pieces(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
        kind = np.zeros(len(data) + 1, dtype=np.uint8)
        kind[:-1] = CLASS[data]
        before = np.zeros(len(data) + 1, dtype=np.uint8)
        before[1:] = kind[:-1]
        cut = (kind != before) & (kind != _OTHER) & (before != _OTHER)
        cut[1:] &= (data != 0x27) | (kind[1:] != _LETTER)  # an apostrophe may belong to the letters after it
        cut |= (kind == 0) | (before == 0)
        cut[bounds] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        full = kind[starts] != 0
        starts, ends = starts[full], ends[full]
        hashes, first, which = np.unique(run_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_PIECES:
            self._clear()
        at, known = self._find(hashes)
        if not known.all():
            new = first[~known]
            self._learn(data, hashes[~known], starts[new], ends[new])
            at, _ = self._find(hashes)
        slots = self.slot[at][which]
        lengths = self.starts[slots + 1] - self.starts[slots]
        ends_out = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.starts[slots] - ends_out[:-1], lengths) + np.arange(ends_out[-1])]
        cuts = ends_out[np.searchsorted(starts, bounds)]
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            yield ids[a:b]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the ids (unsigned 32-bit) of each text; null and empty texts have none."""
        for _, data, bounds in text_chunks(texts):
            raw = data.tobytes()
            if any(word in raw for word in self.reserved):  # reserved strings are matched across symbols and letters
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    if any(word in raw[a:b] for word in self.reserved):
                        yield self._whole([raw[a:b].decode()])[0]
                    else:
                        yield from self._pieces(LOWER[data[a:b]], np.array([0, b - a]))
            else:
                yield from self._pieces(LOWER[data], bounds)


@functools.cache
def encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker; later tasks in the same worker reuse its cache."""
    return TextEncoder(path)
