"""Byte-level BPE encoding of whole texts, exactly as the tokenizers library encodes them.

The tokenizer's split pattern never lets a piece of text that ends in a solid
character run on into white space. A text can therefore be cut before such
white space, and every different stretch is encoded only once per task, which
is what makes large corpora affordable. Stretches are recognised by a 64-bit
hash and their length.

A stretch that the pattern leaves whole can still be very long (text without
spaces, encoded data). It is encoded by tree concatenation: it is halved down
to leaves, the leaves are encoded in one parallel batch, and the halves are
joined upwards. At each join a window around the seam is encoded again and
grown until it contains a token of the left half and a token of the right half
unchanged. Neighbouring tokens of a BPE encoding are valid pair by pair, so the
spliced sequence is the encoding of the whole.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from civicledger.llm.words import TextBlock, hash_spans, rows_of, span_bytes

LEAF_CHARS = 2048
FIRST_WINDOW = 16
CACHE_STRETCHES = 1_500_000
JOINED_BYTES = 1 << 16


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies print bytes as themselves, or from U+0100 on where unprintable."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def load(path: str) -> Encoder:
    """The encoder of a tokenizer file; one per Python worker, so its cache serves many tasks."""
    return Encoder(path)


class Encoder:
    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        symbols = _byte_of_symbol()
        added = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.pieces: list[bytes] = [b""] * (max(vocabulary.values()) + 1)
        for piece, i in vocabulary.items():
            self.pieces[i] = added[i].encode() if i in added else bytes(symbols[c] for c in piece)
        self.piece_bytes = np.array([len(p) for p in self.pieces], np.int64)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.known_first = np.zeros(0, np.int64)
        self.known_count = np.zeros(0, np.int64)
        self.known_ids = np.zeros(0, np.uint16 if len(self.pieces) <= 1 << 16 else np.uint32)

    # Short stretches

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_stretches(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all stretches laid end to end, and the number of ids of each.

        Stretches that begin with white space and end in a solid character can
        stand behind one another in one text without changing each other.
        """
        joinable = ((data[starts] == 0x20) | (data[starts] == 0x0A)) & (data[ends - 1] > 0x20) & (data[ends - 1] < 0x7F)
        joinable &= ends - starts <= LEAF_CHARS
        order = np.concatenate([np.flatnonzero(joinable), np.flatnonzero(~joinable)])
        n = int(joinable.sum())
        lengths = (ends - starts)[order]
        index, _, _ = span_bytes(starts[order[:n]], ends[order[:n]])
        joined, stops = data[index].tobytes(), np.cumsum(lengths[:n])
        cuts = [0, *stops[np.searchsorted(stops, np.arange(JOINED_BYTES, len(joined), JOINED_BYTES))].tolist(), len(joined)]
        texts = [joined[a:b].decode() for a, b in zip(cuts, cuts[1:], strict=False) if a < b]
        ids = [np.array(x, np.int64) for x in self._plain(texts)]
        alone = [data[starts[i] : ends[i]].tobytes().decode() for i in order[n:]]
        short = iter(self._plain([t for t in alone if len(t) <= LEAF_CHARS]))
        ids += [np.array(next(short) if len(t) <= LEAF_CHARS else self.encode_unsplit(t), np.int64) for t in alone]
        laid = np.concatenate([np.zeros(0, np.int64), *ids])
        last = np.searchsorted(np.cumsum(self.piece_bytes[laid]), np.cumsum(lengths)) + 1
        counts = np.diff(last, prepend=0)
        back = np.argsort(order)
        index, _, _ = span_bytes((last - counts)[back], last[back])
        return laid[index], counts[back]

    # Long unsplit text

    def encode_unsplit(self, text: str, leaf: int = LEAF_CHARS) -> list[int]:
        """Encode a text by halves, without relying on places where it could be cut."""
        if not text:
            return []
        cuts = [0, len(text)]
        while max(b - a for a, b in zip(cuts, cuts[1:], strict=False)) > leaf:
            cuts = sorted({*cuts, *((a + b) // 2 for a, b in zip(cuts, cuts[1:], strict=False))})
        leaves = [text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        level = [(t.encode(), ids) for t, ids in zip(leaves, self._plain(leaves), strict=True)]
        while len(level) > 1:
            paired = [self._join(*a, *b) for a, b in zip(level[::2], level[1::2], strict=False)]
            level = paired + level[len(paired) * 2 :]
        return level[0][1]

    def _join(self, left: bytes, left_ids: list[int], right: bytes, right_ids: list[int]) -> tuple[bytes, list[int]]:
        whole = left + right
        left_ends = np.cumsum(self.piece_bytes[left_ids])
        right_ends = np.cumsum(self.piece_bytes[right_ids]) + len(left)
        starts = np.concatenate([[0], left_ends[:-1]])
        right_starts = np.concatenate([[len(left)], right_ends[:-1]])
        window = FIRST_WINDOW
        while True:
            a, b = max(0, len(left_ids) - window), min(len(right_ids), window)
            while a and whole[starts[a]] & 0xC0 == 0x80:
                a -= 1
            while b < len(right_ids) and whole[right_ends[b - 1]] & 0xC0 == 0x80:
                b += 1
            low, high = int(starts[a]), int(right_ends[b - 1])
            ids = self._plain([whole[low:high].decode()])[0]
            ends = np.cumsum(self.piece_bytes[ids]) + low
            begins = np.concatenate([[low], ends[:-1]])
            new = {(int(s), i): k for k, (s, i) in enumerate(zip(begins, ids, strict=True))}
            # The last kept token of the left half and the first of the right half, found in both.
            # Tokens at the window's edges may owe their shape to the edge and don't count.
            i = None if a == 0 else next(
                (i for i in range(a + window // 2, a, -1) if i < len(left_ids) and (int(starts[i]), left_ids[i]) in new), -1
            )
            j = None if b == len(right_ids) else next(
                (j for j in range(max(0, b - 1 - window // 2), b - 1) if (int(right_starts[j]), right_ids[j]) in new), -1
            )
            if i != -1 and j != -1:
                head = [] if i is None else left_ids[: i + 1]
                tail = [] if j is None else right_ids[j:]
                first = 0 if i is None else new[int(starts[i]), left_ids[i]] + 1
                last = len(ids) if j is None else new[int(right_starts[j]), right_ids[j]]
                if first <= last:
                    return whole, head + ids[first:last] + tail
            window *= 2

    # Blocks of texts

    def encode_block(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block laid end to end, and each text's number of ids."""
        starts = _stretch_starts(block)
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(len(block.offsets) - 1, np.int64)
        ends = np.append(starts[1:], len(block.data))
        distinct, sample, which = np.unique(hash_spans(block.data, starts, ends), return_index=True, return_inverse=True)
        slot = np.searchsorted(self.known, distinct)
        found = np.zeros(len(distinct), bool)
        inside = slot < len(self.known)
        found[inside] = self.known[slot[inside]] == distinct[inside]
        missing = np.flatnonzero(~found)
        if len(missing):
            if len(self.known) + len(missing) > CACHE_STRETCHES:
                self._forget()
                missing = np.arange(len(distinct))
            new = sample[missing]
            ids, counts = self._encode_stretches(block.data, starts[new], ends[new])
            first = np.cumsum(counts) - counts + len(self.known_ids)
            self.known_ids = np.concatenate([self.known_ids, ids.astype(self.known_ids.dtype)])
            at = np.searchsorted(self.known, distinct[missing])
            self.known = np.insert(self.known, at, distinct[missing])
            self.known_first = np.insert(self.known_first, at, first)
            self.known_count = np.insert(self.known_count, at, counts)
            slot = np.searchsorted(self.known, distinct)
        slot = slot[which]
        counts = self.known_count[slot]
        index, _, _ = span_bytes(self.known_first[slot], self.known_first[slot] + counts)
        per_text = np.bincount(rows_of(block.offsets, starts), counts, len(block.offsets) - 1).astype(np.int64)
        return self.known_ids[index], per_text

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, special tokens included; bytes that form no character become U+FFFD."""
        return b"".join([self.pieces[i] for i in ids.tolist()]).decode(errors="replace")


def _stretch_starts(block: TextBlock) -> np.ndarray:
    """Where texts can be cut: at each text's start, before white space behind a solid character,
    and before a comma or full stop behind a letter.

    Characters from U+0080 on count as solid unless their lead byte also begins some white space.
    """
    data = block.data
    cut = np.zeros(len(data), bool)
    if len(data) > 1:
        space = (data == 0x20) | (data == 0x0A)
        solid = (data > 0x20) & (data != 0x7F)
        wide = (data >= 0x80)
        doubtful = np.zeros(len(data), bool)
        doubtful[1:] |= data[:-1] == 0xC2
        doubtful[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
        cut[1:] = space[1:] & (solid & ~(wide & doubtful))[:-1]
        folded = data | 0x20
        letter = (folded >= 0x61) & (folded <= 0x7A)
        cut[1:] |= ((data == 0x2C) | (data == 0x2E))[1:] & letter[:-1]
    cut[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
    return np.flatnonzero(cut)
