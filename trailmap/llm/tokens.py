"""Token ids of many texts at once, by way of the stretches of text they share.

Neither vocabulary here has a token that reaches from a character that is not white space
over a following space. Texts can therefore be cut before such spaces, and each distinct
stretch is encoded once. That gives the ids of the whole text, at the cost of a lookup for
most words, and no text is too long for it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

#: Characters with the Unicode property White_Space, other than the space itself.
OTHER_WHITE = "\t\n\x0b\x0c\r\x85\xa0  -     　"

#: A stretch ends before a space that follows a character other than white space.
STRETCH = re.compile(f"[ {OTHER_WHITE}]*[^ {OTHER_WHITE}]*(?:[{OTHER_WHITE}][ {OTHER_WHITE}]*[^ {OTHER_WHITE}]*)*")

#: How the byte-level vocabulary splits texts before pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_MOST_KEPT = 500_000


#: Longer stretches are mostly white space or data, on which splitting by pattern is slow or fails.
_LONGEST_SPLIT = 1000


class ByteTokenizer:
    """A byte-level vocabulary; ``plain`` reads its special tokens in a text as ordinary text.

    Short stretches go through the faster of two encoders of the same vocabulary.
    """

    def __init__(self, path: str, plain: bool):
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = plain
        self.spelled = byte_level_tokens(self.whole)
        special = {i: token.content for i, token in self.whole.get_added_tokens_decoder().items()}
        ranks = {token: i for i, token in enumerate(self.spelled) if i not in special}
        self.short = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.special = [] if plain else list(special.values())

    def encode(self, stretches: list[str]) -> list[list[int]]:
        short, special = self.short.encode_ordinary, self.special
        return [
            self.whole.encode(s, add_special_tokens=False).ids
            if len(s) > _LONGEST_SPLIT or any(token in s for token in special)
            else short(s)
            for s in stretches
        ]


class PieceTokenizer:
    """A word-piece vocabulary, which puts a space before each text."""

    def __init__(self, path: str):
        self.whole = SentencePieceProcessor(model_file=path)
        self.spelled = piece_tokens(self.whole)
        if any(b" " in token.lstrip(b" ") for token in self.spelled):
            raise ValueError("texts cannot be cut at spaces: a piece reaches over one")

    def encode(self, stretches: list[str]) -> list[list[int]]:
        """Ids of stretches that start with white space, as they are behind other text."""
        return [ids[1:] for ids in self.whole.encode([f"a{s}" for s in stretches], num_threads=1)]


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each id: printable Latin-1 characters stand for themselves, those from 256 on for the rest."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    entries = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
    return [bytes(byte[c] for c in entry) if set(entry) <= byte.keys() else b"" for entry in entries]


def piece_tokens(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id; control and unknown pieces have none."""

    def spelled(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        if pieces.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"" if pieces.is_control(i) or pieces.is_unknown(i) else piece.replace("▁", " ").encode()

    return [spelled(i) for i in range(pieces.get_piece_size())]


def take_lists(offsets: np.ndarray, values: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the given lists one after another, and the length of each list."""
    lengths = offsets[lists + 1] - offsets[lists]
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(offsets[lists] - (ends - lengths), lengths)
    return values[at], lengths


class Stretches(dict):
    """Numbers the distinct stretches of texts and keeps each one's ids in every vocabulary.

    ``encoders`` turn stretches into ids. Kept stretches are forgotten between batches
    once there are many, so memory stays bounded; the ids do not depend on that.
    """

    def __init__(self, *encoders: Callable[[list[str]], list[list[int]]]):
        super().__init__()
        self.encoders = encoders
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.offsets = [np.zeros(1, np.int64) for _ in self.encoders]
        self.ids = [np.zeros(0, np.int64) for _ in self.encoders]

    def __missing__(self, stretch: str) -> int:
        self[stretch] = number = len(self)
        return number

    def number(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Stretch numbers of all texts, how many each text has, and the stretches seen for the first time."""
        if len(self) > _MOST_KEPT:
            self._forget()
        known, numbers, counts = len(self), [], []
        for text in texts:
            found = list(map(self.__getitem__, STRETCH.findall(text)))
            numbers += found
            counts.append(len(found))
        new = list(self)[known:]
        for i, encode in enumerate(self.encoders):
            lists = encode(new)
            lengths = np.fromiter(map(len, lists), np.int64, len(lists))
            ids = np.fromiter(chain.from_iterable(lists), np.int64, int(lengths.sum()))
            self.offsets[i] = np.concatenate([self.offsets[i], self.offsets[i][-1] + np.cumsum(lengths)])
            self.ids[i] = np.concatenate([self.ids[i], ids])
        return np.array(numbers, np.int64), np.array(counts, np.int64), new
