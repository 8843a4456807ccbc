"""Token ids of whole texts, with the ids of repeated words remembered."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_WORDS = 500_000
# Characters of text encoded at once: more of them repeat more words.
ENCODED_CHARS = 2_000_000
_OTHER_SPACE = re.compile(r"[\x00\t\r\x0b\x0c\x1c-\x1f\x85\xa0  -     　]")

# Latin letters, digits, signs and line feeds: what both splitting rules below are certain about, small forms included.  An
# apostrophe may begin a piece of its own, and the small form of the dotted capital I is no single letter.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ſȘ-ț"
_UNCERTAIN = re.compile(f"[^{LETTERS}\\n\\0 -&(-~]+")
# The characters that stand for the 256 bytes in byte-level vocabularies; the zero byte stays, as it parts pieces.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = np.arange(256, dtype="<u4")
_BYTE_CHARS[[b for b in range(256) if b not in _PRINTABLE]] = range(256, 512 - len(_PRINTABLE))
_BYTE_CHARS[0] = 0


class SplittingRule:
    """How a kind of vocabulary cuts text into the pieces that its merges work on."""

    def __init__(self, pattern: str, lower: bool) -> None:
        self.pattern = re.compile(pattern)
        self.lower = lower

    def pieces(self, text: str) -> list[str]:
        return self.pattern.findall(text.lower() if self.lower else text)


SPLITTING_RULES = (
    # A space belongs to the piece after it.
    SplittingRule(f"\0| ?[{LETTERS}]+| ?[0-9]+| ?[!-/:-@[-`{{-~]+|\n+(?!\\S)|\n+", lower=False),
    # White space is dropped and digits stand alone.
    SplittingRule(f"\0|[{LETTERS}]+|[0-9]|[!-/:-@[-`{{-~]+", lower=True),
)
# Tells which rule, if any, a vocabulary follows.
_PROBE = " The Größe (of) 1234 items:\n\n\nÀ la carte, x_y=3.14;\nČESKÝ #1!?"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _plain(text: str) -> bool:
    """Whether every space stands alone between two visible characters."""
    return not (
        not text or text[0].isspace() or text[-1].isspace() or "  " in text or " \n" in text or "\n " in text or _OTHER_SPACE.search(text)
    )


class TextEncoder:
    """Ids of texts from a tokenizer file of the tokenizers library, without special tokens.

    Both kinds of vocabulary used here split a text before a single space between two visible
    characters, so the words between such spaces are encoded once and their ids remembered.  A text
    with any other white space next to a space goes through the tokenizer whole.  A string in a text that
    names a special token of the file, such as "<|endoftext|>", gives that token's id, as the library does.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # What all strings such as "<|endoftext|>" start with; a text that holds it goes through the tokenizer whole.
        self.mark = os.path.commonprefix(added) if added else None
        self._forget()
        self.rule = None
        for rule in SPLITTING_RULES:
            if self._merged(rule.pieces(_PROBE))[0] == self.tokenizer.encode(_PROBE, add_special_tokens=False).ids:
                self.rule = rule

    def _forget(self) -> None:
        """Start an empty memory: word k has the ids from starts[k] on, sizes[k] of them.  Word 0 parts others and has none."""
        self.known: dict[str, int] = {"\0": 0}
        self.ids, self.starts, self.sizes = np.zeros(0, "<u4"), np.zeros(1, np.int64), np.zeros(1, np.int64)

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merged(self, pieces: list[str]) -> tuple[list[int], list[int]]:
        """Ids of single pieces, one after another, and their number for each, from the vocabulary's merges alone."""
        merge, ids, sizes = self.tokenizer.model.tokenize, [], []
        text = _BYTE_CHARS[np.frombuffer("\0".join(pieces).encode(), np.uint8)].tobytes().decode("utf-32-le")
        for piece in text.split("\0"):
            tokens = merge(piece)
            sizes.append(len(tokens))
            ids += [t.id for t in tokens]
        return ids, sizes

    def _keep(self, words: list[str], ids: np.ndarray | list[int], sizes: np.ndarray | list[int]) -> None:
        sizes = np.array(sizes, np.int64)
        self.known.update(zip(words, range(len(self.starts), len(self.starts) + len(words))))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.ids = np.append(self.ids, np.array(ids, "<u4"))

    def _recall(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known words, one after another, and where each word's ids end."""
        sizes = self.sizes[word]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(self.starts[word] - ends + sizes, sizes) + np.arange(ends[-1])], ends

    def _learn(self, words: list[str]) -> None:
        """Remember new words: by their pieces, many of which are known, or through the whole tokenizer, which takes three times as long."""
        certain = np.full(len(words), self.rule is not None)
        ends = np.cumsum([len(w) + 1 for w in words])
        uncertain = np.array([m.start() for m in _UNCERTAIN.finditer("\0".join(words))], np.int64)
        certain[np.searchsorted(ends, uncertain, "right")] = False
        others = [words[i] for i in np.flatnonzero(~certain)]
        if others:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
            self._keep(others, list(chain.from_iterable(found)), [len(f) for f in found])
            words = [words[i] for i in np.flatnonzero(certain)]
        if words:
            pieces = self.rule.pieces("\0".join([*words, ""]))
            new = [p for p in dict.fromkeys(pieces) if p not in self.known]
            if new:
                self._keep(new, *self._merged(new))
            piece = np.array([self.known[p] for p in pieces])
            ids, ends = self._recall(piece)
            self._keep(words, ids, np.diff(ends[piece == 0], prepend=0))

    def _by_words(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of texts in which every space begins a word."""
        words = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), " ", "\0 "), "\0")
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_WORDS:
            self._forget()
        places = np.array([self.known.get(w, -1) for w in distinct], np.int64)
        unknown = np.flatnonzero(places < 0)
        if len(unknown):
            new = [distinct[i] for i in unknown]
            self._learn(new)
            places[unknown] = [self.known[w] for w in new]
        word = places[coded.indices.to_numpy()]
        ids, ends = self._recall(word)
        cuts = np.append(0, ends)[words.offsets.to_numpy()]
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Little-endian unsigned 32-bit ids of each text; an empty text has none."""
        plain = [_plain(t) and (self.mark is None or self.mark not in t) for t in texts]
        split = [t for t, p in zip(texts, plain) if p]
        by_words = iter(self._by_words(split) if split else ())
        others = iter(self.whole([t for t, p in zip(texts, plain) if not p]))
        return [next(by_words if p else others) for p in plain]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder for each Python worker, which keeps its words between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path)
