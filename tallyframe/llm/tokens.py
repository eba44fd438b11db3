"""Token ids of whole texts with public tokenizer files and a cache of encoded words.

Byte-pair encoding never merges across the pieces that a tokenizer first cuts a text into. A text
can therefore be cut at places that always separate pieces, and each distinct word encoded once:
the ids are the same, and running text repeats most of its words.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: How a tokenizer treats white space: a byte-level one joins a single space to the word after it,
#: a word-level one drops all white space.
SPACE_JOINS = "joins"
SPACE_DROPS = "drops"

_ONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_SPACE_RUN = re.compile(r"\s\s")
# str.split() cuts at these four controls, which tokenizers treat as text.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def tokenizer_json(path: str) -> str:
    """The tokenizer file's content. Tasks get the content, so executors need no copy of the file."""
    return Path(path).read_text(encoding="utf-8")


#: A word of Latin letters and the ASCII marks that end it. Every tokenizer here cuts between the
#: two; an apostrophe is no such mark, as it may begin a piece of its own.
_LETTERS, _MARKS = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+", "[!-&(-/:-@\\[-`{-~]+"
_WORD_AND_MARKS = re.compile(f"({_LETTERS})({_MARKS})")
_ALL_MARKS = "".join(chr(c) for c in range(33, 127) if re.match(_MARKS, chr(c)))
#: White space but for single line feeds before text.
_SPACED = re.compile(r"[^\S\n]|\n\n|\n\Z")
#: What stands between words that are encoded together. A word gives its id once for each line feed.
_BETWEEN = {SPACE_JOINS: "\n", SPACE_DROPS: " \x1e "}
#: Words encoded together.
_TOGETHER = 100
#: Texts are looked up together up to this many bytes.
_LOOKED_UP = 1 << 22
#: Texts with white space that word-wise encoding treats apart, by how the tokenizer treats spaces.
_WHITE = "\t-\r\x1c-\x20\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_APART = {SPACE_JOINS: f"[{_WHITE}][{_WHITE}]|^ | $", SPACE_DROPS: "[\x1c-\x1f]"}


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Words are remembered in two generations of up to ``capacity`` words: when the young one is
    full it becomes the old one, from which words in use are taken over again."""

    def __init__(self, json_text: str, white_space: str, capacity: int = 200_000):
        from tokenizers import Tokenizer

        # Spark gives a task one core; threads of the tokenizer's own would mostly wait for each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(json_text)
        self._tokenizer.encode_special_tokens = True
        self._joins = white_space == SPACE_JOINS
        self._between = _BETWEEN[white_space]
        self._apart = _APART[white_space]
        self._between_ids = self._tokenizer.encode(self._between, add_special_tokens=False).ids
        self._capacity = capacity
        self._young: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}

    def _fresh(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encoded]

    def _fresh_words(self, words: list[str]) -> list[bytes]:
        """The ids of each of ``words``, which hold no white space but for a space before them and
        single line feeds. Many short texts cost more than one long one, so words are joined
        and their ids cut."""
        if len(self._between_ids) != 1:
            return self._fresh(words)
        groups = [words[at : at + _TOGETHER] for at in range(0, len(words), _TOGETHER)]
        found = []
        for group, ids in zip(groups, self._fresh([self._between.join(group) for group in groups])):
            cuts = 4 * np.flatnonzero(np.frombuffer(ids, np.uint32) == self._between_ids[0])
            cuts = [-4, *cuts.tolist(), len(ids)]
            at = 0
            for word in group:
                till = at + 1 + word.count(self._between)
                found.append(ids[cuts[at] + 4 : cuts[till]])
                at = till
        return found

    def _learn(self, words: list[str]) -> None:
        """Remember ``words``, each with the space before it where the tokenizer joins the two. A
        word that begins with a line feed has no space before it."""
        if len(self._young) > self._capacity:
            self._young, self._old = {}, self._young
        young, old, new, marked = self._young, self._old, set(), []
        for word in set(words).difference(young):
            if word in old:
                young[word] = old[word]
            elif parts := _WORD_AND_MARKS.fullmatch(word):
                marked.append((word, *parts.groups()))
                if parts[1] not in young:
                    new.add(parts[1])
            else:
                new.add(word)
        self._learn_new(new)
        marks = list({mark for _, _, mark in marked})
        marks = dict(zip(marks, self._fresh(marks)))
        young.update((word, young[letters] + marks[mark]) for word, letters, mark in marked)

    def _learn_new(self, new: set[str]) -> None:
        whole = (lambda word: word if word[0] == "\n" else " " + word) if self._joins else str
        spaced = [word for word in new if not word.isalpha() and _SPACED.search(word)]
        self._young.update(zip(spaced, self._fresh(list(map(whole, spaced)))))
        new = list(new.difference(spaced))
        self._young.update(zip(new, self._fresh_words(list(map(whole, new)))))

    def _ids_of(self, words: pa.Array) -> list[bytes]:
        """The ids of each of ``words``, like ``_learn`` but with the marks at their ends cut off for all
        words at once."""
        marked = pc.match_substring_regex(words, f"^{_LETTERS}{_MARKS}$")
        coded = pc.if_else(marked, pc.utf8_rtrim(words, _ALL_MARKS), words).dictionary_encode()
        letters = coded.dictionary.to_pylist()
        if len(self._young) > self._capacity:
            self._young, self._old = {}, self._young
        young, old = self._young, self._old
        new = {word for word in letters if word not in young}
        known = new & old.keys()
        young.update((word, old[word]) for word in known)
        self._learn_new(new - known - {""})
        ids = [young[word] if word else b"" for word in letters]
        ids = [ids[number] for number in coded.indices.to_pylist()]
        ends = pc.replace_substring_regex(words.filter(marked), f"^{_LETTERS}", "").dictionary_encode()
        marks = self._fresh(ends.dictionary.to_pylist())
        for i, mark in zip(np.flatnonzero(marked.to_numpy(zero_copy_only=False)).tolist(), ends.indices.to_pylist()):
            ids[i] += marks[mark]
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text as bytes; null counts as empty."""
        if not text:
            return b""
        first = b""
        if self._joins:
            runs = text[0] == " " or text[-1] == " " or _SPACE_RUN.search(text)
            words = _ONE_SPACE.split(text) if runs else text.replace("\n", " \n").split(" ")
            first = self._fresh(words[:1])[0]
            del words[0]
        elif _SEPARATORS.search(text):
            return self._fresh([text])[0]
        else:
            words = text.split()
        try:
            return first + b"".join([self._young[word] for word in words])
        except KeyError:
            self._learn(words)
            return first + b"".join([self._young[word] for word in words])

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each of ``texts``. The distinct words of many texts are looked up once, and
        their ids put in place by number."""
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(texts):
            before = ends[at - 1] if at else 0
            till = max(at + 1, int(np.searchsorted(ends, before + _LOOKED_UP, "right")))
            yield from self._encode_part(texts.slice(at, till - at))
            at = till

    def rest(self) -> None:
        """Let go of the older words: other work may run in this process before the next texts."""
        self._old = {}

    def _encode_part(self, texts: pa.Array) -> list[bytes]:
        apart = pc.fill_null(pc.or_(pc.equal(texts, ""), pc.match_substring_regex(texts, self._apart)), True)
        found: list[bytes] = [b""] * len(texts)
        for i in np.flatnonzero(apart.to_numpy(zero_copy_only=False)).tolist():
            found[i] = self.encode(texts[i].as_py())
        plain = texts.filter(pc.invert(apart))
        if not len(plain):
            return found
        words = pc.split_pattern(pc.replace_substring(plain, "\n", " \n" if self._joins else " "), " ")
        bounds = words.offsets.to_numpy()
        coded = words.flatten().dictionary_encode()
        ids, numbers = self._ids_of(coded.dictionary), coded.indices.to_numpy()
        if self._joins:  # the first word of a text has no space before it
            numbers = numbers.copy()
            first, numbers[bounds[:-1]] = np.unique(numbers[bounds[:-1]], return_inverse=True)
            numbers[bounds[:-1]] += len(ids)
            ids += self._fresh(coded.dictionary.take(pa.array(first)).to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        table, starts = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(sizes) - sizes
        counts = sizes[numbers]
        till = np.cumsum(counts)
        places = np.repeat((starts[numbers] - till + counts).astype(np.int32), counts)
        places += np.arange(len(places), dtype=np.int32)
        data, cuts = table[places].tobytes(), 4 * np.concatenate(([0], till))[bounds]
        for i, low, high in zip(np.flatnonzero(~apart.to_numpy(zero_copy_only=False)).tolist(), cuts[:-1].tolist(), cuts[1:].tolist()):
            found[i] = data[low:high]
        return found


@lru_cache(maxsize=2)
def text_encoder(json_text: str, white_space: str) -> TextEncoder:
    """This Python worker's encoder: tasks that run in it one after the other share its words."""
    return TextEncoder(json_text, white_space)
