"""Byte-level BPE encoding and decoding by a tokenization automaton.

The automaton reads tokens. It has an arc from one token to the next only if
byte-pair encoding can put them side by side, so that each word has exactly one
path, and the path's labels are its encoding. It starts with all bytes
following each other. Each merge (left, right), in order, adds a gadget: an arc
for the merged token wherever the left one could go and the right one could
follow, and the removal of the arc from left to right. States are copied when
they begin to differ. Written out, the arcs of all states would be billions;
they are kept as the merges that made them, which answers whether an arc exists
in a few steps, and the arcs in use are put in a transition table.

Texts are first split at special tokens, then into words by the tokenizer's
pattern. Decoding joins the labels of the arcs.

Defined results: a null text counts as empty and has no ids; text that is not
valid Unicode is encoded with replacement characters.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from functools import cached_property, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from logcursor.llm.tables import keep_in_process, text_udf

#: Memory for encoded words in each Python process, in bytes, about; longer words are not kept.
WORD_CACHE, LONGEST_KEPT = 40_000_000, 64
#: Bytes that Python needs for a kept word besides its letters and ids, about.
ENTRY_BYTES = 220
#: Arcs kept at a time, of about 200 bytes each.
ARC_CACHE = 150_000
#: When a byte was merged, and from what: never.
BYTE = (-1, -1, -1)
#: How byte-level tokenizers split text into words; L, N and S stand for letters, numbers and white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[L]+| ?[N]+| ?[^SLN]+|[S]+(?![^S])|[S]+"


@lru_cache(maxsize=4)
def word_pattern(characters: int, pattern: str = PATTERN) -> re.Pattern:
    """The pattern for texts of the first so many characters, each kind of them written out as ranges."""

    def kind(code: int) -> str:
        major = unicodedata.category(chr(code))[0]
        return major if major in "LN" else "S" if chr(code).isspace() and not 28 <= code <= 31 else ""

    ranges = {"L": [], "N": [], "S": []}
    for name, codes in groupby(range(characters), kind):
        if name:
            codes = list(codes)
            ranges[name].append(f"\\U{codes[0]:08x}-\\U{codes[-1]:08x}")
    return re.compile(re.sub("[LNS]", lambda m: "".join(ranges[m[0]]), pattern))


def is_latin(text: str) -> bool:
    """Whether ``text`` has only the first 256 characters, as most have; for these matching is fastest."""
    return len(text.encode("latin-1", "ignore")) == len(text)


def split_words(text: str) -> list[str]:
    """The tokenizer's words."""
    return word_pattern(256 if is_latin(text) else sys.maxunicode + 1).findall(text)


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in token names, and its byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_bytes(vocabulary: dict[str, int]) -> dict[int, bytes]:
    """What each token of a vocabulary spells."""
    letters = byte_letters()
    return {token: bytes(letters[c] for c in name) for name, token in vocabulary.items() if all(c in letters for c in name)}


class TokenAutomaton:
    """States and arcs over the tokens of a merge list."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> None:
        self.labels = token_bytes(vocabulary)
        self.tokens = {text: token for token, text in self.labels.items() if len(text) == 1}
        self.made: dict[int, tuple[int, int, int]] = {}  # for a merged token: when, left, right
        self.removed: dict[tuple[int, int], int] = {}  # arcs that a merge took away, and when
        self.arcs: dict[tuple[int, int], bool] = {}
        for when, (left, right) in enumerate(merges):
            self.add_merge(when, vocabulary[left], vocabulary[right], vocabulary[left + right])
        # Tokens by their bytes, and -1 for bytes that only begin one.
        self.spelling = {text[:n]: -1 for text in self.tokens for n in range(1, len(text))} | self.tokens

    def add_merge(self, when: int, left: int, right: int, token: int) -> None:
        """The gadget of one merge: the new token's arcs come with it, one old arc goes."""
        self.made[token] = (when, left, right)
        self.removed[left, right] = when
        self.tokens[self.labels[token]] = token

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` can follow the token that leads to ``state``, once all merges are in."""
        if len(self.arcs) >= ARC_CACHE:
            self.arcs.clear()
        known = self.arcs[state, token] = self.arc_at(state, token, len(self.removed))
        return known

    def arc_at(self, state: int, token: int, until: int) -> bool:
        """Whether the arc existed after the merges up to and including ``until``.

        It did unless a merge removed it, or what it was copied from lacked it
        when the copy was made: a merged token's arcs come from those of its
        left part, its state from that of its right part before the merge.
        """
        while True:
            if self.removed.get((state, token), until + 1) <= until:
                return False
            state_made, _, right = self.made.get(state, BYTE)
            token_made, left, _ = self.made.get(token, BYTE)
            if state_made == token_made == -1:
                return True
            if token_made > state_made:
                until, token = token_made, left
            elif token_made < state_made:
                until, state = state_made - 1, right
            else:
                until, state, token = state_made - 1, right, left

    def encode(self, word: bytes) -> list[int]:
        """The labels of the one path that spells ``word``."""
        whole = self.tokens.get(word)
        if whole is not None:
            return [whole]
        # Take the longest arc at each place and turn back where none leads on. There is
        # one path to a place at most, so a place that led nowhere need not be tried again.
        arcs, length = self.arcs.get, len(word)
        path: list[int] = []
        places, dead = [0], set()
        choices = [self.labels_at(word, 0)]
        while places[-1] < length:
            while choices[-1]:
                end, token = choices[-1].pop()
                if end in dead:
                    continue
                arc = not path or arcs((path[-1], token))
                if arc or (arc is None and self.has_arc(path[-1], token)):
                    path.append(token)
                    places.append(end)
                    choices.append(self.labels_at(word, end))
                    break
            else:
                dead.add(places.pop())
                choices.pop()
                path.pop()
        return path

    def labels_at(self, word: bytes, start: int) -> list[tuple[int, int]]:
        """Where the tokens that ``word`` has at ``start`` end, and which they are, shortest first."""
        find, found, end = self.spelling.get, [], start + 1
        while end <= len(word):
            token = find(word[start:end])
            if token is None:
                break
            if token >= 0:
                found.append((end, token))
            end += 1
        return found


class WordIds(dict):
    """Encodings of words as little-endian 32-bit ids, the lately used ones kept.

    When half of the memory is used, all words step back; those that are used
    again return, the others go when the next half is full.
    """

    def __init__(self, automaton: TokenAutomaton) -> None:
        super().__init__()
        self.automaton = automaton
        self.before: dict[str, bytes] = {}
        self.size = 0

    def __missing__(self, word: str) -> bytes:
        ids = self.before.get(word)
        if ids is None:
            ids = np.array(self.automaton.encode(word.encode()), "<u4").tobytes()
        if len(word) <= LONGEST_KEPT:
            self.size += ENTRY_BYTES + len(word) + len(ids)
            if self.size > WORD_CACHE // 2:
                self.before = dict(self)
                self.clear()
                self.size = 0
            self[word] = ids
        return ids


class Codec:
    """Encodes and decodes like the tokenizer that ``definition`` (its JSON text) describes."""

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in parts["model"]["merges"]]
        self.automaton = TokenAutomaton(parts["model"]["vocab"], merges)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        names = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.marks = re.compile(f"({'|'.join(names)})") if names else None
        self.cache = WordIds(self.automaton)
        self.definition = definition

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        pieces = self.marks.split(text) if self.marks and any(t in text for t in self.special) else [text]
        found = []
        for piece in pieces:
            if piece in self.special:
                found.append(np.array([self.special[piece]], "<u4").tobytes())
            else:
                found.extend(map(self.cache.__getitem__, split_words(piece)))
        return b"".join(found)

    @cached_property
    def decode(self):
        return decoder(self.definition)


def decoder(definition: str):
    """Turns ids back into text; needs no more than what each token spells."""
    parts = json.loads(definition)
    labels = token_bytes(parts["model"]["vocab"]) | {t["id"]: t["content"].encode() for t in parts["added_tokens"]}
    return lambda ids: b"".join(map(labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(text: Column, tokenizer: str) -> Column:
    """Token ids of whole texts, as little-endian 32-bit integers, special tokens recognised.

    ``tokenizer`` is the path of a byte-level BPE definition.
    """
    definition = read_definition(tokenizer)

    def start():
        codec = keep_in_process(Codec, definition)
        return lambda texts: [codec.encode(t) for t in texts]

    return text_udf(start, "binary", pa.binary())(text)


def decode(ids: Column, tokenizer: str) -> Column:
    """The texts that ids from ``encode`` stand for."""
    definition = read_definition(tokenizer)

    def start():
        text_of = decoder(definition)
        return lambda rows: [text_of(i or b"") for i in rows]

    return text_udf(start, "string", pa.string())(ids)
