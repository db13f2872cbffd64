"""Token ids of whole texts, with the ids of frequent words kept at hand.

A text falls apart at white space without changing its tokens, so each word is encoded once and
then looked up. Ids are bytes: little-endian unsigned 32-bit numbers.
"""

from __future__ import annotations

import os
import re
import struct
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters to encode at a time: in longer runs, more words repeat.
ENCODED_CHARS = 1 << 21
#: Words whose ids a process keeps; all are forgotten when there are more.
CACHED_WORDS = 1_000_000
#: Words that no tokenizer here divides or normalises before its model sees them.
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]+")
#: Byte-level models write printable bytes as themselves and the others, in order, as the characters from 256 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}
_ENCODERS: dict[tuple[int, bool], WordEncoder] = {}


class WordEncoder:
    """Encodes texts with a tokenizer given as its JSON definition.

    ``blanks`` tells whether its tokens include white space (as in byte-level vocabularies) or whether it
    drops white space and lower-cases (as in vocabularies with word ends).
    """

    def __init__(self, definition: str, blanks: bool) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.blanks = blanks
        self.words: dict[str, bytes] = {}
        self.packed = [struct.pack("<I", i) for i in range(self.tokenizer.get_vocab_size())]
        self.marks = {"": b"", **{m: self._ids([m])[0] for m in ",."}}
        self.blank, self.blank_sign = (" ", chr(_BYTE_SIGNS[32])) if blanks else ("", "")
        self.line_break = self._ids(["\n"])[0]

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(x := e.ids)}I", *x) for e in found]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word; those of plain letters come straight from the model, at a third of the time.

        A word with a blank in front stands for one that follows a line break.
        """
        tokenize, packed = self.model.tokenize, self.packed
        others, out = [], []
        for word in words:
            broken = word[0] == " "
            letters = word[1:] if broken else word
            if _LETTERS.fullmatch(letters) is None or "İ" in letters:
                others.append((len(out), "\n" + letters if broken else self.blank + letters))
                out.append(b"")
                continue
            signs = letters if letters.isascii() else letters.encode().decode("latin-1").translate(_BYTE_SIGNS)
            ids = b"".join([packed[t.id] for t in tokenize(signs if broken else self.blank_sign + signs)])
            out.append(self.line_break + ids if broken else ids)
        for (at, _), ids in zip(others, self._ids([text for _, text in others]) if others else ()):
            out[at] = ids
        return out

    def _plain(self, word: str) -> str:
        """The word, or a simpler one with the same ids."""
        return word if self.blanks or "Σ" in word or "İ" in word else word.lower()

    def _stem(self, word: str) -> tuple[str, str]:
        """A word parted from the punctuation after its last letter, which is a token run of its own."""
        stem = word.rstrip(punctuation)
        if len(stem) == len(word) or not stem[-1:].isalpha():
            return self._plain(word), ""
        return self._plain(stem), word[len(stem):]

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """The ids of new words. Those with a line break hardly ever return, so only their parts are kept."""
        known = self.words
        if len(known) + len(words) > CACHED_WORDS:
            known.clear()
        parts, broken = {}, {}
        for word in words:
            if "\n" in word:
                lines = word.split("\n")
                if all(lines) and list(map(str.strip, lines)) == lines:
                    broken[word] = [self._stem(x) for x in (lines[0], *[" " + x for x in lines[1:]])]
                    continue
            parts[word] = self._stem(word)
        stems = {stem for stem, _ in parts.values()}.union(stem for found in broken.values() for stem, _ in found)
        new = [s for s in stems if s not in known]
        known.update(zip(new, self._word_ids(new)))
        tails = {tail for _, tail in parts.values()}.union(tail for found in broken.values() for _, tail in found)
        tails = [t for t in tails if t not in self.marks]
        marks = self.marks | dict(zip(tails, self._ids(tails) if tails else ()))
        found = {word: known[stem] + marks[tail] if tail else known[stem] for word, (stem, tail) in parts.items()}
        known.update(found)
        return found | {word: b"".join([known[stem] + marks[tail] for stem, tail in x]) for word, x in broken.items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as the tokenizer gives them for the whole text."""
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        column = split.flatten().dictionary_encode()
        words, places = column.dictionary, column.indices.to_numpy(zero_copy_only=False)
        bounds = split.offsets.to_numpy()
        # A blank is part of the word behind it, unless there are more blanks; such texts are encoded whole.
        odd = pc.match_substring_regex(words, r"^$|^[\s\pZ\v\x{85}]|[\s\pZ\v\x{85}]$" if self.blanks else r"^$").to_numpy(zero_copy_only=False)
        whole = np.logical_or.reduceat(odd[places], bounds[:-1]) & self.blanks
        for special in self.special:
            whole |= np.array([special in t for t in texts])
        ids = self._known(words, odd)
        if self.blanks:  # the first word has no blank before it
            firsts = words.take(column.indices.take(pa.array(bounds[:-1]))).dictionary_encode()
            places = places.copy()
            places[bounds[:-1]] = len(words) + firsts.indices.to_numpy(zero_copy_only=False)
            ids += self._ids(firsts.dictionary.to_pylist())
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        pool, start, n = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(size) - size, size[places]
        ends = np.cumsum(n)
        found = pool[np.arange(n.sum()) + np.repeat(start[places] - ends + n, n)]
        cuts = np.concatenate([[0], ends])[bounds].tolist()
        out = [found[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
        for i in np.flatnonzero(whole):
            out[i] = self._ids([texts[i]])[0]
        return out

    def _known(self, words: pa.Array, left_out: np.ndarray) -> list[bytes]:
        """The ids of each distinct word; none for those left out."""
        names = words.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist
        ids = list(map(self.words.get, names))
        if None in ids:
            new = [i for i, known in enumerate(ids) if known is None]
            learnt = self._learn([names[i] for i in new if not left_out[i]])
            for i in new:
                ids[i] = learnt.get(names[i], b"")
        return ids


def encoder(definition: str, blanks: bool) -> WordEncoder:
    """The encoder of this process for a tokenizer definition, kept from task to task."""
    key = (hash(definition), blanks)
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(definition, blanks)
    return _ENCODERS[key]
