"""Token ids of whole texts by a public tokenizer file, fast where words repeat.

The tokenizer treats the parts of a text between blanks, and those between letters and
punctuation, one by one. So each distinct part goes through the tokenizer once per Python
worker, and texts are put together from the ids of their parts with array operations. Words
of common small letters need no normalizing or splitting and go straight to the tokenizer's
model. The ids equal those of the whole text in one go.
"""

from __future__ import annotations

import os
import re
import string
import sys
from itertools import chain
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rivulet.llm.text_columns import CACHES, Words

#: Parts whose ids a worker keeps before it forgets the rare ones.
KEPT_PARTS = 600_000

#: Parts that go through the tokenizer in one call, as its results take far more memory than the ids.
CALL_PARTS = 4096

#: A character with a token of its own, which tells parts in one text from each other.
MARK = "|"

#: Small letters that stay as they are in Unicode's composed form.
SMALL = string.ascii_lowercase + "".join(chr(c) for c in range(0xDF, 0x100) if c != 0xF7)
SMALL_WORD = re.compile(f"[{SMALL}]+")

#: Letters and digits are of kind 1, punctuation but for the apostrophe of kind 2; non-ASCII bytes may be either.
KINDS = np.zeros(256, np.uint8)
KINDS[33:127] = 2
KINDS[48:58] = KINDS[65:91] = KINDS[97:123] = 1
KINDS[39] = 0


class Tokens:
    """Ids of texts for a tokenizer that lower-cases and parts words from blanks and punctuation."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core, and each thread its own memory pool
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.mark, = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.spelling = self._spelling()
        self.hashes, self.at, self.uses = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.begins = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _spelling(self) -> dict[int, str] | None:
        """How the tokenizer's model gets each small letter; none if words of them reach it in another form."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if splitter is None or (normalizer and normalizer.normalize_str(SMALL) != SMALL):
            return None
        letters = {c: "".join(piece for piece, _ in splitter.pre_tokenize_str(c)) for c in SMALL}
        whole = [piece for piece, _ in splitter.pre_tokenize_str(SMALL)] == ["".join(letters.values())]
        return str.maketrans(letters) if whole else None

    def _forget_rare(self) -> None:
        """Keep only parts that occurred in several calls since the last time."""
        kept = np.flatnonzero(self.uses > 1)
        kept = kept if len(kept) <= KEPT_PARTS // 2 else kept[:0]
        at = self.at[kept]
        sizes = self.begins[at + 1] - self.begins[at]
        begins = np.concatenate(([0], np.cumsum(sizes)))
        self.ids = self.ids[np.arange(int(begins[-1])) + np.repeat(self.begins[at] - begins[:-1], sizes)]
        self.hashes, self.at, self.uses, self.begins = self.hashes[kept], np.arange(len(kept)), np.zeros(len(kept), np.int64), begins

    def _learn(self, hashes: np.ndarray, parts: list[str]) -> None:
        """Add the ids of new parts: first words of small letters, then others, and those with a mark in them last.

        The others go to the tokenizer as one text with marks between them, as a text costs more than a part.
        """
        kinds = np.array([0 if self.spelling and SMALL_WORD.fullmatch(part) else 1 + (MARK in part) for part in parts])
        order = np.argsort(kinds, kind="stable")
        n_words, n_plain = np.searchsorted(kinds[order], [1, 2]).tolist()
        model = self.tokenizer.model
        words = [[token.id for token in model.tokenize(parts[k].translate(self.spelling))] for k in order[:n_words]]
        ids, sizes = [self.ids, np.fromiter(chain.from_iterable(words), np.uint32)], [np.array([len(w) for w in words], np.int64)]
        for at in range(n_words, n_plain, CALL_PARTS):
            text = f" {MARK} ".join(["", *[parts[k] for k in order[at:min(at + CALL_PARTS, n_plain)]]])
            found = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            marks = np.flatnonzero(found == self.mark)
            sizes.append(np.diff(marks, append=len(found)) - 1)
            ids.append(np.delete(found, marks))
        for k in order[n_plain:]:
            ids.append(np.array(self.tokenizer.encode(parts[k], add_special_tokens=False).ids, np.uint32))
            sizes.append([len(ids[-1])])
        self.ids, sizes = np.concatenate(ids), np.concatenate(sizes)
        number = np.arange(len(self.begins) - 1, len(self.begins) - 1 + len(sizes))[np.argsort(order)]
        self.begins = np.concatenate((self.begins, self.begins[-1] + np.cumsum(sizes)))
        place = np.searchsorted(self.hashes, hashes)
        self.hashes, self.at, self.uses = (np.insert(old, place, new) for old, new in (
            (self.hashes, hashes), (self.at, number), (self.uses, 0)))

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, each followed by ``end``, and where each begins (with the end of the last)."""
        words = Words(texts, kinds=KINDS)
        hashes, first, back = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.hashes) > KEPT_PARTS:
            self._forget_rare()
        place = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        new = self.hashes[place] != hashes if len(self.hashes) else np.ones(len(hashes), bool)
        if new.any():
            data = words.data.tobytes()
            at = first[new]
            self._learn(hashes[new], [data[a:b].decode() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)])
        place = np.searchsorted(self.hashes, hashes)
        self.uses[place] += 1
        number = self.at[place][back]
        sizes = self.begins[number + 1] - self.begins[number]
        total = np.concatenate(([0], np.cumsum(sizes)))
        begins = total[words.bounds] + np.arange(len(words.bounds))
        made = np.full(int(begins[-1]), end, np.uint32)
        source = np.arange(int(total[-1])) + np.repeat(self.begins[number] - total[:-1], sizes)
        made[np.arange(len(source)) + np.repeat(words.rows, sizes)] = self.ids[source]
        special = np.flatnonzero(pc.match_substring(texts.fill_null(""), "<|").to_numpy(zero_copy_only=False))
        if len(special):  # strings of special tokens are found in whole texts only
            rows = np.split(made, begins[1:-1])
            for k in special:
                rows[k] = np.array([*self.tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids, end], np.uint32)
            made, begins = np.concatenate(rows), np.concatenate(([0], np.cumsum([len(r) for r in rows])))
        return made, begins


def worker_tokens(path: str) -> Tokens:
    """This Python worker's tokenizer for ``path``; it outlives the task, and so do the parts it knows."""
    kept = sys.modules.setdefault(CACHES, ModuleType(CACHES))
    if path not in vars(kept):
        setattr(kept, path, Tokens(path))
    return getattr(kept, path)
