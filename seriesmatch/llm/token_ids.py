"""Token ids of texts, with each distinct word encoded once."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words whose ids a worker keeps; beyond that it starts anew, so its memory stays bounded.
KEPT_WORDS = 900_000
TOKENIZER_FILE = "word_bpe_49k.json"


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's text, to be sent to the workers. ``path`` defaults to the word-level file in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder; it keeps the words of earlier tasks."""
    return WordEncoder(tokenizer_json)


class WordEncoder:
    """Encodes columns of texts with a tokenizer that drops white space and never joins over it.

    Under such a tokenizer a text's ids are the ids of its words between white
    space, one after the other. So only words not met before are encoded.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        # A special token that stands between words encoded in one call.
        self._mark, self._mark_id = next(
            (token.content, number) for number, token in sorted(self._tokenizer.get_added_tokens_decoder().items()))
        # If case and a space before a closing comma or full stop make no difference, fewer words are distinct.
        self._alike = self._plain("Ab, c") == self._plain("ab , c")
        self._forget()

    def _plain(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids = np.zeros(0, np.int32)
        self._ends = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode new words, a few thousand in one text; a word that holds the mark itself is encoded alone."""
        plain = [word for word in words if self._mark not in word]
        marked = [word for word in words if self._mark in word]
        blocks = [plain[k:k + 2000] for k in range(0, len(plain), 2000)]
        encoded = self._tokenizer.encode_batch_fast([self._mark.join(block) for block in blocks], add_special_tokens=False)
        ids, ends = [self._ids], [self._ends]
        for block, encoding in zip(blocks, encoded):
            found = np.asarray(encoding.ids, np.int32)
            cuts = np.flatnonzero(found == self._mark_id)
            ids.append(np.delete(found, cuts))
            ends.append(ends[-1][-1] + np.append(cuts - np.arange(len(cuts)), len(found) - len(cuts)))
        for word in marked:
            found = self._plain(word)
            ids.append(np.asarray(found, np.int32))
            ends.append(ends[-1][-1:] + len(found))
        for word in plain + marked:
            self._known[word] = len(self._known)
        self._ids, self._ends = np.concatenate(ids), np.concatenate(ends)

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word of all texts, and the offsets of each text's words."""
        texts = texts.cast(pa.string()).fill_null("")
        if self._alike:
            lower = pc.replace_substring_regex(pc.ascii_lower(texts), r"(\pL)([.,])(\s)", r"\1 \2\3")
            # Special tokens keep their case.
            texts = pc.if_else(pc.match_substring(lower, self._mark[:2]), texts, lower)
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self._known) > KEPT_WORDS:
            self._forget()
        known = list(map(self._known.get, distinct))
        if new := [at for at, number in enumerate(known) if number is None]:
            self._learn([distinct[at] for at in new])
            for at in new:
                known[at] = self._known[distinct[at]]
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return np.array(known, np.int64)[words.indices.to_numpy()] if len(words) else np.zeros(0, np.int64), offsets - offsets[0]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """How many ids each text has."""
        words, offsets = self._words(texts)
        total = np.concatenate([[0], np.cumsum(np.diff(self._ends)[words])])
        return np.diff(total[offsets])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, ``end_id`` after each text, and the offsets of each text's ids."""
        words, offsets = self._words(texts)
        sizes = np.diff(self._ends)[words]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.repeat(self._ends[words] - total[:-1], sizes) + np.arange(total[-1])]
        bounds = total[offsets]
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
