"""Token ids of texts for a tokenizer that never joins characters across white space.

Most words of a corpus are repeated, so each distinct word of a block is encoded once and the ids of
a text are put together from those of its words.  A task keeps the ids of words, up to a fixed number, for its
later blocks, and releases them at its end: worker processes live on and serve other stages.
"""

from __future__ import annotations

import functools
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rivulet.llm.batches import release_memory
from rivulet.llm.words import utf8_buffer, word_spans

# Words whose ids a task keeps, in about 150 bytes each; the store is emptied when it is full.
KEPT_WORDS = 250_000


# Byte-level vocabularies write bytes that do not print as letters from U+0100 on.
_UNPRINTED = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b)]
_BYTE_LETTERS = {byte: 0x100 + i for i, byte in enumerate(_UNPRINTED)}


class WordTokenizer:
    """Encodes string columns with a tokenizer given as the text of its JSON file.

    The tokenizer must lower-case and must treat white space only as a separator.  Strings of special
    tokens inside a text are encoded as ordinary text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._marks = {mark: self._merged(mark) for mark in (".", ",")} | {"": []}
        self._ids: dict[int, bytes] = {}

    def _merged(self, word: str) -> list[int]:
        return [token.id for token in self._model.tokenize(word)]

    def _plain(self, word: str) -> list[int] | None:
        """Ids of a word of Latin letters and perhaps a full stop or comma; null for any other word.

        Normalising and splitting leave such words as they are, but for their case, so the merges alone decide.
        """
        letters, mark = (word[:-1], word[-1]) if word[-1] in ".," else (word, "")
        if not letters.isalpha() or not (letters.isascii() or max(letters) <= "\u00ff"):
            return None
        letters = letters.lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return self._merged(letters) + self._marks[mark]

    def release(self) -> None:
        """Give back the memory of kept words."""
        self._ids.clear()
        release_memory()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after another, number of ids of each text); nulls are empty."""
        hashes, counts, starts, lengths = word_spans(texts)
        if not len(hashes):
            return np.empty(0, np.uint32), counts
        data, _ = utf8_buffer(texts)
        words, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._ids) > KEPT_WORDS:
            self._ids.clear()
        keys = words.tolist()
        missing = [i for i, key in enumerate(keys) if key not in self._ids]
        content, at, end = data.tobytes(), starts[first].tolist(), (starts + lengths)[first].tolist()
        others = []
        for i in missing:
            word = content[at[i] : end[i]].decode()
            if (ids := self._plain(word)) is None:
                others.append((keys[i], word))
            else:
                self._ids[keys[i]] = array("I", ids).tobytes()
        found = self._tokenizer.encode_batch_fast([word for _, word in others], add_special_tokens=False)
        for (key, _), encoding in zip(others, found):
            self._ids[key] = array("I", encoding.ids).tobytes()
        parts = [self._ids[key] for key in keys]
        ids = np.frombuffer(b"".join(parts), np.uint32)
        each = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        begin = np.cumsum(each) - each
        taken = each[which]
        upto = np.cumsum(taken)
        gathered = ids[np.repeat(begin[which] - (upto - taken), taken) + np.arange(upto[-1])]
        words_before = np.concatenate([[0], np.cumsum(counts)])
        return gathered, np.diff(np.concatenate([[0], upto])[words_before])


@functools.lru_cache(1)
def shared_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this worker process, which later tasks find again."""
    return WordTokenizer(definition)
