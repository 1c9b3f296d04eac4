"""Token ids of words, remembered, for tokenizers that join nothing across white space.

Most words of a text were seen before. The others are encoded many at a time, as one
text: that takes less than half the time of one by one. Tokens are as many bytes long as
the text that they stand for, so the ids are parted where the words end.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable

import numpy as np

# Words encoded as one text.
TEXT_WORDS = 20


class WordIds(dict):
    """By word, its ids as little-endian unsigned 32-bit numbers. Names of special tokens in a word become those tokens."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        end = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        for token, i in vocabulary.items():
            self.sizes[i] = len(token.removesuffix(end))

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, together: Iterable[str], alone: Iterable[str] = (), between: str = "") -> None:
        """Encodes words that may stand in one text with ``between`` in front of each, where no token covers it, and words that may not.

        Words encoded together must keep their length in bytes when the tokenizer normalises them; if the lengths do not fit, they are encoded alone.
        """
        self[""] = b""
        together, alone = [w for w in together if w], list(alone)
        for k in range(0, len(together), 10_000):
            part = together[k : k + 10_000]
            ids = np.concatenate(self._encoded([between.join(part[i : i + TEXT_WORDS]) for i in range(0, len(part), TEXT_WORDS)]))
            after = self.sizes[ids].cumsum()
            ends = np.cumsum([len(w.encode()) for w in part])
            stops = np.searchsorted(after, ends)
            if after[-1] != ends[-1] or (after[stops] != ends).any():
                alone += part
                continue
            raw, stops = ids.tobytes(), (4 * (stops + 1)).tolist()
            self.update((w, raw[a:b]) for w, a, b in zip(part, [0, *stops], stops))
        for k in range(0, len(alone), 10_000):
            part = alone[k : k + 10_000]
            self.update(zip(part, (x.tobytes() for x in self._encoded(part))))


_kept: dict[int, WordIds] = {}


def word_ids(definition: str) -> WordIds:
    """The words that this worker knows by the tokenizer, from earlier tasks too."""
    key = hash(definition)
    if key not in _kept:
        _kept.clear()
        _kept[key] = WordIds(definition)
    return _kept[key]
