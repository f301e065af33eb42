"""Encoding words with a tokenizer library, many at a time."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

#: Words that are encoded as one text; longer texts cost more a word.
_TOGETHER = 200


def packed_ids(tokenizer: Tokenizer, words: list[str], kind: np.dtype) -> list[bytes]:
    """The ids of each word after a space, packed as ``kind``.

    The tokenizer must not join anything across a space before a word.  Words
    are encoded as one text, and told apart by where their tokens begin.
    """
    found: dict[str, bytes] = {}
    for word in words:
        # White space at the edge of a word would run into the space beside it.
        if not word or word != word.strip():
            found[word] = np.array(tokenizer.encode(" " + word, add_special_tokens=False).ids, kind).tobytes()
    plain = [word for word in words if word not in found]
    for start in range(0, len(plain), _TOGETHER):
        some = plain[start:start + _TOGETHER]
        tokens = tokenizer.encode(" " + " ".join(some), add_special_tokens=False)
        begins = np.fromiter((begin for begin, _ in tokens.offsets), np.int64, len(tokens.ids))
        cuts = np.searchsorted(begins, np.cumsum([0, *(len(word) + 1 for word in some)])) * kind.itemsize
        ids, cuts = np.array(tokens.ids, kind).tobytes(), cuts.tolist()
        found.update(zip(some, map(ids.__getitem__, map(slice, cuts, cuts[1:]))))
    return [found[word] for word in words]
