"""Token ids of whole texts, with each distinct word encoded once per worker.

Both public tokenizers used here treat words apart once a text is cut where
their own split pattern always cuts. Texts of common Latin characters are cut
exactly as that pattern does, into letters, digits and signs; others only at
white space. A tokenizer's added tokens, such as <|endoftext|>, are cut out
before that, as the tokenizer does itself. Most pieces repeat, so a worker keeps the ids of the first
``KEPT_WORDS`` or so that it meets and encodes others anew in each block of
texts, which bounds its memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np
from tokenizers import Tokenizer

KEPT_WORDS = 300_000
_LINE = 64
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Where each tokenizer's split pattern always cuts: one drops white space, the
# other keeps the last blank before a word with the word.
PIECES = {
    "word": re.compile(f"[^{_SPACE}]+"),
    "byte": re.compile(f"[{_SPACE}]+(?![^{_SPACE}])| ?[^{_SPACE}]+|[{_SPACE}]"),
}
# Texts in which letters and digits are those listed here and no character
# joins with the one before it.
_COMMON = re.compile("[\0-\xb1\xb4-\xb8\xba\xbb\xbf-\xff\u2010-\u2027]*")
_SMALL = r"a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff"
_LETTER = rf"{_SMALL}A-Z\xc0-\xd6\xd8-\xde"
_ENDING = "'(?:[stmd]|re|ve|ll)"
COMMON_PIECES = {
    "word": re.compile(f"{_ENDING}|[{_SMALL}]+|[0-9]|[^{_SPACE}{_SMALL}0-9]+"),
    "byte": re.compile(f"{_ENDING}| ?[{_LETTER}]+| ?[0-9]+| ?[^{_SPACE}{_LETTER}0-9]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"),
}
# A text that always becomes one token of its own between two pieces.
_MARKS = {"word": "\n\x01\n", "byte": "\n"}

_loaded: dict[tuple[str, str], Callable[[Iterable[str]], list[bytes]]] = {}


def encoder(path: str, kind: str) -> Callable[[Iterable[str]], list[bytes]]:
    """A function from texts to their ids as little-endian unsigned 16-bit integers.

    ``path`` names a tokenizer file of at most 65,536 ids, ``kind`` its way
    of splitting ("word" or "byte"). One encoder per worker is kept.
    """
    if (path, kind) in _loaded:
        return _loaded[path, kind]
    tokenizer = Tokenizer.from_file(path)
    if tokenizer.get_vocab_size() > 1 << 16:
        raise ValueError(f"{path} has more than 65536 ids")
    words, common_pieces, mark = PIECES[kind].findall, COMMON_PIECES[kind].findall, _MARKS[kind]
    (mark_id,) = tokenizer.encode(mark, add_special_tokens=False).ids
    alone = re.compile(f"\x01|[{_SPACE}]\\Z")
    added = tokenizer.get_added_tokens_decoder()
    if any(x.lstrip or x.rstrip or x.single_word or x.normalized for x in added.values()):
        raise ValueError(f"{path} has added tokens that depend on the text around them")
    kept = {x.content: np.array([i], "<u2").tobytes() for i, x in added.items()}
    names = sorted(kept, key=len, reverse=True)
    cut_added = re.compile(f"({'|'.join(map(re.escape, names))})").split

    def ids(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u2") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def pieces(text: str) -> list[str]:
        if any(x in text for x in names):
            return [p for i, part in enumerate(cut_added(text)) for p in ([part] if i % 2 else plain_pieces(part))]
        return plain_pieces(text)

    def plain_pieces(text: str) -> list[str]:
        if not _COMMON.fullmatch(text):
            return words(text)
        return common_pieces(text.lower() if kind == "word" else text)

    def encode_words(new: list[str]) -> dict[str, bytes]:
        single = [w for w in new if alone.search(w)]
        found = dict(zip(single, (x.tobytes() for x in ids(single))))
        new = [w for w in new if w not in found]
        lines = [new[i : i + _LINE] for i in range(0, len(new), _LINE)]
        for line in lines:
            (joined,) = ids([mark.join(line)])
            cuts = np.flatnonzero(joined == mark_id) * 2
            data = joined.tobytes()
            starts, ends = [0, *(cuts + 2).tolist()], [*cuts.tolist(), len(data)]
            found.update(zip(line, (data[a:b] for a, b in zip(starts, ends, strict=True)), strict=True))
        return found

    def encode(texts: Iterable[str]) -> list[bytes]:
        split = [pieces(t) for t in texts]
        found = encode_words(list(set().union(*split).difference(kept)))
        if len(kept) < KEPT_WORDS:
            kept.update(found)
            return [b"".join([kept[w] for w in x]) for x in split]
        return [b"".join([kept[w] if w in kept else found[w] for w in x]) for x in split]

    _loaded[path, kind] = encode
    return encode
