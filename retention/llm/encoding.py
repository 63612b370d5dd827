"""Token ids of many texts at once, as the tasks of the text operators need them: numpy arrays."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_KNOWN_WORDS = 500_000  # that a worker remembers
_LONGEST_KNOWN = 64  # characters of a word worth remembering

#: Token ids of all texts in a row, and where each text's ids end.
Encoded = tuple[np.ndarray, np.ndarray]


def text_slices(texts: pa.Array, most_bytes: int) -> Iterator[slice]:
    """Runs of texts that together hold at most `most_bytes`, or one longer text."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()))
    start, held = 0, 0
    for place, size in enumerate(sizes.tolist()):
        if place > start and held + size > most_bytes:
            yield slice(start, place)
            start, held = place, 0
        held += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def ignores_white_space(model: bytes) -> bool:
    """Whether a .json tokenizer turns any run of white space into one space before it parts the text."""
    normalizer = json.loads(model)["normalizer"] or {}
    steps = normalizer.get("normalizers", [normalizer])
    return any(step.get("pattern") == {"Regex": r"\s+"} and step.get("content") == " " for step in steps)


@lru_cache(maxsize=2)
def encoder(model: bytes) -> Callable[[pa.Array], Encoded]:
    """A function that encodes texts with a .json file of the tokenizers library, as its defaults say, but without
    added special tokens, truncation or padding. A null text is empty.

    A worker process keeps the function and the words it has seen from one task to the next.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def ids_of(texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, np.uint32).tobytes() for encoding in found]

    # Where white space only parts words, a text has the tokens of its words, and most words have been seen before.
    if ignores_white_space(model) and ids_of([" "]) == [b""]:
        return _by_word(ids_of)
    return lambda texts: _joined(pa.array(ids_of(pc.fill_null(texts, "").to_pylist()), pa.large_binary()))


def _by_word(ids_of: Callable[[list[str]], list[bytes]]) -> Callable[[pa.Array], Encoded]:
    known: dict[str, bytes] = {}

    def encode(texts: pa.Array) -> Encoded:
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        names = coded.dictionary.to_pylist()
        found = [*map(known.get, names)]
        if len(known) > _KNOWN_WORDS:  # keep those in use
            known.clear()
            known.update((name, ids) for name, ids in zip(names, found, strict=True) if ids is not None)
        new = [place for place, ids in enumerate(found) if ids is None]
        for place, ids in zip(new, ids_of([names[place] for place in new]), strict=True):
            found[place] = ids
            if len(names[place]) <= _LONGEST_KNOWN:
                known[names[place]] = ids
        table = pa.array(found, pa.large_binary())
        ids, ends = _joined(table.take(coded.indices))
        return ids, np.append(0, ends)[np.asarray(words.offsets)[1:] - words.offsets[0].as_py()]

    return encode


def _joined(parts: pa.Array) -> Encoded:
    """The ids that the parts hold as bytes, and where each part's end."""
    _, offsets, values = parts.buffers()
    ends = np.frombuffer(offsets, np.int64)[parts.offset : parts.offset + len(parts) + 1]
    if not len(parts) or values is None:
        return np.zeros(0, np.uint32), np.zeros(len(parts), np.int64)
    return np.frombuffer(values, np.uint32, (ends[-1] - ends[0]) // 4, ends[0]), (ends[1:] - ends[0]) // 4
