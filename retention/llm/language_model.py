"""Scoring texts with a trigram language model of the whole corpus.

The model is a trie of three levels, words, pairs and triples, dealt to shards by the first word. A word with more
than a shard's share of the corpus is dealt to several, by the word that follows it. All levels are Elias-Fano sequences in
memory-mapped files: the high bits of a pair or triple are its context's place on the level above, so they are the
pointers from one level to the next, and a context's followers are searched among its own only. Beside each pair and triple lies its smoothed probability in one byte.

Documents never see the whole model. A bundle of documents sends each shard its distinct words, pairs and triples
with their training counts; from all packets the shard builds its part of the trie, and looks each packet up in it.
"""

from __future__ import annotations

import string
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.elias_fano import EliasFano
from retention.llm.exchange import through_shards
from retention.llm.text import hashes
from retention.sources.tables import checkpoint_root

# No word holds a space, so these two are none.
_START, _END = (np.uint64(xxhash.xxh64_intdigest(name)) for name in (b" start", b" end"))
_DISCOUNT = 0.75
_STEPS = 20  # of a stored probability in a power of ten
_NONE = 255
_HALF = np.uint64(32)
_LOW = np.uint64((1 << 32) - 1)
_SEED = 42  # that of Spark's xxhash64
_COMMON = 1 << 16  # words with a smaller part of the corpus than one in this many are never split
_ASKED = (np.uint64, *[np.uint32] * 7)
_REPLIED = (np.int64, np.int64, *[np.uint8] * 3)


def score(docs: DataFrame, folds: int = 7, held_out: int = 2) -> DataFrame:
    """`docs` with held_out, n_tokens, n_known, train_tokens, base_score and score, replacing columns of those names.

    Tokens are a text's words (runs of anything but ASCII white space, A-Z lower-cased) and one end. The model
    learns from the documents whose crc32(doc_id as text) modulo `folds` is not `held_out`. `base_score` sums
    log10((c + 1) / (N + V + 1)) over the tokens, for a token's count c, all N and V distinct training tokens;
    `score` is the text's log10 probability given the two tokens before each, which falls back on the one before
    and then on those by absolute discounting. `n_known` counts the tokens with c > 0, and `train_tokens` is N.

    A null or empty text is one end. Documents with a null id are learned from. An empty table gives an empty table.
    """
    fold = partial(_is_held_out, folds, held_out)
    train_tokens, vocabulary, common = _word_counts(docs, folds, held_out)
    return through_shards(
        docs, partial(_ask, fold, common), _look_up, partial(_score, fold, common, train_tokens, vocabulary),
        {"held_out": "boolean", "n_tokens": "long", "n_known": "long", "train_tokens": "long", "base_score": "double", "score": "double"},
        least_bytes=8 << 20)


def _is_held_out(folds: int, held_out: int, doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == held_out


def _word_counts(docs: DataFrame, folds: int, held_out: int) -> tuple[int, int, tuple[np.ndarray, np.ndarray]]:
    """The number of training tokens, of distinct ones, and the common contexts: their hashes, rising, and their shares."""
    checkpoint_root(docs.sparkSession)
    learnt = docs.where(F.coalesce(F.crc32(F.col("doc_id").cast("long").cast("string")) % folds != held_out, F.lit(True)))
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = learnt.select(F.explode(F.split(text, r"[ \t-\r]+")).alias("word")).where("word != ''")
    counts = words.groupBy(F.xxhash64("word").alias("word")).agg(F.count("*").alias("n")).checkpoint()
    texts, (total, kinds) = learnt.count(), counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens = total + texts
    common = counts.where(F.col("n") * _COMMON > tokens).toPandas()
    # What stands before the first word is a context too, once in each text.
    names, times = np.append(common["word"].to_numpy(np.int64).view(np.uint64), _START), np.append(common["n"], texts)
    order = np.argsort(names)
    return tokens, kinds + (texts > 0), (names[order], times[order] / max(1, tokens))


def _tokens(texts: list[bytes]):
    """Where each text's tokens begin; the distinct words, and of each token its word, its context's word and its pair.

    Then the tokens that aren't a text's first, the distinct triples that end in them, and of each its triple.
    """
    own = [np.append(hashes(text.lower().split(), _SEED), _END) for text in texts]
    starts = np.cumsum([0, *map(len, own)])[:-1]
    tokens = np.concatenate(own)
    words = np.unique(np.append(tokens, _START))
    word = np.searchsorted(words, tokens)
    context = np.roll(word, 1)
    context[starts] = np.searchsorted(words, _START)
    pairs, pair = np.unique(_keys(context, tokens >> _HALF), return_inverse=True)
    later = np.delete(np.arange(len(tokens)), starts)
    triples, triple = np.unique(_keys(pair[later - 1], tokens[later] >> _HALF), return_inverse=True)
    return starts, words, word, context, pairs, pair, later, triples, triple


def _keys(contexts: np.ndarray, nexts: np.ndarray) -> np.ndarray:
    return (contexts.astype(np.uint64) << _HALF) | nexts


def _dealt(common: tuple[np.ndarray, np.ndarray], words: np.ndarray, pairs: np.ndarray, triples: np.ndarray, shards: int):
    """Each shard that has any of them, and the places of its words, pairs and triples.

    A word's pairs go to as many neighbouring shards as its share of the corpus fills, and the word to all of these.
    """
    width = np.ones(len(words), np.int64)
    names, shares = common
    place = np.minimum(np.searchsorted(names, words), len(names) - 1)
    split = names[place] == words
    width[split] = np.ceil(shares[place[split]] * shards).clip(1, shards)
    home = (((words >> _HALF) * np.uint64(shards)) >> _HALF).astype(np.int64)
    word = np.repeat(np.arange(len(words)), width)
    step = np.arange(len(word)) - np.repeat(np.cumsum(width) - width, width)
    context = (pairs >> _HALF).astype(np.int64)
    of_pair = (home[context] + (((pairs & _LOW) * width[context].astype(np.uint64)) >> _HALF).astype(np.int64)) % shards
    word_places, pair_places, triple_places = (
        _grouped(shard, shards) for shard in ((home[word] + step) % shards, of_pair, of_pair[(triples >> _HALF).astype(np.int64)]))
    for shard, places in enumerate(word_places):
        if len(places):
            yield shard, word[places], pair_places[shard], triple_places[shard]


def _grouped(shard: np.ndarray, shards: int) -> list[np.ndarray]:
    """The places at which each shard stands, rising."""
    order = np.argsort(shard.astype(np.min_scalar_type(shards)), kind="stable")
    return np.split(order, np.cumsum(np.bincount(shard, minlength=shards))[:-1])


def _ask(is_held_out, common, ids: list, texts: list[bytes], shards: int):
    starts, words, word, _, pairs, pair, later, triples, triple = _tokens(texts)
    learnt = np.array([not is_held_out(x) for x in ids])
    train = np.repeat(learnt, np.diff(np.append(starts, len(word))))
    counts, pair_counts, triple_counts = (
        np.bincount(of[seen], minlength=len(kinds)).astype(np.uint32)
        for of, seen, kinds in ((word, train, words), (pair, train, pairs), (triple, train[later], triples)))
    counts[np.searchsorted(words, _START)] = np.count_nonzero(learnt)
    context, followers = pairs >> _HALF, np.bincount((triples >> _HALF).astype(np.int64), minlength=len(pairs))
    for shard, own, below, last in _dealt(common, words, pairs, triples, shards):
        first = np.searchsorted(context[below], np.append(own, len(words)).astype(np.uint64))
        yield shard, _packed([
            words[own], counts[own], np.diff(first), pairs[below], pair_counts[below], followers[below], triples[last], triple_counts[last]], _ASKED)


def _packed(parts: list[np.ndarray], kinds: tuple) -> list[np.ndarray]:
    """The parts compressed, first bytes of all numbers first: high bytes are mostly alike."""
    planes = (part.astype(kind).view(np.uint8).reshape(-1, kind().itemsize).T for part, kind in zip(parts, kinds, strict=True))
    return [np.frombuffer(pa.compress(plane.tobytes(), "zstd", asbytes=True), np.uint8) for plane in planes]


def _unpacked(parts: list[bytes], kinds: tuple) -> list[np.ndarray]:
    planes = (np.frombuffer(pa.input_stream(pa.py_buffer(part), compression="zstd").read(), np.uint8) for part in parts)
    return [np.ascontiguousarray(plane.reshape(kind().itemsize, -1).T).view(kind).ravel() for plane, kind in zip(planes, kinds, strict=True)]


def _look_up(packets: list[list[bytes]]) -> list[list[np.ndarray]]:
    asked = [_unpacked(packet, _ASKED) for packet in packets]
    every, counts, followers, nexts, pair_counts, pair_followers, pair_nexts, triple_counts = (np.concatenate(parts) for parts in zip(*asked, strict=True))
    words, word = np.unique(every, return_inverse=True)
    totals = np.bincount(word, counts, len(words)).astype(np.int64)
    top = EliasFano(words, max(1, 63 - len(words).bit_length()))
    middle, pair, pair_totals, kinds, chances = _level(np.repeat(word, followers), nexts, pair_counts, totals)
    bottom, _, _, pair_kinds, triple_chances = _level(np.repeat(pair, pair_followers), pair_nexts, triple_counts, pair_totals)
    pair_backoffs = _quantised(_backoffs(pair_kinds, pair_totals))

    replies = []
    for own, _, own_followers, own_nexts, _, own_pair_followers, own_pair_nexts, _ in asked:
        at = top.find(own)
        place = middle.find(_keys(np.repeat(at, own_followers), own_nexts))
        # Below a pair that isn't there (-1) nothing is found, as its key lies past the level's end.
        triple_place = bottom.find(_keys(np.repeat(place, own_pair_followers), own_pair_nexts))
        replies.append(_packed([
            totals[at], kinds[at], _picked(chances, place, _NONE), _picked(pair_backoffs, place, 0),
            _picked(triple_chances, triple_place, _NONE)], _REPLIED))
    return replies


def _level(contexts: np.ndarray, nexts: np.ndarray, counts: np.ndarray, above: np.ndarray):
    """A level of the trie, each key's place on it (-1 if never learnt), the totals there, and how many follow each context.

    Then the keys' chances. `above` holds the contexts' totals: each is followed as often as it occurs.
    """
    seen = counts > 0
    keys, key = np.unique(_keys(contexts[seen], nexts[seen]), return_inverse=True)
    totals = np.bincount(key, counts[seen], len(keys))
    context = (keys >> _HALF).astype(np.int64)
    places = np.full(len(seen), -1)
    places[seen] = key
    return EliasFano(keys, 32), places, totals, np.bincount(context, minlength=len(above)), _quantised((totals - _DISCOUNT) / above[context])


def _backoffs(kinds: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """What discounting leaves to the shorter context; all of it where nothing was learnt, and never nothing."""
    return np.divide(_DISCOUNT * kinds, totals, out=np.ones(len(totals)), where=(totals > 0) & (kinds > 0))


def _picked(values: np.ndarray, places: np.ndarray, none: int) -> np.ndarray:
    picked = np.full(len(places), none, np.uint8)
    picked[places >= 0] = values[places[places >= 0]]
    return picked


def _quantised(chances: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-_STEPS * np.log10(chances)), 0, _NONE - 1).astype(np.uint8)


def _score(
    is_held_out, common, train_tokens: int, vocabulary: int, ids: list, texts: list[bytes], replies: dict[int, list[bytes]], shards: int
) -> dict[str, list]:
    starts, words, word, context, pairs, pair, later, triples, triple = _tokens(texts)
    totals, kinds = np.zeros((2, len(words)), np.int64)
    chances, pair_backoffs, triple_chances = (np.zeros(len(of), np.uint8) for of in (pairs, pairs, triples))
    for shard, own, below, last in _dealt(common, words, pairs, triples, shards):
        totals[own], more, chances[below], pair_backoffs[below], triple_chances[last] = _unpacked(replies[shard], _REPLIED)
        kinds[own] += more
    values = np.append(10.0 ** (-np.arange(_NONE) / _STEPS), 0)
    alone = (totals[word] + 1) / (train_tokens + vocabulary + 1)
    chance = values[chances[pair]] + _backoffs(kinds, totals)[context] * alone
    chance[later] = values[triple_chances[triple]] + values[pair_backoffs[pair[later - 1]]] * chance[later]
    add = lambda numbers: np.add.reduceat(numbers, starts).tolist()
    return {
        "held_out": [is_held_out(x) for x in ids], "n_tokens": np.diff(np.append(starts, len(word))).tolist(),
        "n_known": add((totals[word] > 0).astype(np.int64)), "train_tokens": [train_tokens] * len(ids),
        "base_score": add(np.log10(alone)), "score": add(np.log10(chance))}
