"""Byte-level BPE: texts to token ids and back, from a file of merge ranks."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from crashlens.llm.tokens import WORD_PATTERN

NO_PAIR = 1 << 62
SHORT_WORD = 64
BATCH_BYTES = 4_000_000


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word, its neighbouring parts merged lowest rank first, leftmost first.

    A segment tree over the word's byte positions holds, for each part that
    starts there, the rank of its pair with the next part. Its root is the
    next pair to merge. A merge changes three positions, so a word of n bytes
    takes time in proportion to n log n, however long it is.
    """
    size = len(word)
    leaves = 1 << (size - 1).bit_length()

    def pair(start: int, end: int) -> int:
        # The position breaks ties between equal ranks.
        rank = ranks.get(word[start:end])
        return NO_PAIR if rank is None else rank * size + start

    tree = [NO_PAIR] * (2 * leaves)
    tree[leaves : leaves + size - 1] = [pair(i, i + 2) for i in range(size - 1)]
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update(start: int, value: int) -> None:
        node = leaves + start
        tree[node] = value
        while node > 1:
            lower = min(tree[node], tree[node ^ 1])
            node >>= 1
            if tree[node] == lower:
                return
            tree[node] = lower

    ends, before = list(range(1, size + 1)), list(range(-1, size))
    while tree[1] != NO_PAIR:
        start = tree[1] % size
        absorbed = ends[start]
        end = ends[start] = ends[absorbed]
        before[end] = start
        update(absorbed, NO_PAIR)
        update(start, pair(start, ends[end]) if end < size else NO_PAIR)
        if start:
            update(before[start], pair(before[start], end))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : ends[start]]])
        start = ends[start]
    return ids


class PairRanks:
    """The rank of the token that two neighbouring tokens form, for whole arrays of pairs."""

    def __init__(self, ranks: dict[bytes, int]):
        self.base = max(ranks.values()) + 1
        found = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left * self.base + right] = rank
        self.pairs = np.array([*sorted(found), NO_PAIR], np.int64)
        self.ranks = np.array([*[found[pair] for pair in self.pairs[:-1].tolist()], 0], np.int64)

    def keys(self, left: np.ndarray, right: np.ndarray, start: np.ndarray, places: int) -> np.ndarray:
        """Rank and start position as one number, ``NO_PAIR`` where the two form no token or one is missing (-1)."""
        pair = np.where((left < 0) | (right < 0), -1, left * self.base + right)
        place = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[place] == pair, self.ranks[place] * places + start, NO_PAIR)


def merge_words(words: list[bytes], single: np.ndarray, pairs: PairRanks) -> list[bytes]:
    """The ids of many short words as unsigned 32-bit integers, merged side by side.

    Each column is one word and each row a byte position. ``keys`` holds, for
    each part that starts there, the rank of its pair with the next part; a
    column's least key is the word's next pair to merge. ``single`` holds the
    id of each single byte.
    """
    sizes = np.array([*map(len, words)])
    longest = int(sizes.max())
    places = 1 << (longest - 1).bit_length()
    padded = np.frombuffer(b"".join([word.ljust(longest) for word in words]), np.uint8).reshape(-1, longest).T
    start = np.arange(longest + 2)[:, None]
    # Row ``longest`` lies beyond every word's end; the last one, also -1, stands before its start.
    parts = np.full((longest + 2, len(words)), -1, np.int64)
    parts[:longest] = np.where(start[:longest] < sizes, single[padded], -1)
    keys = np.full((longest + 2, len(words)), NO_PAIR)
    keys[: longest - 1] = pairs.keys(parts[: longest - 1], parts[1:longest], start[: longest - 1], places)
    after, before = np.tile(start + 1, len(words)), np.tile(start - 1, len(words))
    while True:
        best = keys.min(axis=0)
        word = np.flatnonzero(best != NO_PAIR)
        if not len(word):
            break
        merged, start = best[word] // places, best[word] % places
        absorbed, left = after[start, word], before[start, word]
        end = after[absorbed, word]
        parts[start, word], parts[absorbed, word] = merged, -1
        after[start, word], before[end, word] = end, start
        keys[absorbed, word] = NO_PAIR
        keys[start, word] = pairs.keys(merged, parts[end, word], start, places)
        keys[left, word] = pairs.keys(parts[left, word], merged, left, places)
    alive = parts.T >= 0
    ids, ends = parts.T[alive].astype(np.uint32).tobytes(), (4 * np.cumsum(alive.sum(1))).tolist()
    return [ids[first:end] for first, end in zip([0, *ends[:-1]], ends, strict=True)]


class Encoder:
    """Texts to token ids, which are remembered for frequent words."""

    MOST_WORDS = 600_000

    def __init__(self, ranks: dict[bytes, int], pattern: str = WORD_PATTERN):
        self.ranks, self.pattern, self.pairs = ranks, regex.compile(pattern), PairRanks(ranks)
        self.single = np.array([ranks[bytes([byte])] for byte in range(256)])
        self.known: dict[str, bytes] = {}

    def _merged(self, words: set[str]) -> dict[str, bytes]:
        """The ids of each word; a word that is a token itself is never taken apart."""
        found, shelves = {}, {}
        for word in words:
            coded = word.encode()
            if coded in self.ranks:
                found[word] = np.uint32(self.ranks[coded]).tobytes()
            elif len(coded) > SHORT_WORD:
                found[word] = np.array(merge_word(coded, self.ranks), np.uint32).tobytes()
            else:
                shelves.setdefault((len(coded) - 1).bit_length(), []).append(word)
        for shelf in shelves.values():
            for first in range(0, len(shelf), 4096):
                some = shelf[first : first + 4096]
                found |= zip(some, merge_words([word.encode() for word in some], self.single, self.pairs), strict=True)
        return found

    def _ids(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk of text. Only short chunks are remembered."""
        if len(self.known) > self.MOST_WORDS:
            self.known = {}
        new = [chunk for chunk in chunks if chunk not in self.known]
        # Letters after at most one blank are always one word.
        inner = {chunk: self.pattern.findall(chunk) for chunk in new if not chunk.removeprefix(" ").isalpha()}
        words = {chunk for chunk in new if chunk not in inner}.union(*inner.values()).difference(self.known)
        self.known |= self._merged(words)
        self.known |= {chunk: b"".join([self.known[word] for word in parts]) for chunk, parts in inner.items() if len(parts) != 1}
        ids = [*map(self.known.__getitem__, chunks)]
        for chunk in [chunk for chunk in words.union(inner) if len(chunk) > SHORT_WORD]:
            del self.known[chunk]
        return ids

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Each text's ids; every different chunk of the texts is looked up once."""
        chunks, starts = _chunks(texts)
        found = self._ids(chunks.dictionary.to_pylist())
        ends = np.cumsum([0, *map(len, found)]) // 4
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
        placed = ids.take(chunks.indices)
        return pa.ListArray.from_arrays(placed.offsets.take(starts), placed.flatten())


def _chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, pa.Array]:
    """All texts cut before single blanks between words, where a word of the pattern always starts.

    Returns the chunks of all texts in a row, and each text's first chunk with
    the number of chunks at the end.
    """
    split = pc.split_pattern(texts, " ")
    pieces, firsts = split.flatten(), split.offsets.to_numpy()
    coded = pieces.dictionary_encode()
    solid = np.array([piece != "" and piece == piece.strip() for piece in coded.dictionary.to_pylist()])[coded.indices.to_numpy()]
    # Pieces beside other white space stay together with their neighbours.
    cut = np.append(solid, True)
    cut[1:-1] &= solid[:-1]
    cut[firsts] = True
    cuts = np.flatnonzero(cut)
    starts = np.searchsorted(cuts, firsts)
    blank = np.ones(len(cuts) - 1, np.int8)
    blank[starts[:-1]] = 0
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pieces), " ")
    chunks = pc.binary_join_element_wise(pa.array(["", " "], joined.type).take(pa.array(blank)), joined, "")
    return chunks.dictionary_encode(), pa.array(starts)


_LOADED: dict[int, tuple[Encoder, pa.Array]] = {}


def _loaded(lines: bytes) -> tuple[Encoder, pa.Array]:
    """The worker process's encoder and the bytes of each id, kept between tasks."""
    key = hash(lines)
    if key not in _LOADED:
        _LOADED.clear()
        ranks = read_ranks(lines)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        _LOADED[key] = Encoder(ranks), pa.array(tokens, pa.binary())
    return _LOADED[key]


def _replaced(rows: DataFrame, old: str, new: str, kind: T.DataType, ranks_file: str, convert: Callable) -> DataFrame:
    """``rows`` with column ``old`` converted to a column ``new`` at the end."""
    others = [name for name in rows.columns if name not in (old, new)]
    fields = [rows.schema[name] for name in others]
    with open(ranks_file, "rb") as file:
        lines = rows.sparkSession.sparkContext.broadcast(file.read())

    def convert_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Long values go in smaller batches, so that memory stays bounded.
            step = max(1, min(batch.num_rows, batch.num_rows * BATCH_BYTES // max(1, batch.nbytes)))
            for first in range(0, batch.num_rows, step):
                part = batch.slice(first, step)
                column = convert(part.column(part.num_columns - 1), *_loaded(lines.value))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], column], [*others, new])

    return rows.select(*[rows[name] for name in others], rows[old]).mapInArrow(convert_all, T.StructType([*fields, T.StructField(new, kind)]))


def _ids_of(texts: pa.Array, encoder: Encoder, tokens: pa.Array) -> pa.Array:
    return encoder.encode_all(texts.fill_null(""))


def _bytes_of(ids: pa.Array, encoder: Encoder, tokens: pa.Array) -> pa.Array:
    ends = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_pylist()])
    # Without copying, only ids that are not null can be read as an array.
    parts = tokens.take(pa.array(ids.flatten().to_numpy(zero_copy_only=True)))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts), b"")


def encode(rows: DataFrame, ranks_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``rows`` with the text column replaced by a last column of token ids.

    ``ranks_file`` lists the tokens in base64, each with its rank, which is
    also its id. Each word of the split pattern is merged separately; special
    tokens are ordinary text. Null and empty texts give no ids. Repeated rows
    and all other columns are kept; a column already named ``ids_col`` is replaced.
    """
    return _replaced(rows, text_col, ids_col, T.ArrayType(T.IntegerType()), ranks_file, _ids_of)


def decode(rows: DataFrame, ranks_file: str, ids_col: str = "ids", bytes_col: str = "bytes") -> DataFrame:
    """``rows`` with the token ids replaced by a last column of the bytes they stand for.

    Undoes ``encode``; a part of a text's ids may end within a character, hence
    bytes. Null ids give no bytes, and an id that the file lacks is an error.
    """
    return _replaced(rows, ids_col, bytes_col, T.BinaryType(), ranks_file, _bytes_of)
