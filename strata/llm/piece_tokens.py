"""Byte-pair encoding with a SentencePiece vocabulary, in vectorised merge rounds.

No piece of such a vocabulary has a space mark after another character, so a
text can be cut before each run of spaces and every distinct word of a batch is
encoded once. All words lie in one flat array of symbols. Each round looks up
the best-ranked pair of every word, merges its occurrences from left to right
and compacts the array, until no word has a pair left.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.context import ship_code
from strata.llm.batches import flat_bytes, text_slices

SPACE = "▁"
NONE = np.iinfo(np.int32).max
#: Words with more characters are merged with a priority queue: they could need as many rounds.
LONG_WORD = 2000
#: Bytes of text encoded and handed back at a time.
BLOCK = 1 << 20


@dataclass
class PieceVocabulary:
    """Lookup tables of a byte-fallback BPE vocabulary.

    Symbols below ``n_pieces`` are pieces; the rest are characters that occur
    only inside pieces, and the last one stands for all other characters.
    """

    n_pieces: int
    begin: int
    end: int
    first_byte: int
    symbol_of: np.ndarray  # by code point
    keys: np.ndarray  # hash table of symbol pairs
    merged: np.ndarray
    rank: np.ndarray  # by symbol: 0 is merged first
    alone: np.ndarray  # by symbol: only its leftmost occurrence may be merged in a round
    piece_bytes: np.ndarray
    piece_offsets: np.ndarray

    @classmethod
    def load(cls, path: str) -> PieceVocabulary:
        """Read the vocabulary of a SentencePiece BPE model file.

        The model must use byte fallback, identity normalisation and a leading
        space mark, and hold no user-defined or unused pieces.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.vocab_size()
        names = [model.id_to_piece(i) for i in range(n)]
        plain = [i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        if "<0x00>" not in names or any(model.is_unused(i) for i in plain):
            raise ValueError(f"{path}: a BPE model with byte fallback and no unused pieces is needed")
        if any(SPACE in names[i].lstrip(SPACE) for i in plain):
            raise ValueError(f"{path}: a piece continues after the end of a word")
        ids = {names[i]: i for i in plain}
        inner = sorted({c for p in ids for c in p} - ids.keys())
        symbols = ids | {c: n + k for k, c in enumerate(inner)}
        other = n + len(inner)
        symbol_of = np.full(0x110000, other, np.int32)
        for text, i in symbols.items():
            if len(text) == 1:
                symbol_of[ord(text)] = i
        symbol_of[ord(" ")] = symbol_of[ord(SPACE)]

        scores = np.array([model.get_score(i) for i in range(n)])
        order = {s: k for k, s in enumerate(sorted({scores[i] for i in plain}, reverse=True))}
        rank = np.full(other + 1, NONE, np.int32)
        for i in plain:
            rank[i] = order[scores[i]]
        shared = np.bincount(rank[plain], minlength=len(order)) > 1
        alone = np.zeros(other + 1, bool)
        alone[plain] = shared[rank[plain]]
        pairs = []
        for text, i in ids.items():
            for k in range(1, len(text)):
                left, right = symbols.get(text[:k]), symbols.get(text[k:])
                if left is not None and right is not None:
                    pairs.append((left << 32 | right, i))
                    for part in (left, right):  # a merge may open a better pair
                        alone[part] |= rank[i] <= rank[part] < NONE
        keys, merged = _table(np.array(pairs, np.int64).reshape(-1, 2))

        texts = [
            bytes([i - names.index("<0x00>")]) if model.is_byte(i)
            else b"" if model.is_control(i) else p.replace(SPACE, " ").encode()
            for i, p in enumerate(names)
        ]
        return cls(
            n, model.bos_id(), model.eos_id(), names.index("<0x00>"), symbol_of, keys, merged, rank, alone,
            np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]),
        )

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols forms, or -1."""
        key = left.astype(np.int64) << 32 | right
        slot = _slot(key, len(self.keys))
        held = self.keys[slot]
        out = np.where(held == key, self.merged[slot], -1)
        rest = np.flatnonzero((held != key) & (held >= 0))
        while len(rest):
            slot[rest] = (slot[rest] + 1) % len(self.keys)
            held = self.keys[slot[rest]]
            same = held == key[rest]
            out[rest[same]] = self.merged[slot[rest[same]]]
            rest = rest[~same & (held >= 0)]
        return out

    def ranked(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        piece = self.merge(left, right)
        return piece, np.where(piece >= 0, self.rank[piece], NONE)


def _slot(key: np.ndarray, size: int) -> np.ndarray:
    h = key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (h >> np.uint64(64 - (size - 1).bit_length())).astype(np.int64)


def _table(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An open-addressing hash table, filled in rounds of one step each."""
    size = 1 << max(4, (4 * len(pairs)).bit_length())
    keys, values = np.full(size, -1, np.int64), np.full(size, -1, np.int32)
    slot = _slot(pairs[:, 0], size)
    while len(pairs):
        free = keys[slot] < 0
        keys[slot[free]] = pairs[free, 0]
        placed = keys[slot] == pairs[:, 0]
        values[slot[placed]] = pairs[placed, 1]
        pairs, slot = pairs[~placed], (slot[~placed] + 1) % size
    return keys, values


def encode_words(vocabulary: PieceVocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words (UTF-8 bytes between offsets, none empty), flat, and their offsets."""
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    first = data[lead].astype(np.int32)
    size = 1 + (first >= 0xC0) + (first >= 0xE0) + (first >= 0xF0)
    point = np.where(size == 1, first, first & (0x7F >> size))
    for k in range(1, 4):
        more = np.flatnonzero(size > k)
        point[more] = point[more] << 6 | data[lead[more] + k] & 0x3F
    symbol = vocabulary.symbol_of[point]
    word = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(lead, offsets)))

    done = []
    lengths = np.bincount(word, minlength=len(offsets) - 1)
    if (lengths > LONG_WORD).any():
        far = lengths[word] > LONG_WORD
        for w in np.flatnonzero(lengths > LONG_WORD):
            rows = np.flatnonzero(word == w)
            kept, merged = _merge_in_order(vocabulary, symbol[rows])
            done.append((word[rows[kept]], rows[kept], merged))
        at = np.flatnonzero(~far)
        symbol, word = symbol[at], word[at]
    else:
        at = np.arange(len(symbol))

    piece = np.full(len(symbol), -1, np.int32)
    rank = np.full(len(symbol), NONE, np.int32)
    inside = np.flatnonzero(word[1:] == word[:-1])
    piece[inside], rank[inside] = vocabulary.ranked(symbol[inside], symbol[inside + 1])
    while len(symbol):
        starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        counts = np.diff(np.append(starts, len(word)))
        best = np.repeat(np.minimum.reduceat(rank, starts), counts)
        open_ = best < NONE
        if not open_.all():
            closed = ~open_
            done.append((word[closed], at[closed], symbol[closed]))
            symbol, word, at, piece, rank, best = (x[open_] for x in (symbol, word, at, piece, rank, best))
            if not len(symbol):
                break
        hits = np.flatnonzero(rank == best)
        of = word[hits]
        new = np.concatenate(([True], of[1:] != of[:-1]))
        # every second one of overlapping pairs; one per word where a merge can open a better pair
        run = np.concatenate(([True], hits[1:] != hits[:-1] + 1)) | new
        nth = np.arange(len(hits)) - np.maximum.accumulate(np.where(run, np.arange(len(hits)), 0))
        hits = hits[new | (~vocabulary.alone[piece[hits]] & (nth % 2 == 0))]
        symbol[hits] = piece[hits]
        stay = np.ones(len(symbol), bool)
        stay[hits + 1] = False
        place = np.cumsum(stay) - 1
        symbol, word, at, piece, rank = (x[stay] for x in (symbol, word, at, piece, rank))
        hits = place[hits]
        near = np.zeros(len(symbol), bool)
        near[hits] = near[np.maximum(hits - 1, 0)] = True
        touched = np.flatnonzero(near)
        piece[touched], rank[touched] = -1, NONE
        touched = touched[touched + 1 < len(word)]
        touched = touched[word[touched] == word[touched + 1]]
        piece[touched], rank[touched] = vocabulary.ranked(symbol[touched], symbol[touched + 1])

    if not done:
        return np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
    word, at, symbol = (np.concatenate(x) for x in zip(*done, strict=True))
    order = np.argsort(at, kind="stable")
    word, at, symbol = word[order], at[order], symbol[order]
    spelled = symbol >= vocabulary.n_pieces  # as bytes
    widths = np.where(spelled, size[at], 1)
    ids = np.repeat(symbol, widths)
    if spelled.any():
        nth = np.arange(len(ids)) - np.repeat(np.cumsum(widths) - widths, widths)
        rows = np.flatnonzero(np.repeat(spelled, widths))
        ids[rows] = data[np.repeat(lead[at], widths)[rows] + nth[rows]].astype(np.int32) + vocabulary.first_byte
    total = np.bincount(word, weights=widths, minlength=len(offsets) - 1).astype(np.int64)
    return ids, np.concatenate(([0], np.cumsum(total)))


def _merge_in_order(vocabulary: PieceVocabulary, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same merges for one very long word, one at a time from a priority queue."""
    symbol = symbols.tolist()
    n = len(symbol)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    pieces, ranks = (x.tolist() for x in vocabulary.ranked(symbols[:-1], symbols[1:]))
    queue = [(r, i, p, symbol[i], symbol[i + 1]) for i, (r, p) in enumerate(zip(ranks, pieces, strict=True)) if p >= 0]
    heapq.heapify(queue)
    known: dict[tuple[int, int], tuple[int, int]] = {}
    while queue:
        _, i, p, left, right = heapq.heappop(queue)
        j = after[i]
        if symbol[i] != left or j >= n or symbol[j] != right:
            continue
        symbol[i], symbol[j] = p, -1
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < n:
                pair = symbol[a], symbol[b]
                if pair not in known:
                    piece, rank = vocabulary.ranked(np.array(pair[:1]), np.array(pair[1:]))
                    known[pair] = int(rank[0]), int(piece[0])
                if known[pair][1] >= 0:
                    heapq.heappush(queue, (known[pair][0], a, known[pair][1], *pair))
    out = np.array(symbol)
    return np.flatnonzero(out >= 0), out[out >= 0].astype(np.int32)


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the slices of ``values`` that begin at ``starts``."""
    ends = np.cumsum(sizes)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)]


def encode_texts(vocabulary: PieceVocabulary, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Token ids of each text, with begin and end marks. Space marks must have been made spaces."""
    filled = np.diff(offsets) > 0
    # each non-empty text gets a leading space
    marks = offsets[:-1][filled]
    data = np.insert(data, marks, 32)
    offsets = offsets + np.concatenate(([0], np.cumsum(filled)))
    space = data == 32
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    cut[offsets[:-1][filled]] = True
    begins = np.flatnonzero(cut)
    if not len(begins):
        return [np.array([vocabulary.begin, vocabulary.end], "<u4")] * len(filled)
    words = pa.Array.from_buffers(
        pa.large_binary(), len(begins), [None, pa.py_buffer(np.append(begins, len(data))), pa.py_buffer(data)]
    ).dictionary_encode()
    ids, ends = encode_words(vocabulary, *flat_bytes(words.dictionary))
    code = words.indices.to_numpy()
    sizes = np.diff(ends)[code]
    tokens = _gather(ids, ends[code], sizes).astype("<u4")
    cuts = np.concatenate(([0], np.cumsum(sizes)))[np.searchsorted(begins, offsets)]
    first, last = np.array([vocabulary.begin], "<u4"), np.array([vocabulary.end], "<u4")
    return [np.concatenate((first, tokens[a:b], last)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def decode_ids(vocabulary: PieceVocabulary, ids: np.ndarray) -> str:
    """The text of token ids, without the space mark that encoding puts first."""
    starts = vocabulary.piece_offsets[ids]
    text = _gather(vocabulary.piece_bytes, starts, vocabulary.piece_offsets[ids + 1] - starts).tobytes()
    return text.removeprefix(b" ").decode("utf-8", "replace")


def _encoded(vocabulary: PieceVocabulary, columns: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Set ``text`` to what its token ids decode to and append their number and the ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            # a slice leaves before the next is encoded, so that only one slice's tokens are held
            for data, offsets in text_slices(batch.column("text"), BLOCK):
                ids = encode_texts(vocabulary, data, offsets)
                held = batch.slice(row, len(ids))
                row += len(ids)
                decoded = pa.array([decode_ids(vocabulary, x.astype(np.int64)) for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [decoded if c == "text" else held.column(c) for c in columns]
                    + [pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                    [*columns, "n_tokens", "token_ids"],
                )
            pa.default_memory_pool().release_unused()

    return encode


def encode_documents(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` and set ``text`` to what the ids decode to.

    ``token_ids`` holds little-endian unsigned 32-bit integers. NULL counts as an
    empty text, which has only the begin and end marks. Columns of these names are
    replaced; the other columns are unchanged.
    """
    ship_code(docs.sparkSession)
    columns = [c for c in docs.columns if c not in ("n_tokens", "token_ids")]
    spaced = F.replace("text", F.lit(SPACE), F.lit(" ")).alias("text")
    texts = docs.select(*[spaced if c == "text" else F.col(f"`{c}`") for c in columns])
    schema = T.StructType([*texts.schema.fields]).add("n_tokens", "long").add("token_ids", "binary")
    return texts.mapInArrow(_encoded(PieceVocabulary.load(vocabulary_file), columns), schema)


def token_digests(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Number and digest of the token ids of every document, and the digest of their decoded text.

    The vocabulary defaults to ``piece_bpe_32k.model`` in the folder that
    ``TOKENIZER_DIR`` names.
    """
    import os

    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = encode_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), path)
    return docs.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
