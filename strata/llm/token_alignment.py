"""Align the tokens that two vocabularies make of the same texts.

The running byte lengths of a text's tokens say where each token ends. Ends that
both vocabularies share cut the text into groups, the smallest passages that both
spell with whole tokens. Tokens that end together are linked. One of two linked
tokens always ends with the other, so the vocabularies alone bound the number of
different links, whatever the size of the corpus; their counts fit one array.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import ship_code
from strata.llm.near_duplicates import stored

#: Bytes of text tokenised at a time.
SLICE = 1 << 20
#: Bytes of different words whose alignment is remembered, about.
HELD = 1 << 27
#: New words that are encoded as one text.
TOGETHER = 100
#: A single space between two words. U+180E counts as white space in some versions of Unicode.
WORD_GAP = re.compile(r"(?<=[^\s\u180e]) (?=[^\s\u180e])")


def printable_bytes() -> dict[str, int]:
    """The characters that stand for single bytes in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for
    characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class TokenPair:
    """Both tokenisers, the sizes of their tokens in bytes, and a number for every link that can occur.

    A link is numbered by its longer token and the length of the shorter one. Length 0
    stands for pieces that spell a single byte, as another piece may have the same byte.
    """

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core a task
        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        self.second = model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        of = printable_bytes()
        self.bytes_a = [b""] * self.first.get_vocab_size()
        for token, i in self.first.get_vocab().items():
            self.bytes_a[i] = bytes(of[c] for c in token) if all(c in of for c in token) else token.encode()
        self.bytes_b = [
            bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
            else b"" if model.is_control(i) or model.is_unknown(i)
            else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.vocab_size())
        ]
        self.size_a, self.size_b = [*map(len, self.bytes_a)], [*map(len, self.bytes_b)]
        sizes = np.array([0] + [n + 1 for n in self.size_a + self.size_b])
        starts = np.cumsum(sizes)
        self.start_a, self.start_b, self.n_links = starts[: len(self.size_a)], starts[len(self.size_a) : -1], int(starts[-1])
        self.short_b = np.array([0 if model.is_byte(i) else n for i, n in enumerate(self.size_b)])
        self.long_a, self.long_b = np.array(self.size_a), np.array(self.size_b)

    def number(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The numbers of links between tokens that end together."""
        return np.where(self.long_b[b] <= self.long_a[a], self.start_a[a] + self.short_b[b], self.start_b[b] + self.long_a[a])

    def second_tokens(self) -> np.ndarray:
        """The SentencePiece token of each link number, or -1 where no link has it."""
        out = np.full(self.n_links, -1, np.int64)
        whole = {x: i for i, x in enumerate(self.bytes_b) if self.short_b[i]}
        single = {x: i for i, x in enumerate(self.bytes_b) if x and not self.short_b[i]}
        for start, token in zip(self.start_a.tolist(), self.bytes_a, strict=True):
            out[start] = single.get(token[-1:], -1)
            for n in range(1, len(token) + 1):
                out[start + n] = whole.get(token[-n:], -1)
        for i, (start, n) in enumerate(zip(self.start_b.tolist(), self.size_b, strict=True)):
            out[start : start + n] = i
        return out

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]] | None]:
        """Token ids of each text by both vocabularies; None where the text can't be spelled back."""
        spaced = [" " + x for x in texts]
        both = zip(spaced, self.first.encode_batch_fast(spaced, add_special_tokens=False), self.second.encode(texts), strict=True)
        for text, a, b in both:
            a, raw = a.ids, text.encode()
            same = b"".join(map(self.bytes_a.__getitem__, a)) == raw == b"".join(map(self.bytes_b.__getitem__, b))
            yield (a, b) if same else None


def align(a: list[int], b: list[int], size_a: list[int], size_b: list[int]) -> list[tuple[int, int, int]]:
    """Each end that both token lists share, in order, and how many tokens of each lie before it."""
    ends_a = dict(zip(accumulate(map(size_a.__getitem__, a)), count(1)))
    ends_b = dict(zip(accumulate(map(size_b.__getitem__, b)), count(1)))
    return [(end, ends_a[end], ends_b[end]) for end in sorted(ends_a.keys() & ends_b.keys())]


class Aligner:
    """Groups and links of texts, worked out once for each different word.

    Both vocabularies start a new token at a single space between two words, so a
    text can be cut there, and the groups of its words are its own.
    """

    def __init__(self, pair: TokenPair) -> None:
        self.pair = pair
        self.known: dict[str, tuple[int, int, str, bytes] | None] = {}
        self.held = 0

    def _learn(self, words: list[str]) -> None:
        """Encode new words, many in one text; those with white space at an end have texts of their own."""
        plain = [w for w in words if not (w[0].isspace() or w[-1].isspace() or "\u180e" in w or "▁" in w)]
        runs = [plain[k : k + TOGETHER] for k in range(0, len(plain), TOGETHER)]
        runs += [[w] for w in set(words).difference(plain)]
        pair, found = self.pair, []
        last_a, last_b = [], []
        for run, ids in zip(runs, pair.encode([" ".join(run) for run in runs]), strict=True):
            if ids is None:
                self.known.update(dict.fromkeys(run))
                continue
            a, b = ids
            names_a, names_b = [*map(str, a)], [*map(str, b)]
            ends = iter(accumulate(len(w.encode()) + 1 for w in run))
            word_end, groups, i, j, word_i, word_j = next(ends), [], 0, 0, 0, 0
            for end, p, q in align(a, b, pair.size_a, pair.size_b):
                groups.append(f"{','.join(names_a[i:p])}|{','.join(names_b[j:q])}")
                last_a.append(a[p - 1])
                last_b.append(b[q - 1])
                i, j = p, q
                if end == word_end:
                    found.append((p - word_i, q - word_j, ";".join(groups), len(groups)))
                    word_end, groups, word_i, word_j = next(ends, None), [], p, q
        links = pair.number(np.array(last_a, np.int64), np.array(last_b, np.int64)).astype("<i4").tobytes()
        at = 0
        for word, (n_a, n_b, groups, n) in zip((w for run in runs for w in run if w not in self.known), found, strict=True):
            self.known[word] = n_a, n_b, groups, links[at : at + 4 * n]
            self.held += len(word) + 400
            at += 4 * n

    def __call__(self, texts: list[str]) -> Iterator[tuple[int, int, str, bytes]]:
        """Number of tokens by each vocabulary, groups and link numbers of each text."""
        if self.held > HELD:
            self.known, self.held = {}, 0
        cut = [WORD_GAP.split(x) for x in texts]
        self._learn([*{w for words in cut for w in words if w and w not in self.known}])
        for words in cut:
            found = [self.known.get(w) for w in words]
            if None in found:
                yield 0, 0, "", b""
                continue
            n_a, n_b, groups, links = zip(*found, strict=True)
            yield sum(n_a), sum(n_b), ";".join(groups), b"".join(links)


@lru_cache(maxsize=2)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(TokenPair(byte_level, pieces))


def _slices(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about :data:`SLICE` bytes, or one larger row."""
    ends, row = np.cumsum(sizes), 0
    while row < len(sizes):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + SLICE, side="right")))
        yield row, stop
        row = stop


def _aligned(vocabularies):
    """Groups and links of each text in a batch; ``vocabularies`` is a broadcast of both files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*vocabularies.value)
        for batch in batches:
            for row, stop in _slices(batch.column("size").to_numpy()):
                part = batch.slice(row, stop - row)
                n_a, n_b, groups, links = zip(*aligner(part.column("text").to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
                     pa.array(groups, pa.string()), pa.array(links, pa.binary())],
                    ["id", "n_a", "n_b", "groups", "links"],
                )

    return run


def align_tokens(
    docs: DataFrame, byte_level_file: str, piece_file: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(key, n_a, n_b, groups, links)`` for every row.

    ``n_a`` and ``n_b`` count the tokens of the text, with a space before it, by a
    byte-level vocabulary (a ``tokenizers`` file) and by a SentencePiece model.
    ``groups`` writes the token ids between shared ends as ``a1,a2|b1;a3|b2,b3``.
    ``links`` has one little-endian 32-bit number for each group, which stands for
    its last two tokens (:meth:`TokenPair.number`).

    NULL and empty texts, and texts that one vocabulary doesn't spell byte by byte
    (a text with the space mark U+2581), have no tokens. Marks of special tokens in
    a text are plain text. Rows are judged one by one, so NULL and repeated keys
    are kept as they are; other columns are left out.
    """
    spark = docs.sparkSession
    ship_code(spark)
    held = _vocabularies(spark, byte_level_file, piece_file)
    docs = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    out = docs.withColumn("size", F.octet_length("text")).mapInArrow(
        _aligned(held), f"id {kind}, n_a long, n_b long, groups string, links binary"
    )
    return out.withColumnRenamed("id", key)


def _vocabularies(spark: SparkSession, byte_level_file: str, piece_file: str):
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        return spark.sparkContext.broadcast((a.read(), b.read()))


def _counted(n_links: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_links, np.int64)
        for batch in batches:
            links = b"".join(batch.column("links").to_pylist())
            total += np.bincount(np.frombuffer(links, "<i4"), minlength=n_links)
        link = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(link), pa.array(total[link])], ["link", "n"])

    return run


def link_counts(aligned: DataFrame, n_links: int) -> np.ndarray:
    """How often each possible link occurs in the rows of :func:`align_tokens`."""
    counts = aligned.select("links").mapInArrow(_counted(n_links), "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    total = np.zeros(n_links, np.int64)
    found = counts.toArrow()  # no more rows than the vocabularies allow links
    total[found.column("link").to_numpy()] = found.column("n").to_numpy()
    return total


def _weighed(counts):
    """Sum of the counts of each row's links, and how many are the most frequent one of their second token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, best = counts.value
        for batch in batches:
            links = [np.frombuffer(x.as_py(), "<i4") for x in batch.column("links")]
            rest = [batch.column(c) for c in batch.schema.names if c != "links"]
            yield pa.RecordBatch.from_arrays(
                [*rest, *[pa.array(x, pa.int64()) for x in (
                    [len(x) for x in links], [int(best[x].sum()) for x in links], [int(total[x].sum()) for x in links]
                )]],
                [*[c for c in batch.schema.names if c != "links"], "n_links", "n_best", "count_sum"],
            )

    return run


def weigh_links(aligned: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Replace ``links`` of :func:`align_tokens` by ``n_links``, ``n_best`` and ``count_sum``.

    A link counts as often as it occurs in all rows. ``n_best`` counts links that
    no other link of the same SentencePiece token exceeds. The rows are read twice,
    so store them first.
    """
    spark = aligned.sparkSession
    second = TokenPair(*_vocabularies(spark, byte_level_file, piece_file).value).second_tokens()
    total = link_counts(aligned, len(second))
    highest = np.zeros(int(second.max()) + 1, np.int64)
    np.maximum.at(highest, second, total)
    counts = spark.sparkContext.broadcast((total, total == highest[second]))
    kept = [f for f in aligned.schema.fields if f.name != "links"]
    fields = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["n_links long", "n_best long", "count_sum long"])
    return aligned.mapInArrow(_weighed(counts), fields)


def alignment_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document.

    ``tokenizers`` is the folder with both vocabulary files; it defaults to the one
    that ``TOKENIZER_DIR`` names.
    """
    home = tokenizers or os.environ["TOKENIZER_DIR"]
    files = os.path.join(home, "byte_bpe_50k.json"), os.path.join(home, "piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    aligned = stored(
        align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), *files)
        .select("doc_id", "n_a", "n_b", digest.alias("groups_sha256"), "links"),
        "aligned-tokens",
    )
    return weigh_links(aligned, *files).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256"
    )
