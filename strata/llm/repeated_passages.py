"""Remove passages that an earlier document already has, byte by byte.

Equal strings of 50 bytes have the same smallest hash of 16 neighbouring
bytes, so strings are dealt out by that anchor. Anchors that only one document
has are dropped after a first pass over the hashes. For the others, suffix order
and longest-previous-factor arrays tell which strings start in an earlier document.
The strings of very frequent anchors are dealt out one by one instead, by a digest
of all their bytes and once for each block of documents, so that no task has to
take all the text around a common phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import ship_code
from strata.llm.batches import CHUNK, flat_bytes
from strata.llm.near_duplicates import stored

LENGTH = 50
#: Bytes of an anchor: two words of eight. Shorter ones are shared by texts that have no string in common.
ANCHOR = 16
#: Documents with neighbouring ids that are handled together.
BLOCK_IDS = 1024
#: Documents whose anchors fill one bucket, about.
BUCKET_DOCS = 250
#: Runs of strings (about 70 bytes each) up to which those of one anchor are searched together.
HOT_RUNS = 20_000
ANSWER = "block long, anchors binary, hot binary, hits binary, strings binary"


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row, first start and last start of each run of 50-byte strings that share an anchor."""
    found = [(np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)]
    row = 0
    while row < len(offsets) - 1:
        stop = min(len(offsets) - 1, max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK))))
        begin, end = int(offsets[row]), int(offsets[stop])
        n = end - begin - LENGTH + 1
        if n > 0:
            part = np.ascontiguousarray(data[begin:end])
            eight = np.ndarray((len(part) - 7,), "<u8", part, strides=(1,))
            h = eight[:-8] * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
            h += eight[8:]
            h *= np.uint64(0xD1342543DE82EF95)
            h ^= h >> np.uint64(32)
            h *= np.uint64(0xBF58476D1CE4E5B9)
            span, width = LENGTH - ANCHOR + 1, 1
            while 2 * width <= span:
                h = np.minimum(h[:-width], h[width:])
                width *= 2
            low = np.minimum(h[: n], h[span - width : span - width + n])
            inside = np.zeros(n + 1, bool)
            rows = np.repeat(np.arange(row, stop), np.diff(offsets[row : stop + 1]))[:n]
            inside[:n] = np.arange(begin, begin + n) + LENGTH <= offsets[rows + 1]
            change = np.ones(n + 1, bool)
            change[1:n] = (low[1:] != low[:-1]) | (rows[1:] != rows[:-1])
            first = np.flatnonzero(inside[:n] & (change[:n] | ~np.concatenate(([False], inside[: n - 1]))))
            last = np.flatnonzero(inside[:n] & (change[1:] | ~inside[1:]))
            # the smallest hashes are small numbers; spread them again
            found.append((low[first] * np.uint64(0x9E3779B97F4A7C15), rows[first], first + begin, last + begin))
        row = stop
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def bucket_of(anchor: np.ndarray, n_buckets: int) -> np.ndarray:
    """The bucket of each anchor: equal shares of their range, in order."""
    return ((anchor >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int64)


def _batch(ids: list, types: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"l": pa.int64(), "b": pa.binary()}
    columns = list(zip(*rows, strict=True)) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types, strict=True)], ids)


def _anchors(n_buckets: int):
    """Anchors of each block in a batch of documents, by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            anchor, row, _, _ = anchored_runs(*flat_bytes(batch.column("text")))
            if not len(anchor):
                continue
            block, place = np.divmod(ids[row], BLOCK_IDS)
            order = np.argsort(block, kind="stable")
            for a, b in _spans(block[order]):
                part = order[a:b]
                order[a:b] = part[np.argsort(anchor[part])]
            anchor, place, block = anchor[order], place[order].astype(np.uint16), block[order]
            new = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (block[1:] != block[:-1]))))
            low = np.minimum.reduceat(place, new)
            spread = np.maximum.reduceat(place, new) - low
            runs = np.diff(np.append(new, len(anchor))).astype(np.uint32)
            anchor, block = anchor[new], block[new]
            bucket = bucket_of(anchor, n_buckets)
            # anchors are in order within a block, and so are their buckets
            cuts = np.flatnonzero((np.diff(block) != 0) | (np.diff(bucket) != 0)) + 1
            cuts = [0, *cuts.tolist(), len(anchor)]
            yield _batch(["bucket", "block", "anchors", "places", "spreads", "runs"], "llbbbb", [
                (int(bucket[a]), int(block[a]), anchor[a:b].tobytes(), low[a:b].tobytes(), spread[a:b].tobytes(), runs[a:b].tobytes())
                for a, b in zip(cuts[:-1], cuts[1:], strict=True)
            ])

    return run


def _shared_anchors(hot_runs: int):
    """For each block, its anchors that two documents or more have, and which of them are hot."""

    def run(table: pa.Table) -> pa.Table:
        column = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in table.column(name).to_pylist()]).astype(np.int64)
        parts = [np.frombuffer(x, np.uint64) for x in table.column("anchors").to_pylist()]
        block = np.repeat(table.column("block").to_numpy(), [len(x) for x in parts])
        anchor, low = np.concatenate(parts), block * BLOCK_IDS + column("places", np.uint16)
        high, runs = low + column("spreads", np.uint16), column("runs", np.uint32)
        order = np.argsort(anchor, kind="stable")
        anchor, block, low, high, runs = (x[order] for x in (anchor, block, low, high, runs))
        starts = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
        counts = np.diff(np.append(starts, len(anchor)))
        several = np.repeat(np.minimum.reduceat(low, starts) < np.maximum.reduceat(high, starts), counts)
        hot = np.repeat(np.add.reduceat(runs, starts) > hot_runs, counts)[several]
        anchor, block = anchor[several], block[several]
        order = np.argsort(block, kind="stable")
        anchor, block, hot = anchor[order], block[order], hot[order]
        rows = [(int(block[a]), anchor[a:b].tobytes(), anchor[a:b][hot[a:b]].tobytes(), None, None) for a, b in _spans(block)]
        return _answers(rows)

    return run


def _spans(ordered: np.ndarray) -> list[tuple[int, int]]:
    """Begin and end of each run of equal values."""
    cuts = [0, *(np.flatnonzero(np.diff(ordered)) + 1).tolist(), len(ordered)] if len(ordered) else [0]
    return list(zip(cuts[:-1], cuts[1:], strict=True))


def _answers(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_batches([_batch(["block", "anchors", "hot", "hits", "strings"], "lbbbb", rows)])


def _each(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``counts`` members of each group, the group and the place in it."""
    of = np.repeat(np.arange(len(counts)), counts)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)


class _Block:
    """The documents of a block in order of their ids, and their distinct shared segments."""

    def __init__(self, docs: pa.Table, answers: pa.Table) -> None:
        docs = docs.sort_by("id")
        self.ids = docs.column("id").to_numpy()
        self.data, self.offsets = flat_bytes(docs.column("text"))
        known, hot = (
            np.sort(np.concatenate([np.empty(0, np.uint64), *[np.frombuffer(x, np.uint64) for x in answers.column(c).to_pylist() if x is not None]]))
            for c in ("anchors", "hot")
        )
        anchor, row, first, last = anchored_runs(self.data, self.offsets) if len(known) else [known, *[np.empty(0, np.int64)] * 3]
        if len(known):
            held = known[np.minimum(np.searchsorted(known, anchor), len(known) - 1)] == anchor
            anchor, row, first, last = anchor[held], row[held], first[held], last[held]
        self.anchor, self.row, self.first, self.last = anchor, row, first, last
        raw, numbers = self.data.tobytes(), {}
        self.segment = np.array([
            numbers.setdefault(raw[a : b + LENGTH], len(numbers)) for a, b in zip(first.tolist(), last.tolist(), strict=True)
        ], np.int64)
        self.texts = list(numbers)
        # runs are in order of documents, so a segment's first run is in its earliest one
        self.lead = np.full(len(numbers), len(first), np.int64)
        np.minimum.at(self.lead, self.segment, np.arange(len(first)))
        self.hot = np.isin(anchor[self.lead], hot) if len(hot) else np.zeros(len(numbers), bool)

    def hot_strings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Segment and place of each string in the hot segments, and the number of the first string equal to it."""
        found, n = [[np.empty(0, np.int64)] * 3], 0
        hot = np.flatnonzero(self.hot)
        anchor = self.anchor[self.lead[hot]]
        order = np.argsort(anchor, kind="stable")
        hot, anchor = hot[order], anchor[order]
        size = np.array([len(self.texts[k]) for k in hot], np.int64)
        # equal strings have the same anchor, so whole anchors are handled at a time
        begin = (np.cumsum(size) - size)[np.searchsorted(anchor, anchor)]
        for a, b in _spans(begin // CHUNK):
            part = np.sort(hot[a:b])
            texts = [self.texts[k] for k in part]
            size = np.array([len(x) for x in texts], np.int64)
            of, nth = _each(size - LENGTH + 1)
            same = first_factors(np.frombuffer(b"".join(texts), np.uint8), (np.cumsum(size) - size)[of] + nth)
            found.append([part[of], nth, same + n])
            n += len(of)
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _segments(n_buckets: int):
    """What a block has with shared anchors, by bucket.

    These are its distinct segments, each with its earliest document, and for hot
    anchors the digests of their distinct strings.
    """

    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(docs, answers)
        number = int(block.ids[0] // BLOCK_IDS) if len(block.lead) else 0
        cool = np.flatnonzero(~block.hot)
        bucket = bucket_of(block.anchor[block.lead[cool]], n_buckets)
        order = np.argsort(bucket, kind="stable")
        rows = []
        for a, b in _spans(bucket[order]):
            part = cool[order[a:b]]
            texts = [block.texts[k] for k in part]
            rows.append((
                int(bucket[order[a]]), number, part.astype(np.int32).tobytes(),
                block.ids[block.row[block.lead[part]]].astype(np.int64).tobytes(),
                np.array([len(x) for x in texts], np.int32).tobytes(),
                block.anchor[block.lead[part]].tobytes(), pa.compress(b"".join(texts), codec="zstd", asbytes=True), None, None,
            ))
        segment, nth, same = block.hot_strings()
        own = np.flatnonzero(same == np.arange(len(same)))
        digests = np.frombuffer(b"".join(
            blake2b(block.texts[k][i : i + LENGTH], digest_size=16).digest() for k, i in zip(segment[own], nth[own], strict=True)
        ), np.uint64).reshape(-1, 2)
        bucket = bucket_of(digests[:, 0], n_buckets)
        order = np.argsort(bucket, kind="stable")
        for a, b in _spans(bucket[order]):
            part = order[a:b]
            rows.append((int(bucket[part[0]]), number, *[None] * 5, own[part].astype(np.int32).tobytes(), digests[part].tobytes()))
        names = ["bucket", "block", "segments", "docs", "sizes", "anchors", "bytes", "strings", "digests"]
        return pa.Table.from_batches([_batch(names, "llbbbbbbb", rows)])

    return run


def _ranks(key: np.ndarray) -> np.ndarray:
    order = np.argsort(key)
    ordered = key[order]
    out = np.empty(len(key), np.int64)
    out[order] = np.cumsum(np.concatenate(([False], ordered[1:] != ordered[:-1])))
    return out


def first_factors(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each start, the first one whose factor of 50 bytes is the same.

    Suffixes are put in order by prefix doubling up to 50 bytes, equal ones by
    place. The next smaller place in this order then always has another factor,
    and the first suffix of a run is the earliest with its factor.
    """
    padded = np.concatenate((text, np.zeros(LENGTH + 8, np.uint8)))
    n = len(text) + LENGTH
    rank = _ranks(np.ndarray((n,), ">u8", padded, strides=(1,)).astype(np.uint64))
    for step in (8, 16, LENGTH - 32):
        rank = _ranks(rank[: len(rank) - step] << 32 | rank[step:])
    order = np.argsort(rank[starts] << 32 | np.arange(len(starts)))
    factor = rank[starts][order]
    begins = np.concatenate(([True], factor[1:] != factor[:-1]))
    first = np.maximum.accumulate(np.where(begins, np.arange(len(order)), 0))
    out = np.empty(len(starts), np.int64)
    out[order] = order[first]
    return out


def _earlier_strings(table: pa.Table) -> pa.Table:
    """For each block, its strings that a block before it has too."""
    parts = [np.frombuffer(x, np.int32) for x in table.column("strings").to_pylist()]
    block = np.repeat(table.column("block").to_numpy(), [len(x) for x in parts])
    string, digest = np.concatenate(parts), np.frombuffer(b"".join(table.column("digests").to_pylist()), np.uint64).reshape(-1, 2)
    order = np.lexsort((block, digest[:, 1], digest[:, 0]))
    string, block, digest = string[order], block[order], digest[order]
    begins = np.concatenate(([True], (digest[1:] != digest[:-1]).any(axis=1)))
    hit = block[np.maximum.accumulate(np.where(begins, np.arange(len(block)), 0))] < block
    string, block = string[hit], block[hit]
    order = np.argsort(block, kind="stable")
    string, block = string[order], block[order]
    return _answers([(int(block[a]), None, None, None, string[a:b].tobytes()) for a, b in _spans(block)])


def _found_earlier(table: pa.Table) -> pa.Table:
    """What earlier documents have of the segments and strings of a bucket."""
    kinds = (("segments", _earlier), ("strings", _earlier_strings))
    parts = [(search, table.filter(table.column(name).is_valid())) for name, search in kinds]
    return pa.concat_tables([search(part) for search, part in parts if part.num_rows])


def _earlier(table: pa.Table) -> pa.Table:
    """For each block, the strings in its segments that an earlier document has: segment, place, count.

    A segment that an earlier document has whole needs no search, nor does one
    whose anchor no other segment has. The rest are searched in suffix order.
    """
    column = lambda name, kind: [np.frombuffer(x, kind) for x in table.column(name).to_pylist()]
    segment, doc, size, anchor = column("segments", np.int32), column("docs", np.int64), column("sizes", np.int32), column("anchors", np.uint64)
    block = np.repeat(table.column("block").to_numpy(), [len(x) for x in segment])
    packed = zip(table.column("bytes").to_pylist(), size, strict=True)
    raw = b"".join(pa.decompress(x, int(n.sum()), codec="zstd", asbytes=True) for x, n in packed)
    segment, doc, size, anchor = (np.concatenate(x) for x in (segment, doc, size, anchor))
    size = size.astype(np.int64)
    begin = np.cumsum(size) - size
    order = np.argsort(doc, kind="stable")
    segment, doc, size, begin, block, anchor = (x[order] for x in (segment, doc, size, begin, block, anchor))
    counts = size - LENGTH + 1

    first: dict[bytes, int] = {}
    lead = np.array([
        first.setdefault(raw[a : a + n], k) for k, (a, n) in enumerate(zip(begin.tolist(), size.tolist(), strict=True))
    ], np.int64)
    whole = np.flatnonzero(doc[lead] < doc)
    own = np.flatnonzero(lead == np.arange(len(lead)))
    own = own[np.argsort(anchor[own], kind="stable")]
    same = anchor[own][1:] == anchor[own][:-1]
    own = np.sort(own[np.concatenate((same, [False])) | np.concatenate(([False], same))]) if len(own) else own

    found, home = [np.stack([segment[whole], np.zeros(len(whole), np.int64), counts[whole]], axis=1)], [block[whole]]
    if len(own):
        text = np.frombuffer(b"".join(raw[a : a + n] for a, n in zip(begin[own].tolist(), size[own].tolist(), strict=True)), np.uint8)
        place = np.cumsum(size[own]) - size[own]
        of, nth = _each(counts[own])
        holder = doc[own][of]
        hit = holder[first_factors(text, place[of] + nth)] < holder
        edge = np.flatnonzero(hit & (np.concatenate(([True], ~hit[:-1])) | (nth == 0)))
        stop = np.flatnonzero(hit & (np.concatenate((~hit[1:], [True])) | (nth == counts[own][of] - 1)))
        found.append(np.stack([segment[own][of[edge]], nth[edge], stop - edge + 1], axis=1))
        home.append(block[own][of[edge]])
    found, home = np.concatenate(found).astype(np.int32), np.concatenate(home)
    order = np.argsort(home, kind="stable")
    found, home = found[order], home[order]
    return _answers([(int(home[a]), None, None, found[a:b].tobytes(), None) for a, b in _spans(home)])


def _removed(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """What is left of each document of a block."""
    block = _Block(docs, answers)
    edges = np.zeros(len(block.data) + 1, np.int64)
    hits = [np.frombuffer(x, np.int32).reshape(-1, 3) for x in answers.column("hits").to_pylist() if x is not None]
    if len(block.lead):
        # all but the earliest document with a segment lose it whole
        later = block.ids[block.row] > block.ids[block.row[block.lead[block.segment]]]
        np.add.at(edges, block.first[later], 1)
        np.add.at(edges, block.last[later] + LENGTH, -1)
    if block.hot.any():
        segment, nth, same = block.hot_strings()
        lost = np.zeros(len(same), bool)
        for x in answers.column("strings").to_pylist():
            lost[np.frombuffer(x or b"", np.int32)] = True
        holder = block.ids[block.row[block.lead[segment]]]
        lost = lost[same] | (holder[same] < holder)
        hits.append(np.stack([segment[lost], nth[lost], np.ones(np.count_nonzero(lost), np.int64)], axis=1))
    if hits:
        hits = np.concatenate(hits).astype(np.int64)
        hits = hits[np.argsort(hits[:, 0], kind="stable")]
        runs = np.flatnonzero(~later)
        low = np.searchsorted(hits[:, 0], block.segment[runs])
        counts = np.searchsorted(hits[:, 0], block.segment[runs], side="right") - low
        mine = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        start = np.repeat(block.first[runs], counts) + hits[mine, 1]
        np.add.at(edges, start, 1)
        np.add.at(edges, start + hits[mine, 2] - 1 + LENGTH, -1)
    gone = np.cumsum(edges[:-1]) > 0
    out = []
    for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist(), strict=True):
        lost, text = gone[a:b], block.data[a:b]
        n = int(np.count_nonzero(lost))
        spans = int(lost[0]) + int(np.count_nonzero(lost[1:] & ~lost[:-1])) if n else 0
        out.append((b - a, n, spans, (text[~lost] if n else text).tobytes()))
    n_bytes, n_removed, n_spans, kept = zip(*out, strict=True) if out else ((),) * 4
    return pa.table({
        "id": pa.array(block.ids if docs.column("id").null_count == 0 else [None] * len(out), pa.int64()),
        "n_bytes": pa.array(n_bytes, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
        "n_spans": pa.array(n_spans, pa.int64()), "kept_sha256": pa.array([sha256(x).hexdigest() for x in kept], pa.string()),
    })


def _dealt(blocks: DataFrame, shared: DataFrame, n_buckets: int) -> DataFrame:
    """The segments and strings with shared anchors, to be searched by ``bucket``."""
    return blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        _segments(n_buckets),
        "bucket long, block long, segments binary, docs binary, sizes binary, anchors binary, bytes binary, strings binary, digests binary",
    )


def _shared(docs: DataFrame, n_buckets: int, hot_runs: int) -> DataFrame:
    anchors = docs.where("id IS NOT NULL").mapInArrow(
        _anchors(n_buckets), "bucket long, block long, anchors binary, places binary, spreads binary, runs binary"
    )
    return stored(anchors.groupBy("bucket").applyInArrow(_shared_anchors(hot_runs), ANSWER), "shared-anchors")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", hot_runs: int = HOT_RUNS) -> DataFrame:
    """``(key, n_bytes, n_removed, n_spans, kept_sha256)`` for every row.

    A byte is removed if a string of 50 bytes around it also starts in a document
    with a smaller key. Strings are judged on the texts as given and never cross
    documents. NULL counts as an empty text; rows with a NULL key are left whole.
    ``hot_runs`` bounds the text that is searched together and changes no result.
    """
    ship_code(docs.sparkSession)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    n_buckets = max(16, docs.count() // BUCKET_DOCS)
    shared = _shared(docs, n_buckets, hot_runs)
    blocks = docs.withColumn("block", F.shiftright("id", BLOCK_IDS.bit_length() - 1))
    hits = _dealt(blocks, shared, n_buckets).groupBy("bucket").applyInArrow(_found_earlier, ANSWER)
    return blocks.groupBy("block").cogroup(shared.union(hits).groupBy("block")).applyInArrow(
        _removed, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    ).withColumnRenamed("id", key)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of the rest."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
