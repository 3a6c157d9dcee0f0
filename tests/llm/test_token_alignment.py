"""Token alignment against a plain loop over all token ends, on made-up rows."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from strata.llm.token_alignment import TokenPair, align, alignment_digests

#: Odd rows: NULL, empty, blank, special marks as text, the space mark, control characters, copies, a long word.
TEXTS = [
    (5, "The lantern swung over 1234 quiet harbours, didn't it?"), (6, None), (7, ""), (8, " "), (9, "  two  spaces\n\n\tand tabs "),
    (10, "plain <|endoftext|> mark </s> <s> <unk> <0x41>"), (11, "a ▁ mark"), (12, "данные текст 数据 😀 é́"), (13, "\x00\x01 control"),
    (14, "The lantern swung over 1234 quiet harbours, didn't it?"), (15, "a" * 4000), (16, "word " * 2500), (16, "same id"), (None, "no id"),
]


def looped(texts, folder):
    """Counts and groups by walking over both token lists, one byte length at a time."""
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def piece(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    rows, counts = [], Counter()
    for key, text in texts:
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        b = second.encode(text) if text else []
        if not text or b"".join(map(piece, b)) != (" " + text).encode():
            rows.append((key, 0, 0, [], ""))
            continue
        # a token that holds part of a character ends where its bytes end
        ids, links, groups = a.ids, [], []
        lengths_a = [len(x) for x in a.tokens]  # one character for each byte
        i = j = at_a = at_b = from_a = from_b = 0
        while i < len(ids) or j < len(b):
            if at_a <= at_b:
                at_a, i = at_a + lengths_a[i], i + 1
            else:
                at_b, j = at_b + len(piece(b[j])), j + 1
            if at_a == at_b:
                links.append((ids[i - 1], b[j - 1]))
                groups.append(",".join(map(str, ids[from_a:i])) + "|" + ",".join(map(str, b[from_b:j])))
                from_a, from_b = i, j
        counts.update(links)
        rows.append((key, len(ids), len(b), links, sha256(";".join(groups).encode()).hexdigest()))
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [
        (key, n_a, n_b, len(links), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), digest)
        for key, n_a, n_b, links, digest in rows
    ]


@pytest.mark.parametrize("texts", [TEXTS, []], ids=["odd rows", "empty table"])
def test_digests_match_a_plain_loop(spark, scratch, texts):
    rows = [(i, t, "own") for i, t in texts]
    spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    found = alignment_digests(spark, scratch)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(looped(texts, os.environ["TOKENIZER_DIR"]), key=repr)


def test_shared_ends():
    # "ab|cd|e" against "a|bcd|e"
    assert align([0, 1, 2], [0, 1, 2], [2, 2, 1], [1, 3, 1]) == [(4, 2, 2), (5, 3, 3)]


def test_link_numbers_tell_tokens_apart():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        pair = TokenPair(a.read(), b.read())
    of, links = {}, []
    for j, token in enumerate(pair.bytes_b):
        of.setdefault(token, []).append(j)
    for i, token in enumerate(pair.bytes_a):
        links += [(i, j) for k in range(len(token)) for j in of.get(token[k:], ())]
    first = {token: i for i, token in enumerate(pair.bytes_a)}
    links += [(first[x[k:]], j) for j, x in enumerate(pair.bytes_b) for k in range(1, len(x)) if x[k:] in first]
    first, second = np.array(links).T
    numbers = pair.number(first, second)
    assert len(set(numbers.tolist())) == len(links)
    assert (pair.second_tokens()[numbers] == second).all()
