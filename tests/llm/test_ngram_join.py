"""The n-gram join against a comparison of all pairs, on made-up rows."""

from __future__ import annotations

import random
import re

import pytest

from strata.llm.ngram_join import linked_documents, ngram_join

WORDS = "river stone cloud amber field lantern quiet harbour winter copper meadow signal orchard velvet thunder".split()


def all_pairs(texts: list[tuple[int | None, str | None]], width: int, percent: int) -> list[tuple]:
    sets = []
    for _, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    group = [i for i, _ in texts]
    linked = [
        (a, b) for a in range(len(texts)) for b in range(a)
        if None not in (group[a], group[b]) and sets[a] & sets[b]
        and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != group[b]
            group[a] = group[b] = low
    return sorted(((i, len(s), g) for (i, _), s, g in zip(texts, sets, group, strict=True)), key=repr)


def varied(rng: random.Random, words: list[str], changes: int) -> str:
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(WORDS) + str(rng.randrange(99))
    return " ".join(words)


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Families of near copies around the threshold, exact copies and odd rows."""
    rng, texts = random.Random(5), []
    for family in range(12):
        base = [rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(rng.choice((4, 9, 30, 80, 200)))]
        texts += [varied(rng, base, rng.randrange(1 + len(base) // 20 + family % 3)) for _ in range(14)]
    texts += [None, "", " \t\n", "word", "WORD", "two words", "x " * 3000, "данные текст 数据 😀 " * 3, texts[0].upper()]
    ids = rng.sample(range(-50, 10_000), len(texts))
    return list(zip(ids, texts, strict=True))


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (1, 60)])
def test_groups_match_all_pairs(spark, width, percent):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, component long").repartition(5)
    found = ngram_join(docs, width=width, percent=percent)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect()), key=repr) == all_pairs(texts, width, percent)


def test_repeated_and_missing_keys(spark):
    rng = random.Random(2)
    one, two = ([rng.choice(WORDS) + str(k) for k in range(60)] for _ in range(2))
    texts = [(7, " ".join(one)), (7, " ".join(one)), (7, " ".join(two)), (3, varied(rng, two, 1)), (None, " ".join(one)), (9, varied(rng, one, 1))]
    found = ngram_join(spark.createDataFrame(texts, "doc_id long, text string")).select("doc_id", "component_id")
    assert sorted(map(tuple, found.collect()), key=repr) == [(3, 3), (7, 3), (7, 7), (7, 7), (9, 7), (None, None)]


def test_query_takes_four_words_and_85_percent(spark, scratch):
    texts = made_up_texts()
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert sorted(map(tuple, linked_documents(spark, scratch).collect()), key=repr) == all_pairs(texts, 4, 85)


def test_empty_table(spark):
    assert ngram_join(spark.createDataFrame([], "doc_id long, text string")).collect() == []
