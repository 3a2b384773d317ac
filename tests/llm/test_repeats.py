"""Repeated passages and frequent phrases against plain counts. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tickerlake.llm import collocations, repeated_passages, text_blocks

SCHEMA = "doc_id bigint, text string, lang string, block string"


def plainly_cut(texts, least):
    """Bytes, removed bytes, stretches and rest of each text, from the count of every window."""
    texts = [(t or "").encode() for t in texts]
    times = Counter(t[i:i + least] for t in texts for i in range(len(t) - least + 1))
    found = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - least + 1):
            if times[t[i:i + least]] > 1:
                gone[i:i + least] = b"\1" * least
        kept = bytes(b for b, g in zip(t, gone) if not g)
        found.append((len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept))
    return found


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(500)]
    long = " ".join(rng.choices(words, k=300))
    near = [long[:a] + "#" + long[a:] for a in range(100, 1500, 200)]
    # A common passage that always stands between other words, texts that only repeat themselves, and odd ones.
    common = [f"{' '.join(rng.choices(words, k=9))} {long[:70]} {' '.join(rng.choices(words, k=9))}" for _ in range(40)]
    odd = [None, "", " \n", "x", "a" * 3000, "ab" * 40, "\0" * 50, long, long, long[:39], long[:40], "é" * 30,
           " ".join(rng.choices(words, k=60_000))]
    return [*odd, *near, *common, *(" ".join(rng.choices(words, k=60)) for _ in range(20))]


@pytest.mark.parametrize("crowd", [5, 1000])
def test_repeats_equal_counted_windows(spark, texts, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    docs = spark.createDataFrame([(i, t, "en", "mine") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = sorted(map(tuple, repeated_passages.without_repeats(docs, 40).collect()))
    assert [(n, removed, spans, bytes(kept)) for _, n, removed, spans, kept in found] == plainly_cut(texts, 40)


def test_repeats_of_odd_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repeated_passages.without_repeats(none).count() == 0
    rows = spark.createDataFrame([(1, "x" * 400, "en", ""), (1, "x" * 400, "en", ""), (None, "y" * 400, None, "")], SCHEMA)
    assert sorted(map(str, repeated_passages.without_repeats(rows).drop("kept").collect())) == sorted(
        ["Row(doc_id=1, n_bytes=400, n_removed=400, n_spans=1)"] * 2 + ["Row(doc_id=None, n_bytes=400, n_removed=0, n_spans=0)"])


def test_leaders_are_counted_in_even_ranges():
    """No range has many more segments than another, so that the memory to count one does not grow with the texts."""
    data = np.random.default_rng(1).integers(97, 123, 1 << 20).astype(np.uint8)
    leaders = np.sort(repeated_passages.segments(data, np.array([len(data)]), 400)[0])
    sizes = np.diff(repeated_passages._cuts(leaders, 8))
    assert sizes.sum() == len(leaders) > 8000
    assert sizes.max() < 1.2 * sizes.min()


def test_intervals_find_all_repeated_strings():
    rng = np.random.default_rng(1)
    for _ in range(60):
        least, base = int(rng.integers(2, 40)), rng.integers(1, 4, 200)
        starts = rng.integers(0, 150, rng.integers(1, 12))
        text = np.concatenate([np.r_[base[a:a + rng.integers(1, 120)], 0] for a in starts]).astype(np.uint16)
        windows = {i: text[i:i + least].tobytes() for i in range(len(text) - least + 1) if text[i:i + least].all()}
        times = Counter(windows.values())
        assert repeated_passages.repeated_starts(text, least).tolist() == [i for i, w in windows.items() if times[w] > 1]


def plain_collocations(rows, least, best):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, total = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.setdefault(lang, Counter()).update(
                tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = []
    for lang, times in counts.items():
        kept, longer = [], Counter()
        for phrase, a in times.items():
            for part in (phrase[:2], phrase[1:]) if len(phrase) == 3 and a >= least else ():
                longer[part] = max(longer[part], a)
        for phrase, a in times.items():
            if len(phrase) > 1 and a >= least and 2 * longer[phrase] < a:
                score, cut = min((10**6 * a * a // (times[phrase[:k]] * times[phrase[k:]]), k) for k in range(1, len(phrase)))
                kept.append((-score, -a, " ".join(phrase).encode(), times[phrase[:cut]], times[phrase[cut:]]))
        found += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:best], 1)]
    return sorted(found)


@pytest.mark.parametrize("collide", [False, True])
def test_collocations_equal_plain_counts(spark, monkeypatch, collide):
    """Also when the fingerprints of many different phrases are equal."""
    monkeypatch.setattr(collocations, "RANGE_BYTES", 1000)
    if collide:
        plain = collocations.fingerprints
        monkeypatch.setattr(collocations, "fingerprints", lambda *args: ((k := plain(*args))[0] % np.uint64(50), *k[1:]))
    rng = random.Random(2)
    words = ["new", "York", "É", "a", "of", "b-c", "\x1cd", "The", "end"]
    rows = [(" ".join(rng.choices(words, weights=range(1, 10), k=30)).replace("a of", "a, of"), rng.choice(["en", "de", None, ""]))
            for _ in range(60)]
    rows += [(None, "en"), ("", "fr"), (" \t\n", "en"), ("New  York\tCity. " * 40, "en"), ("one", "it"), (".x" * 30, "en")]
    docs = spark.createDataFrame([(i, t, lang, "mine") for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)
    found = sorted(map(tuple, collocations.collocations(docs, least=4, best=15).collect()))
    assert found == plain_collocations(rows, 4, 15)
    assert collide or collocations.collocations(docs.where("doc_id < 0")).count() == 0


def test_numbers_are_packed_whole():
    numbers = np.sort(np.random.default_rng(1).integers(0, 1 << 64, 1000, np.uint64))
    assert (text_blocks.unpack_numbers(pa.scalar(text_blocks.pack_numbers(numbers)), 1000) == numbers).all()


def test_fingerprints_take_little_memory():
    """Words need far more memory than fingerprints, so only those of one part of a block are held."""
    # Made-up texts of random words, some of them empty.
    draw = random.Random(3)
    texts = [" ".join(f"w{draw.randrange(3000)}" for _ in range(draw.choice([0, 900]))).encode() for _ in range(1600)]
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
    tracemalloc.start()
    whole = np.sort(collocations.fingerprints(collocations.words_of(data, ends), "en", 3)[0])
    at_once = tracemalloc.get_traced_memory()[1]
    tracemalloc.reset_peak()
    found = np.concatenate([collocations.fingerprints(collocations.words_of(*part), "en", 3)[0]
                            for part in collocations.text_parts(data, ends)])
    in_parts = tracemalloc.get_traced_memory()[1] - whole.nbytes
    tracemalloc.stop()
    assert (np.sort(found) == whole).all()
    assert in_parts < 0.7 * at_once
