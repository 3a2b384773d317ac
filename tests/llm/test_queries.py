"""Every column of the queries over whole tables, against plain Python. One table holds nulls and other odd rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer
from tests.llm.test_repeats import plain_collocations
from tickerlake.llm import queries


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def table(root):
    return pq.read_table(f"{root}/documents.parquet", columns=["doc_id", "text", "lang"]).to_pylist()


@pytest.fixture(scope="module")
def texts(table):
    return {r["doc_id"]: r["text"] or "" for r in table}


def rows(found, columns):
    """Sorted rows of the named columns, which must have the given types."""
    names = [c.split()[0] for c in columns.split(", ")]
    assert ", ".join(" ".join(c) for c in found.select(*names).dtypes) == columns
    return sorted(map(tuple, found.select(*names).collect()))


def joined(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def matches(kind, pattern, text, valid, flags=re.A):
    return [(kind, *m.span()) for m in re.finditer(pattern, text, flags) if valid(m)]


def assert_spans(found, order, base, wanted, added):
    """Counts and hash of the ``base`` kinds are exact; ``added`` spans may stand between theirs."""
    assert len(found) == len(wanted)
    for doc, *counts, digest, spans in found:
        assert counts == [sum(s[0] == kind for s in wanted[doc]) for kind in base]
        assert digest == sha256(joined(wanted[doc]).encode()).hexdigest()
        every = [(kind, int(a), int(b)) for kind, a, b in (s.split(":") for s in spans.split(",") if s)]
        assert [s for s in every if s[0] != added] == wanted[doc] and every == sorted(every, key=order)
        assert {s[0] for s in every} <= {*base, added}


def test_secret_scan(spark, root, texts):
    base = ("assign", "access", "hex")

    def order(span):
        return span[1], (*base, "literal").index(span[0])

    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    wanted = {i: sorted([
        *matches("assign", assign, t, lambda m: len(m[2]) >= 6, re.A | re.I),
        *matches("access", "AKIA[A-Z0-9]+", t, lambda m: len(m[0]) >= 20),
        *matches("hex", "[0-9a-f]+", t, lambda m: len(m[0]) >= 24)], key=order) for i, t in texts.items()}
    found = rows(queries.secret_scan(spark, root),
                 "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")
    assert_spans(found, order, base, wanted, "literal")


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_scan(spark, root, texts):
    base = ("email", "ip", "card", "phone")

    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    wanted = {i: [
        *matches("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t, bool),
        *matches("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", t, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        *matches("card", r"[0-9]([\x20-]?[0-9])+", t, lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        *matches("phone", r"\+[0-9][\x20().0-9-]+[0-9]", t, lambda m: 8 <= len(digits(m)) <= 15)] for i, t in texts.items()}
    found = rows(queries.personal_data_scan(spark, root), "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, "
                 "n_phone bigint, base_sha256 string, spans string")
    assert_spans(found, lambda s: ((*base, "context").index(s[0]), s[1]), base, wanted, "context")


def test_byte_shards(spark, root, texts):
    found = rows(queries.byte_shards(spark, root),
                 "shard int, slot bigint, doc_id bigint, size bigint, text_crc32 bigint, law string, grown_shard int")
    sizes = {i: len(t.encode()) + 1 for i, t in texts.items()}
    assert sorted(r[2:] for r in found) == [(i, sizes[i], zlib.crc32(texts[i].encode()), "bytes", None) for i in sorted(texts)]
    shards = defaultdict(list)
    for shard, slot, doc, *_ in found:
        assert slot == len(shards[shard]) and 0 <= shard < 16
        shards[shard].append(sizes[doc])
    assert all(abs(sum(s) - sum(sizes.values()) / 16) <= max(sizes.values()) for s in shards.values())


def test_packed_sequences(spark, root, texts):
    found = rows(queries.packed_sequences(spark, root), "sequence_id bigint, offset bigint, doc_id bigint, start bigint, "
                 "length bigint, ids_crc32 bigint, doc_tokens bigint")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array(tokenizer.encode(t, add_special_tokens=False).ids + [1], "<u4") for i, t in texts.items()}
    filled, reached = Counter(), Counter()
    for sequence, offset, doc, start, length, crc, tokens in found:
        assert offset == filled[sequence] and length > 0 and tokens == len(ids[doc])
        assert crc == zlib.crc32(ids[doc][start:start + length].tobytes())
        filled[sequence] += length
    for _, _, doc, start, length, *_ in sorted(found, key=lambda r: r[2:4]):
        assert start == reached[doc]
        reached[doc] += length
    assert reached == {i: len(x) for i, x in ids.items()}
    padding = sum(0 if n.bit_count() == 1 else 2048 - n for n in filled.values())
    assert max(filled.values()) <= 2048 and padding <= 0.01 * sum(filled.values())


def test_nearest_vectors(spark, root):
    found = rows(queries.nearest_vectors(spark, root), "query_id bigint, rank int, vec_id bigint, score bigint")
    vectors = pq.read_table(f"{root}/embeddings.parquet").to_pylist()
    kept = {r["vec_id"]: np.floor(256 * np.array(r["embedding"], float)).astype(int) for r in vectors
            if r["embedding"] is not None and all(x is not None and np.isfinite(x) for x in r["embedding"])}
    best = {q: sorted((-int(kept[q] @ v), i) for i, v in kept.items() if i != q)[:5] for q in sorted(kept) if q % 50 == 0}
    assert found == [(q, rank, i, -s) for q, scores in best.items() for rank, (s, i) in enumerate(scores, 1)]


def test_repeats_removed(spark, root, texts):
    data = {i: t.encode() for i, t in sorted(texts.items())}
    windows = {i: [hash(t[j:j + 400]) for j in range(len(t) - 399)] for i, t in data.items()}
    times = Counter(w for found in windows.values() for w in found)
    wanted = []
    for i, text in data.items():
        gone = np.zeros(len(text) + 1, int)
        for j in (j for j, w in enumerate(windows[i]) if times[w] > 1):
            gone[j:j + 400] = 1
        kept = np.frombuffer(text, np.uint8)[gone[:-1] == 0].tobytes()
        wanted.append((i, len(text), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()), sha256(kept).hexdigest()))
    assert rows(queries.repeats_removed(spark, root),
                "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string") == wanted


def test_phrase_collocations(spark, root, table):
    found = rows(queries.phrase_collocations(spark, root), "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, "
                 "n bigint, score bigint")
    assert found == plain_collocations([(r["text"], r["lang"]) for r in table], 10, 2000)
