"""Results over stored tables against plain Python, odd rows included.

All texts, addresses and numbers are made up for the tests.
"""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash

from forumlens.llm import queries

ODD = [None, "", " \n\t", "word", "two words", "ß é 漢字", "z" * 1_000_000, "a b " * 300_000]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture
def stored(spark, tmp_path):
    """A function that stores (id, text) rows as a documents table with other columns."""
    def store(rows, **others):
        spark.createDataFrame([(i, t, "x", 1) for i, t in rows],
                              "doc_id long, text string, words string, count long") \
            .write.parquet(f"{tmp_path}/documents.parquet")
        for name, (values, schema) in others.items():
            spark.createDataFrame(values, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return store


def numbered(texts):
    """Ids from 0; the last two rows are a repeated row."""
    return [*enumerate(texts), (len(texts) - 1, texts[-1])]


def digest(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def simhash_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = Counter(" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))) if words else {}
    ones = [0] * 64
    for shingle, times in shingles.items():
        value = xxhash.xxh64(shingle.encode(), seed=42).intdigest()
        for bit in range(64):
            ones[bit] += times * (value >> bit & 1)
    return sum(1 << bit for bit in range(64) if 2 * ones[bit] > sum(shingles.values()))


def test_near_duplicate_documents(spark, stored):
    rng = random.Random(1)
    texts = list(ODD)
    for _ in range(25):
        words = [f"W{rng.randrange(300)}" for _ in range(400)]
        texts.append(" ".join(words))
        for _ in range(3):
            words[rng.randrange(400)] = "changed"
            texts.append("\t".join(words))
    rows = numbered(texts)
    prints = [simhash_of(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:   # the smallest id spreads until nothing changes
        before = list(group)
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
        if group == before:
            break
    assert 1 < len(set(group)) < len(texts)
    found = queries.near_duplicate_documents(spark, stored(rows)).select(
        "doc_id", "fingerprint", "component_id").collect()
    assert sorted(map(tuple, found)) == sorted((i, f"{prints[i]:016x}", group[i]) for i, _ in rows)


def test_benchmark_contamination(spark, stored):
    rng = random.Random(2)

    def some(n):
        return [rng.choice(["Ab", "cd", "é", "7", "x", "yz"]) for _ in range(n)]

    items = [(f"i{n}", some(size)) for n, size in enumerate([13, 13, 14, 20, 40, 1, 3, 5, 12, 0, 30])]
    items += [("i3", some(15)), ("copy", items[4][1])]   # an id with two texts, a text with two ids
    texts = list(ODD)
    for _ in range(60):
        words = some(rng.randrange(60))
        for _, item in rng.sample(items, 2):
            start = rng.randrange(len(item) + 1)
            words[len(words) // 2:0] = item[start:start + rng.choice([5, 13, 40])]
        texts.append(rng.choice([" ", "-", ", "]).join(words))
    rows = numbered(texts)
    windows = {}
    for name, words in items:
        low = [w.translate(LOWER) for w in words]
        for i in range(max(1, len(low) - 12) if low else 0):
            windows.setdefault(tuple(low[i:i + 13]), set()).add(name)
    expected = []
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        hit, names = set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if found := windows.get(tuple(words[at:at + size])):
                    names |= found
                    hit.update(range(at, at + size))
        expected.append((i, len(words), len(hit), len(names), digest(sorted(names)),
                         bool(hit) and 20 * len(hit) >= len(words)))
    folder = stored(rows, benchmark=([(name, " ".join(words)) for name, words in items] + [("none", None)],
                                     "item_id string, text string"))
    found = queries.benchmark_contamination(spark, folder).collect()
    assert sorted(map(tuple, found)) == sorted(set(expected))   # a repeated row is one document


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + at % 2), 10)) for at, d in enumerate(reversed(digits))) % 10 == 0


FORMS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+",
             lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data_spans(spark, stored):
    rng = random.Random(3)
    bits = ["ann.b", "@", "example", ".org", ".", " ", " ", "-", "+49 (30) 1234", "+1", "555", "10.0.0.1",
            "300.1.1.1", "4111 1111 1111 1111", "4111111111111112", "6011-0009-9013-9424", "é", "\n", "漢", "0"]
    texts = ODD + ["".join(rng.choices(bits, k=rng.randrange(40))) for _ in range(400)]
    rows = numbered(texts)
    expected = []
    for i, text in rows:
        # Without an "@" the plain pattern would take hours on a megabyte of letters.
        finds = {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(form, text or "") if good(m[0])]
                 if kind != "email" or "@" in (text or "") else [] for kind, (form, good) in FORMS.items()}
        expected.append((i, *map(len, finds.values()), digest(sum(finds.values(), []))))
    assert all(sum(row[k] for row in expected) > 5 for k in range(1, 5))
    found = queries.personal_data_spans(spark, stored(rows)).drop("spans").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_document_shards(spark, stored):
    rng = random.Random(4)
    texts = ODD + ["é" * rng.randrange(9000) for _ in range(500)]
    rows = numbered(texts)
    found = queries.document_shards(spark, stored(rows)).collect()
    encoded = [(t or "").encode() for t in texts]
    assert sorted((r["doc_id"], r["size"], r["text_crc32"], r["law"]) for r in found) == sorted(
        (i, len(encoded[i]) + 1, zlib.crc32(encoded[i]), "bytes") for i, _ in rows)
    for shard in range(16):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("query", [
    queries.near_duplicate_documents, queries.packed_sequences, queries.personal_data_spans,
    queries.secret_spans, queries.document_licenses, queries.document_shards])
def test_empty_documents(spark, stored, query):
    assert query(spark, stored([])).collect() == []
