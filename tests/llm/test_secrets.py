"""The secret scan on made-up keys and ordinary names, and its patterns against plain
regular expressions.  No key here opens anything."""

import random
import re
import string
import uuid

import pytest

from forumlens.llm import secrets
from forumlens.llm.queries import secret_spans

WORDS = ("account budget data ticket market invoice customer report archive summer window handler "
         "service request response manager travel station border city museum river bridge holiday "
         "local global static public private version update delete create import export table index "
         "search result number string object module package parser reader writer buffer stream").split()
BASE62 = string.ascii_letters + string.digits


def ordinary(rng):
    parts = rng.choices(WORDS, k=rng.randrange(3, 7))
    joined = rng.choice([lambda p: "".join(w.title() for w in p), "_".join, "-".join, "/".join])(parts)
    return joined + rng.choice(["", "", str(rng.randrange(100)), f"_{rng.randrange(1990, 2030)}"])


def random_key(rng):
    alphabet, size = rng.choice([(BASE62, 24), (BASE62, 32), (BASE62 + "+/", 40), (string.ascii_letters, 32),
                                 (string.ascii_uppercase + "234567", 32), (string.ascii_lowercase, 40)])
    return "".join(rng.choices(alphabet, k=size))


@pytest.mark.parametrize("keys", [60, 400])
def test_keys_are_found_among_ordinary_names(spark, documents, keys):
    rng = random.Random(keys)
    names = [n for n in (ordinary(rng) for _ in range(1400)) if len(n) >= 20]
    names += [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(100)] + ["x" * 40, "-" * 60, "=" * 30]
    planted = {random_key(rng) for _ in range(keys)}
    tokens = [*names, *planted]
    rng.shuffle(tokens)
    found = {r["secret"] for r in secrets.find_secrets(documents([f"see {t} there" for t in tokens])).collect()}
    assert len(found & planted) >= 0.9 * len(planted)
    assert len(found - planted) <= 2 * secrets.REPORTED_WRONGLY * len(found)


def test_known_forms_equal_plain_patterns(spark, tmp_path):
    rng = random.Random(5)
    bits = ["password", "PASSWD", "api_key", "apikey", "Secret", "token", "=", ":", " ", " ", '"', "'", "hunter2x",
            "é", "AKIA", "ABCDEFGH12345678", "0123456789ab", "deadbeefcafe", ".", "\n", "--"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(60))) for _ in range(300)]
    texts += [None, "", "token=" + "a" * 1_000_000, "password " * 100_000]
    rows = [(i // 2 if i < 4 else i, t) for i, t in enumerate(texts)]   # two ids occur twice
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    kinds = {
        "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                              re.I | re.A), lambda m: len(m[2]) >= 6),
        "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
        "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24)}
    expected = []
    for doc, text in rows:
        finds = sorted((m.start(), k, kind, m.end()) for k, (kind, (pattern, good)) in enumerate(kinds.items())
                       for m in pattern.finditer(text or "") if good(m))
        expected.append((doc, [f"{kind}:{start}:{end}" for start, _, kind, end in finds]))
    found = [(r["doc_id"], [s for s in r["spans"].split(",") if s and not s.startswith("random")])
             for r in secret_spans(spark, str(tmp_path)).collect()]
    assert sorted(found) == sorted(expected)


def test_empty_table(documents):
    assert secrets.find_secrets(documents([])).collect() == []
