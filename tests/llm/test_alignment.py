"""Token alignment and byte-level ids against plain versions of the same."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from forumlens.llm import alignment
from forumlens.llm.byte_tokens import ByteEncoder, token_bytes
from forumlens.llm.queries import PIECE_TOKENIZER, TOKENIZER, read_vocabulary

TEXTS = ["Hello world, hello  again!", "naïve café\n\tEléonore", None, "", " ", "a▁b",
         "ends <|endoftext|> here", "日本語 text 🎉", "x" * 3000, "Hello world, hello  again!",
         "<0x41> \x00 ​", "\n\n\n", "123,456.78 " * 50]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def plain_alignment(texts, folder):
    """Per text: tokens of both sides and the links, one text at a time."""
    whole = Tokenizer.from_file(os.path.join(folder, f"{TOKENIZER}.json"))
    whole.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_TOKENIZER))
    ranks = {n: token for token, n in token_bytes(read_vocabulary()).items()}

    def ends(tokens):
        total, out = 0, []
        for _, own in tokens:
            total += len(own)
            out.append(total)
        return out

    found = []
    for text in texts:
        a = [(n, ranks[n]) for n in whole.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = []
        for n in pieces.encode(text or ""):
            piece = pieces.id_to_piece(n)
            b.append((n, bytes([int(piece[3:5], 16)]) if pieces.is_byte(n)
                      else piece.replace("▁", " ").encode()))
        stored = b" " + (text or "").encode()
        if not text or any(b"".join(x for _, x in side) != stored for side in (a, b)):
            found.append(([], [], [], ""))
            continue
        ends_a, ends_b = ends(a), ends(b)
        groups, links, from_a, from_b = [], [], 0, 0
        for i, end in enumerate(ends_a):
            if end in ends_b:
                j = ends_b.index(end)
                links.append((a[i][0], b[j][0]))
                groups.append(",".join(str(n) for n, _ in a[from_a:i + 1]) + "|"
                              + ",".join(str(n) for n, _ in b[from_b:j + 1]))
                from_a, from_b = i + 1, j + 1
        found.append((a, b, links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    return found


def test_alignment_equals_the_plain_version(documents, folder, monkeypatch):
    monkeypatch.setattr(alignment, "SLICE_BYTES", 40)
    with open(os.path.join(folder, PIECE_TOKENIZER), "rb") as model:
        found = alignment.align_tokenizers(
            documents(TEXTS).repartition(3), read_vocabulary()._replace(added={}), model.read())
    rows = {row["doc_id"]: row for row in found.documents.collect()}
    expected = plain_alignment(TEXTS, folder)
    counts = Counter(link for *_, links, _ in expected for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    assert {(r["a"], r["b"]): r["count"] for r in found.pairs.collect()} == counts
    for at, (a, b, links, digest) in enumerate(expected, 1):
        row = rows[at]
        assert (row["n_a"], row["n_b"], row["n_links"], row["groups_sha256"]) == \
            (len(a), len(b), len(links), digest), TEXTS[at - 1]
        assert row["count_sum"] == sum(counts[link] for link in links)
        assert row["n_best"] == sum(counts[link] == best[link[1]] for link in links)


def test_empty_table(documents, folder):
    with open(os.path.join(folder, PIECE_TOKENIZER), "rb") as model:
        found = alignment.align_tokenizers(documents([]), read_vocabulary(), model.read())
    assert found.documents.collect() == [] and found.pairs.collect() == []


@pytest.mark.parametrize("text", [
    " " * 1_200_000, "word" + " " * 1_200_000 + "word", "\n" * 1_200_000 + "x",
    "a" * 1_200_000, " \n" * 600_000 + "<|endoftext|>" + "　" * 200_000 + " end",
    "<|endoftext|>" + "\t" * 700_000 + "<|endoftext|>",
])
def test_long_runs_get_the_ids_of_the_full_tokenizer(text, folder):
    whole = Tokenizer.from_file(os.path.join(folder, f"{TOKENIZER}.json"))
    assert ByteEncoder(read_vocabulary()).ids(text) == whole.encode(text, add_special_tokens=False).ids
