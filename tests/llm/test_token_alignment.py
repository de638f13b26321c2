"""Token alignment against a plain comparison of all byte ranges, on rows made here."""

from __future__ import annotations

import cProfile
import os
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from rollwise.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, PIECES = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))


def token_bytes(token: str) -> bytes:
    """Bytes of a byte-level token, in which U+0100 and on stand for unprintable bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    return bytes(ord(c) if ord(c) in plain else others[ord(c) - 256] for c in token)


@cache
def tokenizers():
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=PIECES)


def aligned_by_hand(text: str | None) -> tuple[list, list, str, list]:
    """Ids of both tokenizers for the whole text, the groups and all linked pairs."""
    first, second = tokenizers()
    encoded = first.encode(" " + (text or ""), add_special_tokens=False)
    ids_b = second.encode(text or "")
    bytes_a = list(map(token_bytes, encoded.tokens))
    bytes_b = [
        bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
        for i, p in zip(ids_b, second.id_to_piece(ids_b))
    ]
    whole = (" " + (text or "")).encode()
    if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
        return [], [], "", []

    def ranges(tokens):
        at = 0
        for token in tokens:
            yield at, at + len(token)
            at += len(token)

    a, b = list(zip(encoded.ids, ranges(bytes_a))), list(zip(ids_b, ranges(bytes_b)))
    pairs = [(i, j) for i, (s, e) in a for j, (t, f) in b if s < f and t < e]
    ends = sorted({e for _, (_, e) in a} & {e for _, (_, e) in b})
    groups = [
        "|".join(",".join(str(i) for i, (s, e) in side if start <= s and e <= end) for side in (a, b))
        for start, end in zip([0, *ends], ends)
    ]
    return encoded.ids, ids_b, ";".join(groups), pairs


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    alphabet = ["ab", "the", "don't", "Ünï", "漢字", "🙂", " ", "  ", "\n", "\t", "\r\n", "12", "...", "$", " ", "▁", "\x00", "'s"]
    odd = [None, "", " ", "  ", "\n", "a", " a", "a ", "a  b", "a \n b", "x\t y", "<|endoftext|> <s>", "<0x41>", "▁", "é", "ab" * 3000]
    return odd + ["".join(rng.choices(alphabet[: rng.choice((10, 15, 18))], k=rng.randint(1, 25))) for _ in range(150)]


def test_alignment_equals_comparing_all_ranges(spark, texts):
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, alignment string")
    rows = token_alignment.with_alignment(docs, RANKS, PIECES).select("doc_id", "alignment.*").collect()
    assert len(rows) == len(texts)
    for row in rows:
        a, b, groups, pairs = aligned_by_hand(texts[row["doc_id"]])
        assert (row["n_a"], row["n_b"], row["groups"]) == (len(a), len(b), groups), texts[row["doc_id"]]
        assert row["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert row["n_links"] == len(pairs)
        assert dict(zip(row["pairs"], row["times"])) == Counter(i << 32 | j for i, j in pairs)


def test_work_in_python_does_not_grow_with_the_text():
    """The tokens of a text are compared as arrays, in as many calls for a long text as for a short one."""
    aligner = token_alignment.Aligner(*(open(path, "rb").read() for path in (RANKS, PIECES)))
    text = "Unhurriedly, the zyxomma wasn't antidisestablished. "
    assert any("," in group for group in aligner.align(text)[4].split(";"))

    def calls(text: str) -> int:
        profile = cProfile.Profile()
        profile.runcall(aligner.align, text)
        return sum(entry.callcount for entry in profile.getstats())

    assert calls(text * 100) == calls(text)


@pytest.mark.parametrize("broadcast_pairs", [1, 40, 10**6])
def test_link_counts_equal_a_plain_count(spark, texts, monkeypatch, broadcast_pairs):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", broadcast_pairs)
    texts = [t for t in texts if len(t or "") < 1000] + ["a repeated text"] * 5
    linked = [Counter(aligned_by_hand(t)[3]) for t in texts]
    held = Counter(pair for pairs in linked for pair in pairs)
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    aligned = token_alignment.with_alignment(docs, RANKS, PIECES).select("doc_id", "alignment.*", F.lit("clash").alias("n_best"))
    for row in token_alignment.with_link_counts(aligned, "doc_id").collect():
        pairs = linked[row["doc_id"]]
        assert row["count_sum"] == sum(n * held[pair] for pair, n in pairs.items())
        assert row["n_best"] == sum(n for pair, n in pairs.items() if held[pair] == most[pair[0]])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = token_alignment.with_alignment(docs, RANKS, PIECES).select("doc_id", "alignment.*")
    assert token_alignment.with_link_counts(aligned, "doc_id").count() == 0
