"""Operators that compare rows of a whole table, on rows made here."""

from __future__ import annotations

import gzip
import io
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollwise.llm import jaccard_join, packing, queries, url_reputation, vector_search, warc
from rollwise.session import materialize


def groups_by_hand(texts: dict[int, str | None], percent: int, width: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        n = min(width, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
    name = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and name[a] != name[b]:
                low, high = sorted((name[a], name[b]))
                name = {i: low if n == high else n for i, n in name.items()}
    return {i: (len(sets[i]), name[i]) for i in sets}


@pytest.mark.parametrize("percent,width", [(90, 3), (80, 5)])
def test_groups_equal_comparing_all_pairs(spark, percent, width, monkeypatch):
    rng = random.Random(percent)
    texts: dict[int, str | None] = {0: None, 1: "", 2: "one", 3: "One", 4: "one two", 5: "two one", 6: " \n"}
    for _ in range(12):
        base = [str(rng.randint(0, 400)) for _ in range(rng.choice([3, 9, 10, 11, 40, 150]))]
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = str(rng.randint(0, 400))
            texts[len(texts)] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("node", F.lit("clash"))
    got = jaccard_join.near_duplicates(docs, percent, width)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got.collect()} == groups_by_hand(texts, percent, width)
    # Blocks of a few sets must give the same groups.
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 3)
    small = jaccard_join.near_duplicates(docs, percent, width)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, got.collect()))
    assert jaccard_join.near_duplicates(docs.limit(0), percent, width).count() == 0


def test_plan_places_every_piece_once():
    rng = random.Random(7)
    for _ in range(300):
        capacity = rng.choice([10, 20, 50])
        counts = Counter(rng.randint(1, capacity) for _ in range(rng.randint(1, 60)))
        left = Counter(counts)
        groups = packing.fix_dominating_sets(left, capacity) + packing.best_fit(left, capacity)
        placed = Counter()
        for n, content in groups:
            assert sum(length * each for length, each in content) <= capacity
            for length, each in content:
                placed[length] += n * each
        assert +placed == +counts


def fewest_sequences(lengths: list[int], capacity: int) -> int:
    """Smallest number of sequences, by trying all ways."""
    best = len(lengths)

    def place(at: int, rooms: tuple[int, ...]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[at]}:
            i = rooms.index(room)
            place(at + 1, (*rooms[:i], room - lengths[at], *rooms[i + 1 :]))
        place(at + 1, (*rooms, capacity - lengths[at]))

    place(0, ())
    return best


def test_fixed_sets_never_cost_a_sequence():
    rng = random.Random(8)
    for _ in range(150):
        lengths = sorted((rng.randint(1, 12) for _ in range(rng.randint(1, 8))), reverse=True)
        left = Counter(lengths)
        fixed = sum(n for n, _ in packing.fix_dominating_sets(left, 12))
        rest = sorted(left.elements(), reverse=True)
        assert fixed + (fewest_sequences(rest, 12) if rest else 0) == fewest_sequences(lengths, 12)


def test_packed_pieces_are_whole_and_without_gaps(spark):
    import os

    rows = [(1, None), (2, ""), (3, "word " * 5000), (4, "word " * 2047), (5, "a<|endoftext|>b"), (6, "a"), (6, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    pieces = packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    packed = packing.pack(materialize(spark, pieces, "test-pieces")).toPandas()
    assert set(packed["doc_id"]) == {1, 2, 3, 4, 5, 6} and packed["length"].max() <= 2048
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        ends = (sequence["offset"] + sequence["length"]).tolist()
        assert sequence["offset"].tolist() == [0, *ends[:-1]]
    assert packed[packed["doc_id"] == 1]["length"].tolist() == [1]
    assert packing.cut(5001)[:2] == [(0, 905), (905, 2048)] and packing.cut(2048) == [(0, 2048)]


def test_nearest_vectors_equal_a_full_scan(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(400, 8)).round(2)
    vectors[50:80] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(500, None), (550, [1.0, None]), (600, [float("nan")] * 8), (650, [float("inf")] * 8), (700, [])]
    table = spark.createDataFrame(rows, "id long, embedding array<double>").where(vector_search.usable(F.col("embedding")))
    whole = table.select("id", vector_search.integer_components(F.col("embedding")).alias("vector"))
    got = vector_search.top_k(whole, whole.where("id % 50 = 0"), 5).collect()
    numbers = np.floor(256 * vectors).astype(int)
    expected = set()
    for i in range(0, 400, 50):
        order = sorted((-int(numbers[j] @ numbers[i]), j) for j in range(400) if j != i)[:5]
        expected |= {(i, rank + 1, j, -score) for rank, (score, j) in enumerate(order)}
    assert {tuple(r) for r in got} == expected
    assert vector_search.top_k(whole.where("id < 3"), whole.where("id = 0"), 5).count() == 2


def test_repeated_query_rows_have_their_own_results(spark, scratch):
    rows = [(0, [1.0, 0.0])] * 2 + [(i, [1.0 - i / 10, 0.0]) for i in range(1, 7)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{scratch}/embeddings.parquet")
    got = queries.nearest_vectors(spark, scratch).select("query_id", "rank", "vec_id").collect()
    # Each of the two equal rows finds the other one first.
    assert sorted(map(tuple, got)) == sorted([(0, rank + 1, rank) for rank in range(5)] * 2)


def test_url_rules_and_reputation(spark):
    urls = [
        ("http://a.example.net/x", "net/", "block"),
        ("http://a.Example.NET/en/x?q#f", "example.net/en/", "allow"),
        ("http://badexample.com/de/", None, None),
        ("http://example.com/de/1", "example.com/de/", "block"),
        ("http://x.org/fr/", "org/fr/", "allow"),
        ("http://b.net", None, None),
        ("no address", None, None),
        (None, None, None),
    ]
    pages = spark.createDataFrame([(i, u[0]) for i, u in enumerate(urls)], "page_id long, url string")
    rows = [("good.org", True)] * 90 + [("bad.org", False)] * 90 + [("new.org", False)] + [("fine.com", True)] * 90
    outcomes = spark.createDataFrame(rows, "host string, good boolean")
    rules = ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]
    got = {r["page_id"]: r for r in url_reputation.judge_urls(pages, outcomes, *rules).collect()}
    for i, (url, rule, verdict) in enumerate(urls):
        assert got[i]["rule"] == rule and got[i]["verdict"] == (verdict or got[i]["verdict"]), url
    assert (got[1]["host"], got[1]["path"]) == ("a.example.net", "/en/x") and (got[7]["host"], got[7]["path"]) == ("", "")
    hosts = spark.createDataFrame([(i, f"http://{h}") for i, h in enumerate(["good.org", "bad.org", "new.org"])], "page_id long, url string")
    verdicts = {r["host"]: r["verdict"] for r in url_reputation.judge_urls(hosts, outcomes, *rules).collect()}
    assert verdicts == {"good.org": "allow", "bad.org": "block", "new.org": "allow"}


def test_hosts_borrow_from_their_registered_domain_only(spark):
    rules = url_reputation.suffix_rules()
    depth = max(rule.count(".") + 1 for rule in rules)
    domains = {
        "a.b.gov.uk": ("gov.uk", "b.gov.uk"),
        "user@a.b.co.nz:8080": ("co.nz", "b.co.nz"),
        "x.y.foo.ck.": ("foo.ck", "y.foo.ck"),
        "a.www.ck": ("ck", "www.ck"),
        "a.b.unlisted": ("unlisted", "b.unlisted"),
        "a.b.xn--fiqs8s": ("xn--fiqs8s", "b.xn--fiqs8s"),
        "192.0.2.7:80": ("", "192.0.2.7"),
        "[2001:db8::1]:80": ("", "[2001:db8::1]"),
        "com": ("com", "com"),
        "": ("", ""),
    }
    assert {host: url_reputation.registered_domain(host, rules, depth) for host in domains} == domains
    # One bad site, and many good ones, under one suffix of two labels.
    rows = [("www.bad.org.uk", False)] * 90 + [(f"good{i}.org.uk", True) for i in range(9) for _ in range(90)]
    rows += [("new.bad.org.uk:81", True), ("new.good1.org.uk", True)]
    outcomes = spark.createDataFrame(rows, "host string, good boolean")
    mean = {r["host"]: r["mean"] for r in url_reputation.host_reputation(outcomes).collect()}
    assert mean["new.bad.org.uk:81"] < 0.5 < mean["new.good1.org.uk"]


def test_archives_return_all_pages(spark):
    # The pages are made up for the test.
    rows = [(3, "http://x/ a", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (7, "u", ""), (9, "u", "x" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    files = warc.write_archives(pages, warc.archive_folder(spark), "2026-01-01T00:00:00Z")
    got = {r["record_id"]: r for r in warc.read_archives(files).collect()}
    assert all(r["problem"] is None for r in got.values())
    assert {k: r["record_type"] for k, r in got.items()} == {
        f"<urn:page:{i}>": t for i, t in {1: "response", 2: "response", 3: "revisit", 7: "revisit", 9: "response"}.items()
    }
    assert got["<urn:page:3>"]["refers_to"] == "<urn:page:1>" and got["<urn:page:3>"]["payload_bytes"] == len("<p>é</p>".encode())
    assert bytes(got["<urn:page:9>"]["payload"]) == b"x" * 300_000
    with open(files.first()["path"].removeprefix("file:"), "rb") as file:
        assert gzip.decompress(file.read()).startswith(b"WARC/1.1")


@pytest.mark.parametrize("plain", [False, True])
def test_reader_goes_on_after_damage(plain):
    import zlib

    members = [warc.encode_record(i, "u", b"page %d" % i * 50, None, "2026-01-01T00:00:00Z") for i in range(5)]
    if plain:
        members = [zlib.decompress(m, 31) for m in members]
    # Deliberately corrupted: one byte within a record, foreign bytes, a cut end.
    broken = bytearray(members[1])
    broken[len(broken) * 2 // 3] ^= 0xFF
    data = members[0] + bytes(broken) + members[2] + b"noise" + members[3] + members[4][:-30]
    found = list(warc.salvage(io.BytesIO(data)))
    assert [f[3].get("warc-record-id") for f in found if not f[2]] == [f"<urn:page:{i}>" for i in (0, 2, 3)]
    assert sum(f[1] for f in found) == len(data) and [f[0] for f in found] == sorted(f[0] for f in found)
    assert [f[1] for f in found if f[2]] == [len(broken), 5, len(members[4]) - 30]
    assert list(warc.salvage(io.BytesIO(b""))) == []


def test_warc_reader_searches_members_with_several_records():
    # Made-up pages; random letters, so that packed records stay long.
    rng = random.Random(5)
    pages = ["".join(rng.choices("abcdefghijklmnop", k=30_000)).encode() for _ in range(6)]
    plain = [gzip.decompress(warc.encode_record(i, "http://a.org/", page, None, "2024-01-01T00:00:00Z")) for i, page in enumerate(pages)]
    ids = lambda found: [f[3]["warc-record-id"] for f in found if not f[2]]
    names = [f"<urn:page:{i}>" for i in range(6)]

    stream = gzip.compress(b"".join(plain))
    found = list(warc.salvage(io.BytesIO(stream)))
    assert ids(found) == names and not any(f[2] for f in found)
    assert [f[5] for f in found] == [sum(map(len, plain[:i])) for i in range(6)]

    # One record is damaged inside an intact member: only that one is lost, as a gap.
    broken = plain[2].replace(pages[2][:50], b"#" * 50)
    found = list(warc.salvage(io.BytesIO(gzip.compress(b"".join([*plain[:2], broken, *plain[3:]])))))
    assert ids(found) == names[:2] + names[3:] and [f[1] for f in found if f[2]] == [len(plain[2])]

    # The member itself is cut off: what came before is kept, its bytes are reported, later members are read.
    last = warc.encode_record(9, "http://a.org/", b"x", None, "2024-01-01T00:00:00Z")
    cut = stream[: len(stream) * 2 // 3]
    found = list(warc.salvage(io.BytesIO(b"noise" + cut + last)))
    assert ids(found)[:3] == names[:3] and ids(found)[-1] == "<urn:page:9>"
    assert [f[:2] for f in found if f[2]] == [(0, 5), (5, len(cut))]
