"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, labels and credentials here are made up for the tests.
"""

import base64
import gzip
import hashlib
import os
import random
import zlib
from collections import defaultdict
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cohortspark.llm import bpe, decontamination, language, ngram_join, quality, secret_scan, sharding, token_counts, topk, warc

DOCS = "doc_id long, text string, key string, id long"  # with names that the operators use inside
SECRET = 'password = "Zk39fkDk30fkd9"'


def words(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def odd_docs(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (4, "one"), (None, "one two"), (7, "é 日本 " * 3000), (8, "x" * 300_000), (9, "One")]
    return spark.createDataFrame([(i, t, "k", 5) for i, t in rows], DOCS)


def empty_docs(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(4), []
    for family in range(12):
        base = words(rng.choice([3, 6, 30, 200]), family)
        for _ in range(rng.choice([1, 3, 25])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    texts += ["", None, "one", "ONE", "one two"]
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    links = defaultdict(int)
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                links[a], links[b] = links[a] + 1, links[b] + 1
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = ngram_join.ngram_jaccard_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(k, len(sets[k]), root[k], links[k]) for k in range(len(texts))}


def test_near_duplicates_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 3)
    base = words(100, 1)
    rows = [(k, " ".join([*base[:k], f"changed{k}", *base[k + 1 :]])) for k in range(20)]
    found = ngram_join.ngram_jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = {k: sum(100 * len(shingles(t) & shingles(u)) >= 80 * len(shingles(t) | shingles(u)) for j, u in rows if j != k) for k, t in rows}
    assert {r.doc_id: r.n_links for r in found} == want


def test_more_shingles_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "PART", 100)
    dealt, supported = [], ngram_join._supported
    monkeypatch.setattr(ngram_join, "_supported", lambda texts, parts: dealt.append(parts) or supported(texts, parts))
    texts = [" ".join(words(204, k % 15)) for k in range(20)]
    found = ngram_join.ngram_jaccard_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id, r.n_links) for r in found} == {(k, k % 15, int(k % 15 < 5)) for k in range(20)}
    assert dealt == [40]


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(3)
    for n in [1, 2, 4, 5, 9, 30, 200, 1500] * 6:
        a = rng.integers(1, 1 << 63, n).astype(np.uint64)
        most = n * 20 // 100  # elements that may be missing from the other set
        b = a[rng.permutation(n)[: n - rng.integers(0, most + 1)]]
        marks = []
        for s in (a, b):
            band, high = ngram_join.size_band(len(s), 80)
            nxt = max(high + 1, (high + 1) * 100 // 80)
            marks.append({(c, m) for c, h in ((band, high), (band + 1, nxt)) for m in ngram_join.signatures(s, c, h, 80).tolist()})
        assert marks[0] & marks[1]


def test_one_of_each_near_duplicate_group_stays(spark):
    docs = odd_docs(spark)
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 7, 8]
    assert ngram_join.keep_one_of_each(empty_docs(spark)).count() == 0


def test_quality_ranking_on_held_out_rows(spark):
    good = [(k, " ".join(words(80, k)) + ".", 1) for k in range(300)]
    poor = [(k, " ".join(w.upper() + "!!" for w in words(80, k)), 0) for k in range(300, 360)]
    rows = spark.createDataFrame(good + poor, "doc_id long, text string, quality int")
    ranking = quality.fit_ranking(rows.where("doc_id % 3 > 0"))
    scores = quality.score_documents(rows.where("doc_id % 3 = 0"), ranking).collect()
    assert all((r.score >= quality.CUT) == (r.doc_id < 300) for r in scores)
    assert all(0 <= r.score <= 1 for r in quality.score_documents(odd_docs(spark), ranking).collect())
    assert quality.keep_good(empty_docs(spark), ranking).count() == 0
    alike = quality.fit_ranking(rows.where("quality = 1"))
    assert quality.keep_good(odd_docs(spark), alike).count() == 9


def test_quality_ranking_learns_from_every_labelled_row(spark, monkeypatch):
    texts = [(" ".join(words(30 + k % 50, k)) + "!" * (k % 3), int(k % 100 > 0)) for k in range(300)]
    rows = spark.createDataFrame(texts, "text string, quality int")
    ranking = quality.fit_ranking(rows, group_rows=40)  # 8 groups share 3 poor documents
    x, good = quality.text_features(pa.array([t for t, _ in texts])), np.array([q for _, q in texts])
    assert ranking.cut == pytest.approx(np.quantile(ranking.strengths(x), 1 - good.mean()))
    seen = []
    monkeypatch.setattr(quality, "_quantile", lambda measured, *rest: seen.append(measured.count()) or 0.0)
    quality.fit_ranking(rows, group_rows=40)
    assert seen == [300]


@pytest.mark.parametrize("wrap", [
    lambda s: quote(s, safe=""),
    lambda s: base64.b64encode(s.encode()).decode(),
    lambda s: base64.b64encode(gzip.compress(s.encode())).decode(),
    lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
    lambda s: base64.b64encode(quote(base64.b64encode(gzip.compress(s.encode())).decode(), safe="").encode()).decode(),
])
def test_secrets_behind_layers(wrap):
    text = f"é ab {wrap(SECRET)} end"
    base, found = secret_scan.scan(text)
    assert [s for s in base if s[0] == "assign"] == []
    (start, end), = {(a, b) for kind, a, b in found if kind == "assign"}
    assert 5 <= start < end <= len(text) - 4 and secret_scan.masked(text, found, "#").startswith("é ab #")


def test_every_place_of_a_repeated_encoded_secret():
    plain, packed = (base64.b64encode(b).decode() for b in (SECRET.encode(), gzip.compress(SECRET.encode())))
    text = f"one {plain} two {plain} three {packed} end"
    found = secret_scan.scan(text)[1]
    assert [text[a:b] for kind, a, b in found if kind == "assign"] == [plain, plain, packed]
    assert secret_scan.masked(text, found, "#") == "one # two # three # end"


@pytest.mark.parametrize("width, line_end", [(64, "\n"), (76, "\r\n"), (76, "\n  ")])
@pytest.mark.parametrize("pack", [bytes, gzip.compress, zlib.compress])
def test_secrets_in_wrapped_base64(pack, width, line_end):
    for shift in range(0, 60, 7):  # the secret crosses a line end at some of these
        content = " ".join(words(40, shift)) + "." * shift + SECRET + " ".join(words(40, shift + 1))
        coded = base64.b64encode(pack(content.encode())).decode()
        block = line_end.join(coded[k : k + width] for k in range(0, len(coded), width))
        for before, after in (("key: ", "\nhello to all"), ("a\n", " end"), (f"{'x' * 30}\n", "\n\nend")):
            found = secret_scan.scan(before + block + after)[1]
            assert ("assign", len(before), len(before + block)) in found


@pytest.mark.parametrize("content", [
    SECRET.encode("utf-16"), SECRET.encode("utf-16-be"), SECRET.encode("utf-32"), b"\x01" + SECRET.encode(), b"\xff\xfe " + SECRET.encode() + b"\xe9",
])
def test_secrets_among_other_bytes(content):
    coded = base64.b64encode(content).decode()
    assert secret_scan.scan(f"ab {coded} end")[1] == [("assign", 3, 3 + len(coded))]


def test_secrets_anywhere_in_compressed_data():
    filler = "é, ".encode() * (1 << 16)
    for content in (gzip.compress(filler * 350 + SECRET.encode()),  # after 64 MiB
                    gzip.compress(b"one") + gzip.compress(b"") + b"\0" * 9 + gzip.compress(SECRET.encode()),
                    gzip.compress(b"one") + SECRET.encode()):
        coded = base64.b64encode(content).decode()
        assert secret_scan.scan(f"ab {coded} end")[1] == [("assign", 3, 3 + len(coded))]


@pytest.mark.parametrize("code", ["utf-8", "utf-16-le", "utf-16-be"])
@pytest.mark.parametrize("wrap", [
    str, lambda s: quote(s, safe=""),
    lambda s: base64.encodebytes(gzip.compress(random.Random(1).randbytes(400) + s.encode())).decode().replace("\n", "\r\n"),
])
def test_secrets_across_windows(monkeypatch, wrap, code):
    monkeypatch.setattr(secret_scan, "WINDOW", 256)
    for shift in range(256):
        content = ". " * 300 + "." * shift + " " + wrap(SECRET) + " ." * 300
        coded = base64.b64encode(gzip.compress(content.encode(code))).decode()
        assert secret_scan.scan(coded)[1] == [("assign", 0, len(coded))]


def test_open_secrets(spark):
    text = "AKIA" + "A" * 13 + f" AKIA{'B' * 14} token: short secret=token:abcdefghijklmnop deadbeefdeadbeef %zz %41"
    base, found = secret_scan.scan(text)
    assert [(k, text[a:b]) for k, a, b in base] == [("access", "AKIA" + "B" * 14), ("hex", "deadbeefdeadbeef")]
    assert found == base
    rows = spark.createDataFrame([(1, SECRET, 27), (2, None, None)], "doc_id long, text string, n_chars long")
    assert [tuple(r) for r in secret_scan.mask_documents(rows).collect()] == [(1, '[SECRET]"', 9), (2, None, None)]
    assert [len(r.spans) for r in secret_scan.scan_documents(odd_docs(spark)).collect()] == [0] * 9
    assert secret_scan.scan_documents(empty_docs(spark)).count() == 0


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(700, 12)).round(1) / 3
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    bad = [(700, None), (750, [float("nan")] * 12), (800, [None] * 12), (None, rows[0][1]), rows[50]]
    found = topk.exact_top_k(spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>"), "id % 50 = 0").collect()
    whole = np.floor(256 * vectors).astype(int)
    want = set()
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        best = [k for k in np.lexsort((np.arange(700), -scores)) if k != q][:5]
        want |= {(q, r + 1, int(k), int(scores[k])) for r, k in enumerate(best)}
    assert {tuple(r) for r in found} == want
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<double>")
    assert topk.exact_top_k(few, "id = 0").count() == 2 and topk.exact_top_k(few.limit(0), "id = 0").count() == 0


def test_leaks_are_found_whole_and_in_other_case(spark):
    items = [(k, " ".join(words(n, 100 + k))) for k, n in enumerate([2, 12, 40, 150])] + [(9, None), (10, "")]
    noise = " ".join(words(400, 7))
    rows = [(k, f"{noise} {t.upper()} {noise}", "k", 0) for k, t in items[:4]] + [(8, noise, "k", 0), (9, " ".join(items[2][1].split()[:15]), "k", 0), (10, None, "k", 0)]
    docs, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} >= {(1, 1), (2, 2), (3, 3)}
    assert {r.doc_id for r in decontamination.drop_leaks(docs, benchmark.where("item_id > 0")).collect()} == {0, 8, 9, 10}
    assert decontamination.drop_leaks(odd_docs(spark), benchmark.limit(0)).count() == 9


def test_block_max_wand_equals_full_scoring():
    pool, rng = words(60, 5), random.Random(6)
    index = decontamination.ItemIndex(tuple((k, " ".join(rng.choices(pool[:4], k=60))) for k in range(80)))
    for _ in range(50):
        query = np.array(sorted(rng.sample(range(len(index.terms)), 20)))
        scores = np.zeros(len(index.owners))
        for t in query:
            scores[index.postings[t][0]] += index.postings[t][1]
        for least in (0.1, 0.3, 0.6):
            assert index.retrieve(query, least) == {index.owners[k] for k in np.flatnonzero(scores >= least - 1e-9)}


def test_shards_are_even_and_keep_equal_texts(spark):
    rows = [(k, f"text {k % 900} " * (k % 7 + 1), "k", 0) for k in range(3000)]
    found = sharding.shard_by_size(spark.createDataFrame(rows, DOCS), 7).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() < 0.03 * sizes.mean()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))
    texts = dict((k, t) for k, t, *_ in rows)
    assert found.groupby(found.doc_id.map(texts)).shard.nunique().max() == 1
    assert sharding.shard_by_size(odd_docs(spark), 4).count() == 9 and sharding.shard_by_size(empty_docs(spark)).count() == 0


def test_smallest_capacity_equals_brute_force(spark):
    rng = random.Random(2)
    for _ in range(5):
        sizes, shards = [rng.randint(1, 50) for _ in range(12)], rng.randint(1, 5)

        def fits(capacity):
            used, fill = 1, 0
            for s in sizes:
                used, fill = (used, fill + s) if fill + s <= capacity else (used + 1, s)
            return used <= shards

        want = next(c for c in range(max(sizes), sum(sizes) + 1) if fits(c))
        row = spark.createDataFrame([([(k, s, True) for k, s in enumerate(sizes)],)], "cells array<struct<cell:bigint,size:bigint,whole:boolean>>")
        assert row.select(sharding.smallest_capacity(row.cells, shards)).first()[0] == want


@pytest.mark.parametrize("groups,shards,cell_bits,finer_bits", [(40_000, 24, 14, 10), (3_000, 7, 4, 2), (300, 40, 3, 3)])
def test_capacity_is_the_smallest_for_single_groups(spark, monkeypatch, groups, shards, cell_bits, finer_bits):
    monkeypatch.setattr(sharding, "CELL_BITS", cell_bits)
    monkeypatch.setattr(sharding, "FINER_BITS", finer_bits)
    rng = np.random.default_rng(groups)
    hashes = rng.integers(-(1 << 63), 1 << 63, groups)
    sizes = (rng.pareto(1.2, groups) * 50 + 8).astype(np.int64)
    sizes[rng.integers(groups)] = sizes.sum() // (2 * shards)  # one common text
    capacity, cuts = sharding.find_cuts(spark.createDataFrame(pd.DataFrame({"hash": hashes, "size": sizes})), shards)
    order = np.argsort(hashes)
    ends = np.cumsum(sizes[order])

    def fits(limit):
        at = 0
        for _ in range(shards):
            at = np.searchsorted(ends, (ends[at - 1] if at else 0) + limit, "right")
        return at == groups

    low, high = int(sizes.max()), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    filled = np.bincount(np.searchsorted(cuts, hashes, "right"), sizes, shards)
    assert capacity == low and filled.max() <= capacity and len(filled) == shards


def test_leaks_are_found_without_their_punctuation(spark):
    item = "Which river, the longest of its country, flows through three lakes? It is the Varn, not the Osk; both rise in the north."
    plain = "".join(c for c in item if c not in ",.?;")
    texts = [f"some words before {plain} and after", f"({item.upper()})", "which river is the longest of its country", "3 + 4 is seven, said the old man", "3 - 4 is seven, said the old man"]
    docs = spark.createDataFrame([(k, t, "k", 0) for k, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(1, item), (2, "3 + 4 is seven")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(0, 1), (1, 1), (3, 2)}


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a", "é<p>"), (2, "http://b\nx", "é<p>"), (3, None, None), (4, "http://c", "x" * 200_000), (4, "http://c", "x" * 200_000), (None, "u", "lone")]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path))
    found = {(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload and bytes(r.payload)) for r in warc.read_records(index).collect()}
    assert found == {(1, "revisit", 2, 5, None), (2, "response", None, 5, "é<p>".encode()), (3, "response", None, 0, b""),
                     (4, "response", None, 200_000, b"x" * 200_000), (None, "response", None, 4, b"lone")}
    only = warc.read_records(index.where("page_id = 4")).first()
    assert only.payload_digest == base64.b32encode(hashlib.sha1(b"x" * 200_000).digest()).decode()
    assert warc.read_records(index.limit(0)).count() == 0


def test_byte_ranges_are_joined_while_near():
    reads = list(warc.coalesced([(0, 10), (10, 5), (20, 5), (20 + warc.GAP + 6, 1), (5 + warc.READ * 2, 9)]))
    assert [(a, b, len(r)) for a, b, r in reads] == [(0, 25, 3), (26 + warc.GAP, 27 + warc.GAP, 1), (5 + warc.READ * 2, 14 + warc.READ * 2, 1)]


def test_languages_on_held_out_rows(spark):
    rng, rows = random.Random(8), []
    for k in range(300):
        lang, syllables = (("aa", "ka lo mi"), ("bb", "schu ung pfe"))[k % 2]
        rows.append((k, " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, 5))) for _ in range(9)), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id % 4 < 2"))
    found = language.predict_languages(docs.where("doc_id % 4 >= 2"), model).collect()
    assert all(r.lang_pred == ("aa", "bb")[r.doc_id % 2] and 0 < r.score <= 1 for r in found)
    odd = language.predict_languages(spark.createDataFrame([(1, None), (2, "12 !"), (3, "日本")], "doc_id long, text string"), model).collect()
    assert [r.lang_pred for r in odd] == ["und", "und", "aa"] and odd[2].score == pytest.approx(0.5)
    assert language.fit(docs.limit(0)) == ((), (), ())


def test_rare_languages_are_learned(spark):
    rng = random.Random(5)
    text = lambda syllables: " ".join("".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(12))
    rows = [(k, *((text(["schu", "ung", "pfe"]), "rare") if k % 500 == 0 else (text(["ka", "lo", "mi", "re"]), "common"))) for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id % 1000 < 500"), documents=40)
    assert model[0] == ("common", "rare")
    learned = {lang: sum(n for own, _, n in model[1] if own == lang) / 12 for lang in model[0]}  # documents of twelve words
    assert 1 <= learned["rare"] <= 4 and 20 <= learned["common"] <= 60 and all(n > 0 for *_, n in model[2])
    found = language.predict_languages(docs.where("doc_id % 1000 >= 500"), model).collect()
    assert all(r.lang_pred == ("common", "rare")[r.doc_id % 500 == 0] for r in found)


def test_encoding_equals_the_library(spark):
    path, rng = bpe.default_vocabulary(), random.Random(9)
    texts = [" ".join(words(50, k)) for k in range(40)] + ["", "<|endoftext|>a <|endoftext", "ΑΣ ΣΑΣ İ é ﬁ", "it's I'LL 1234 ½", "a" * 2000, "日本 🎉🏽", "\x00\x1c\x85　x"]
    texts += ["".join(chr(rng.choice((rng.randint(32, 126), rng.randint(160, 0x24F), rng.randint(0x4E00, 0x4FFF)))) for _ in range(30)) for _ in range(200)]
    library = Tokenizer.from_file(path)
    found = bpe.encode_documents(spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string"), path).collect()
    for r in found:
        want = library.encode(texts[r.doc_id] if r.doc_id >= 0 else "", add_special_tokens=False).ids
        assert r.ids == want and r.decoded == library.decode(want, skip_special_tokens=False)
    assert len(found) == len(texts) + 1 and bpe.encode_documents(empty_docs(spark), path).count() == 0


def test_token_counts_follow_edits(spark):
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), random.Random(1)
    with open(path, encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read())
    letters = [*"ab c  \n\n'st 12.,!?  \x1c\x1f\x0b", "'ll", "<|endoftext|>"]
    some = lambda n: "".join(rng.choices(letters, k=n))
    for turn in range(400):
        letters += ["é"] * (turn == 200)  # plain ASCII first
        text = some(rng.choice([0, 1, 5, 60, 900]))
        tree = token_counts.CountTree(token_counts.split(text), counter)
        for _ in range(5):
            start = rng.randint(0, len(text))
            text, _ = tree.edit(text, start, min(len(text), start + rng.choice([0, 1, 90])), some(rng.choice([0, 1, 80])), counter)
            assert tree.tokens == len(counter.tokenizer.encode(text, add_special_tokens=False).ids)
    long = " ".join(words(5000, 3))
    assert token_counts.edited(long, token_counts.split(long), [{"start": 900, "end": 905, "text": "new"}, None, {"start": None, "end": 1, "text": ""}], counter)[3] < 1000
    tree = token_counts.CountTree(token_counts.split(long), counter)
    longer, _ = tree.edit(long, 700, 700, " ".join(words(80_000, 4)), counter)  # an edit inside a long insertion stays cheap
    longer, again = tree.edit(longer, 200_000, 200_001, "é", counter)
    assert again < 1000 and tree.tokens == len(counter.tokenizer.encode(longer, add_special_tokens=False).ids)
    rows = spark.createDataFrame([(1, None, None), (2, "a b", [(9, 99, " c")])], "doc_id long, text string, edits array<struct<start:int,end:int,text:string>>")
    assert [tuple(r) for r in token_counts.count_after_edits(rows, path).collect()] == [(1, 0, 0, 0, 0), (2, 2, 3, 5, 5)]


def test_new_words_are_learned_without_a_walk_through_the_known_ones():
    class Memory(dict):
        def __iter__(self):
            raise AssertionError("all that was met before is read again")

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read())
    counter.older = Memory({"one": 1, " two": 7})
    assert counter.counts(["one", " two", " three"]) == [1, 7, 1] and set(counter.known) == {"one", " two", " three"}
