"""Operators on documents, each against a plain reading of what it should give."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelake.llm import languages, mixing, packing, parity_join, personal_data, quality_rules, ranking, token_files, tokens


def words(text):
    return (text or "").encode().split()


def test_near_duplicates_equal_brute_force(odd_docs):
    got = {r.doc_id: r.component_id for r in parity_join.near_duplicates(odd_docs, 3, 90).collect()}
    sets = {}
    for r in odd_docs.collect():
        w = words((r.text or "").lower())
        sets[r.doc_id] = {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    want = {a: a for a in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    want[a] = min(want[a], want[b])
    assert got == want


def test_chains_of_copies_are_one_component(spark, odd_docs):
    base = [f"w{i}" for i in range(300)]
    chain = [" ".join(["new"] * k + base[k:]) for k in range(0, 60, 4)]  # neighbours are similar, the ends are not
    docs = spark.createDataFrame(list(enumerate(chain, 5)), "doc_id long, text string")
    assert {r.component_id for r in parity_join.near_duplicates(docs, 3, 90).collect()} == {5}


def test_long_texts_at_the_least_similarity_are_linked(spark, odd_docs):
    rows = []
    for i in range(0, 80, 2):  # pairs of 1996 shingles each, of which 1775 or 1766 are common: 0.801 and 0.793
        own = [f"w{i}x{k}" for k in range(2000)]
        new = 221 if i % 4 else 230
        rows += [(i, " ".join(own)), (i + 1, " ".join([*own[:-new], *["new" + w for w in own[-new:]]]))]
    found = parity_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - 1 if i % 4 == 3 else i for i, _ in rows}


def test_bands_are_shared_by_similar_sets_only():
    random = np.random.default_rng(3)

    def made(n):
        return np.sort(random.integers(0, 2**64, n, np.uint64, endpoint=False))

    for sizes in ([n for n in range(4, 40) for _ in range(60)], [1000] * 300):  # small sets leave many bands empty
        keys = np.concatenate([np.unique(parity_join.band_keys(made(n), 80)) for n in sizes])
        assert len(np.unique(keys)) == len(keys)
    for n in [*range(4, 40), 300] * 40:
        for percent in (50, 80):
            found = made(n)
            part = np.sort(random.permutation(found)[: -(-n * percent // 100)])  # as different as similar sets may be
            if len(part) < n:
                assert len(np.intersect1d(parity_join.band_keys(found, percent), parity_join.band_keys(part, percent)))


def test_token_files_round_trip(spark, odd_docs, tokenizer_path, tmp_path):
    path = str(tmp_path / "files")
    token_files.write_token_files(odd_docs, path, tokenizer_path, file_tokens=500)
    got = sorted(tuple(r) for r in token_files.read_token_files(spark, path).collect())
    tokenizer, start, want = tokens.load_tokenizer(tokenizer_path)[0], 0, []
    for r in sorted(odd_docs.collect(), key=lambda r: r.doc_id):
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        want.append((r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_packed_ids_are_read_from_anywhere(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 70_001).astype(np.uint32)
    packed = token_files.pack(ids, width)
    assert (token_files.unpack(packed, width, 0, len(ids)) == ids).all()
    assert (token_files.unpack(packed, width, 65_530, 65_600) == ids[65_530:65_600]).all()


def test_token_counts_equal_the_tokenizer(odd_docs, tokenizer_path):
    tokenizer = tokens.load_tokenizer(tokenizer_path)[0]
    want = Counter((r.doc_id, len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False))) for r in odd_docs.collect())
    got = tokens.count_tokens(odd_docs, tokenizer_path, long_text=1000)
    assert Counter(tuple(r)[:3] for r in got.collect()) == want


def test_spliced_counts_when_chunks_do_not_align(tokenizer_path):
    tokenizer = tokens.load_tokenizer(tokenizer_path)[0]
    for text in ("a" * 3000 + " b", "<|endoftext|>" * 200, "x y  z\n" * 500):
        assert tokens.count_spliced(text, tokenizer_path, chunk=100, overlap=4) == len(tokenizer.encode(text, add_special_tokens=False))


def test_text_statistics_equal_brute_force(odd_docs):
    def count(text):
        w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        seen, inside = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7)), set()
        for i in range(len(w) - 7):
            if seen[tuple(w[i : i + 8])] > 1:
                inside.update(range(i, i + 8))
        return len(w), sum(len(x.decode()) for x in w), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)

    docs = odd_docs.withColumn("text", F.when(F.col("doc_id") == 5, F.repeat(F.lit("a b c # d\n"), 9)).otherwise(F.col("text")))
    got = Counter((r.doc_id, *(r[c] for c in quality_rules.COUNTS)) for r in quality_rules.judge(docs).collect())
    assert got == Counter((r.doc_id, *count(r.text)) for r in docs.collect())


def test_outliers_are_rejected_and_their_neighbours_kept(spark, odd_docs):
    clean = [(i, " ".join(f"{'abcdefgh'[(i * k) % 8]}ord{(i * k) % 97}" for k in range(1, 60)), "en", "s") for i in range(1, 150) if i != 97]
    docs = spark.createDataFrame([*clean, (999, " ".join(f"WORD{k}###" for k in range(60)), "en", "s")], "doc_id long, text string, lang string, source string")
    assert [r.doc_id for r in quality_rules.judge(docs).filter("not kept").collect()] == [999]


def test_mixture_meets_its_targets(odd_docs):
    rows = mixing.mixture(odd_docs).collect()
    sizes = Counter((r.doc_id, len(words(r.text))) for r in odd_docs.collect())
    assert Counter((r.doc_id, r["size"]) for r in rows) == sizes
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r.taken <= 2 * r["size"]
        taken[r.source_size], target[r.source_size] = taken[r.source_size] + r.taken, r.target
    longest = {s: max(r["size"] for r in rows if r.source_size == s) for s in taken}
    assert all(abs(taken[s] - target[s]) <= longest[s] / 2 + 1 for s in taken)
    mixed = mixing.mix(odd_docs)
    assert {r.text for r in mixed.collect()} <= {r.text for r in odd_docs.collect()}  # no text is cut
    assert mixed.columns == odd_docs.columns
    assert sum(len(words(r.text)) for r in mixed.collect()) == sum(taken.values())


def test_targets_reshare_what_is_cut_off(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 400)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, 1.5, 2.0).collect()}
    # 2250 words; a stops at 200, null at 800 of its 2050 * 2 / 3, and b takes the rest.
    assert got == pytest.approx({"a": 200, "b": 1250, None: 800})


def test_packing_keeps_every_word_and_no_conflict(odd_docs):
    rows = packing.pack_documents(odd_docs, capacity=64).collect()
    assert sum(r.n_words for r in rows) == sum(len(words(r.text)) for r in odd_docs.collect())
    texts = {r.doc_id: (r.text or "").lower() for r in odd_docs.collect()}
    for r in rows:
        assert len(words(r.text)) == r.n_words == sum(r.sizes) <= 64
        assert len({texts[i] for i in r.doc_ids}) == len(r.doc_ids)


def test_near_copies_are_packed_apart(spark, odd_docs):
    base = [f"w{i}" for i in range(40)]
    copies = [(i, " ".join([*base[:-1], f"end{i}"]), f"s{i}") for i in range(6)]  # 35 of 37 shingles are common
    others = [(i, " ".join(f"d{i}x{k}" for k in range(40)), f"s{i}") for i in range(6, 12)]
    docs = spark.createDataFrame([*copies, *others], "doc_id long, text string, source string").coalesce(1)
    for named in (docs, docs.withColumn("doc_id", F.concat(F.lit("d"), F.format_string("%02d", "doc_id")))):
        found = [[int(str(i).lstrip("d")) for i in r.doc_ids] for r in packing.pack_documents(named, capacity=200).collect()]
        assert sorted(sum(found, [])) == list(range(12))
        assert all(sum(i < 6 for i in ids) <= 1 for ids in found)


def test_a_single_source_fills_its_sequences(spark, odd_docs):
    docs = spark.createDataFrame([(k, " ".join(f"w{k}x{i}" for i in range(30)), "one") for k in range(200)], "doc_id long, text string, source string")
    found = packing.pack_documents(docs, capacity=100, cluster_col="doc_id").collect()
    assert len(found) == 67 and sum(r.n_words for r in found) == 6000


def test_parts_of_a_named_cluster_are_packed_apart(spark, odd_docs):
    text = " ".join(f"w{i}" for i in range(90))
    docs = spark.createDataFrame([(1, text, "a"), (1, text[:40], "b"), (2, "x y z", "c")], "doc_id long, text string, source string").coalesce(1)
    found = [r.doc_ids for r in packing.pack_documents(docs, capacity=200, cluster_col="doc_id").collect()]
    assert len(found) == 2 and all(len(set(ids)) == len(ids) for ids in found)


def test_sources_in_separate_partitions_fill_sequences_together(spark, odd_docs):
    rows = [(i, " ".join(f"d{i}x{k}" for k in range(50)), f"s{i // 200}") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartitionByRange(4, "source")
    found = packing.pack_documents(docs, capacity=100, cluster_col="doc_id").collect()
    assert sorted(i for r in found for i in r.doc_ids) == list(range(800))
    assert all(len({i // 200 for i in r.doc_ids}) == len(r.doc_ids) for r in found)
    assert len({r.sequence_id for r in found}) == len(found) <= 410


def test_sequences_left_open_are_packed_again(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(packing, "OPEN", 2)  # so that the first round leaves most sequences open
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        rows = [(i, " ".join(f"d{i}x{k}" for k in range(30 + i % 41)), f"s{i % 7}") for i in range(400)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
        found = packing.pack_documents(docs, capacity=200, cluster_col="doc_id").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    texts = {i: text.split() for i, text, _ in rows}
    assert sorted(i for r in found for i in r.doc_ids) == list(range(400))
    assert all(r.text.split() == sum((texts[i] for i in r.doc_ids), []) for r in found)
    assert len({r.sequence_id for r in found}) == len(found) <= 1.1 * sum(map(len, texts.values())) / 200


def test_texts_with_many_copies_reach_all_their_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "COPIES", 3)
    texts = ["same  words\nhere"] * 20 + [" ".join(f"w{k}" for k in range(25))] * 5 + ["once", None, ""]
    docs = spark.createDataFrame([(k, t, f"s{k % 3}") for k, t in enumerate(texts)], "doc_id long, text string, source string")
    found = packing.pack_documents(docs, capacity=10, cluster_col="doc_id").collect()
    assert sum(len(r.doc_ids) for r in found) == 20 + 5 * 3 + 1
    for r in found:
        own = [" ".join((texts[i] or "").split()[a : a + n]) for i, a, n in zip(r.doc_ids, r.first_words, r.sizes, strict=True)]
        assert [" ".join(t.split()) for t in r.text.split("\n\n")] == own


def test_personal_data_equals_patterns():
    # Addresses and numbers are made up for the test.
    text = "a.b@c.de, x@y, +49 (30) 1234567, host 1.2.3.4, no 999.1.1.1, card 4111 1111 1111 1111, not 4111-1111-1111-1112"
    found = [(kind, text[a:b]) for a, kind, b in personal_data.find_spans(text)]
    assert found == [("email", "a.b@c.de"), ("phone", "+49 (30) 1234567"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111")]
    assert personal_data.mask("Mail a.b@c.de now") == "Mail [email] now"
    assert personal_data.mask(None) is None and personal_data.find_spans("") == []


def test_numbers_of_any_length():
    assert personal_data.find_spans("1.1.1." + "7" * 5000) == [] and personal_data.find_spans("1" * 100_000) == []
    assert personal_data.find_spans("1.1.1." + "0" * 5000 + "7") == [(0, "ip", 5007)]


def test_personal_data_rows(odd_docs):
    rows = personal_data.personal_data(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(r.spans == "" for r in rows if r.doc_id < 5)


def test_languages_and_mixtures(spark, odd_docs):
    english, german = "the house and the tree with many birds", "das haus und der baum mit vielen voegeln"
    docs = spark.createDataFrame([(1, english * 20, "en"), (2, german * 20, "de"), (3, "12 %", "en"), (4, None, "en"), (5, "the tree and the birds", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in languages.identify(docs, languages.learn(docs.filter("doc_id < 3"))).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und", 5: "en"}
    assert {r.lang_pred for r in languages.identify(docs, languages.learn(docs.limit(0))).collect()} == {"und"}


def test_ranking_orders_unseen_documents(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    docs, labels = spark.read.parquet(f"{d}/documents.parquet"), spark.read.parquet(f"{d}/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    rows = ranking.quality_scores(docs, labels, F.crc32(F.col("id").cast("string")) % 4 != 2).join(labels, "doc_id").filter(held).toPandas()
    good, bad = rows.score[rows.quality == 1].to_numpy(), rows.score[rows.quality == 0].to_numpy()
    assert (good[:, None] > bad[None]).mean() > 0.95
    assert {r.score for r in ranking.quality_scores(docs, labels.limit(0), F.lit(True)).limit(9).collect()} == {0.7}


def test_empty_tables(spark, odd_docs, tokenizer_path, tmp_path):
    docs = odd_docs.limit(0)
    token_files.write_token_files(docs, str(tmp_path / "none"), tokenizer_path)
    results = [parity_join.near_duplicates(docs), tokens.count_tokens(docs, tokenizer_path), quality_rules.judge(docs), mixing.mixture(docs), packing.pack_documents(docs), personal_data.personal_data(docs), token_files.read_token_files(spark, str(tmp_path / "none"))]
    assert [r.count() for r in results] == [0] * len(results)
