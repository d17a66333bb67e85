"""Operators for training corpora against brute force, on small rows made up here."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffline.llm import forest, huffman, kdtree, mixing, packing, phrases, privacy, simhash, token_files, toxicity, warc
from staffline.llm.shared import shared_folder
from staffline.llm.tokens import TextEncoder, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string, length int"  # the last two clash with the operators' own names


def made_up_texts(seed: int = 3) -> list:
    """Texts of random words with nulls, blanks, copies, near copies, repetitions and a long one."""
    random = np.random.default_rng(seed)
    words = [f"w{i}" for i in range(400)] + ["Ünï", "it's", "a,b", "x@y"]
    text = lambda n: " ".join(random.choice(words, n))
    shared, long = text(60), text(3000)
    texts = [text(int(n)) for n in random.integers(1, 200, 40)]
    texts += [None, "", " \t\n ", "one", "one two", "a  b\n c ", long, long, long + " end", "go " * 90, "go stop " * 50]
    return texts + [f"{text(20)} {shared} {text(15)}" for _ in range(5)] + [texts[0], texts[0]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "s1", "s2", "s3"][i % 4], "x", 1) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows + [(None, "no key", "s1", "x", 1), rows[1], rows[1]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoder_equals_whole_texts():
    odd = [*made_up_texts(), " lead", "x  y", "é ́z", "<|endoftext|> hi<|endoftext|>", "don't  I'll\t x", "\0 q", "a ", "\n\n  b"]
    import pyarrow as pa

    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = TextEncoder(tokenizer_file(name), remember=50)
        for _ in range(2):
            counts, ids = encoder.encode(pa.array(odd))
            want = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in odd]
            assert counts.tolist() == [len(w) for w in want]
            assert ids.tolist() == sum(want, [])


def test_huffman_round_trip_and_limit():
    random = np.random.default_rng(1)
    for number, ids in ((0, 4), (1, 4), (256, 3), (257, 300), (9000, 300)):
        values = np.minimum(random.zipf(1.3, number), ids - 1)
        lengths = huffman.code_lengths(np.bincount(values, minlength=ids), 10)
        assert lengths.max(initial=0) <= 10
        code = huffman.Code(lengths)
        assert (code.decode(*code.encode(values), number) == values).all()


def test_token_files_round_trip(docs, empty):
    path = tokenizer_file("word_bpe_49k.json")
    found = sorted(token_files.token_index(docs, path, 2).collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"], r["start"]))
    tokenizer, start = TextEncoder(path).tokenizer, 0
    texts = sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r[0] is not None, r[0]))
    for row, (key, text) in zip(found, texts, strict=True):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert tuple(row) == (key, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.token_index(empty, path, 2).count() == 0


def test_packing_fills_sequences_without_gaps(docs, empty):
    path = tokenizer_file("byte_bpe_50k.json")
    found = packing.pack(docs, path, 2, 128).toPandas()
    tokens = TextEncoder(path).encode(docs.select("text").toArrow()["text"].combine_chunks())[0].sum() + docs.count()
    assert found["length"].sum() == tokens
    for _, part in found.sort_values("offset").groupby("sequence_id"):
        ends = part["length"].cumsum()
        assert (part["offset"] == ends - part["length"]).all() and ends.max() <= 128
    assert (found[found["piece"] > 0]["length"] == 128).all()
    assert found["sequence_id"].nunique() <= tokens / 128 * 1.1 + 1
    assert packing.pack(empty, path, 2).count() == 0


def test_archives_round_trip_and_reject_damage(spark):
    body = "<p>" + "made up for the test " * 80
    rows = [(1, "http://a/é b", body), (2, None, body), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (None, "u", body), (2, "v", body)]
    path = shared_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = warc.read_archives(spark, path).collect()
    assert Counter(r["record_type"] for r in found) == {"response": 5, "revisit": 2}
    assert {r["refers_to"] for r in found if r["record_type"] == "revisit"} == {"urn:page:2"}
    assert sorted(r["payload_digest"] for r in found) == sorted(hashlib.sha1((h or "").encode()).hexdigest() for _, _, h in rows)
    record = warc._record({"record_id": "r", "uri": "u", "refers_to": None, "payload": b"text"}, "2020-01-01T00:00:00Z")
    assert warc.parse_record(record)["payload"] == b"text"
    for damaged in (record.replace(b"text", b"TEXT"), record[:-1], record.replace(b"WARC-Date", b"WARC-Data")):
        with pytest.raises(ValueError):
            warc.parse_record(damaged)


def test_near_duplicates_equal_brute_force(docs, empty):
    found = simhash.near_duplicates(docs).collect()
    prints = np.array([r["fingerprint"] for r in found], np.int64).view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    keys = np.array([r["doc_id"] if r["doc_id"] is not None else 10**9 for r in found])
    while (keys != (new := np.where(near, keys, 10**9).min(axis=1))).any():
        keys = new
    assert [r["component"] for r in found] == [k if k < 10**9 else None for k in keys.tolist()]
    assert simhash.keep_one_of_each(docs).count() == len(set(keys.tolist()))
    assert simhash.near_duplicates(empty).count() == 0


def test_large_groups_of_fingerprints_are_split_without_loss(spark):
    random = np.random.default_rng(5)
    flips = np.bitwise_or.reduce(np.uint64(1) << random.integers(0, 63, (300, 2)).astype(np.uint64), axis=1)
    values = np.unique(flips).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 3, group_rows=20).collect()
    parent = {v: v for v in values}

    def root(v, parent=parent):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        assert (a ^ b).bit_count() <= 3
        parent[root(a)] = root(b)
    near = [(a, b) for a in values for b in values if ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    assert all(root(a) == root(b) for a, b in near)


def test_repeated_passages_equal_brute_force(docs, empty):
    rows = docs.select("doc_id", "text").collect()
    words = [WORD.findall(t or "") for _, t in rows]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    want = []
    for (key, _), w in zip(rows, words):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        want.append((str(key), len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    assert sorted((str(r[0]), *r[1:]) for r in phrases.remove_repeated(docs).collect()) == sorted(want)
    assert phrases.remove_repeated(empty).count() == 0


def test_private_data_by_form_and_by_association(spark):
    # addresses and numbers made up for the test
    assert [s[0] for s in privacy.base_spans("a.b@c.de 1.2.3.4 999.1.1.1 card 4111 1111 1111 1111 or +1 (234) 555-0100")] == ["email", "ip", "card", "phone"]
    assert privacy.base_spans("x@y @a.b 4111111111111112 +12") == []
    texts = [f"t{i} u{i} nickname ann@b.com v{i} w{i} and more" for i in range(6)] + [f"and more plain text {i}" for i in range(300)] + [None, "", "the nickname alone"]
    found = privacy.sanitise(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    clean = {r["doc_id"]: r["text"] for r in found.collect()}
    assert len(clean) == len(texts) and clean[306] is None
    assert clean[0] == "t0 u0 [TERM] [EMAIL] v0 w0 and more"
    assert clean[308] == "the [TERM] alone" and clean[10] == texts[10]


def revealed(spark, texts: list) -> set:
    found = privacy.revealing_terms(spark.createDataFrame([(t,) for t in texts], "text string"))
    return {term for row in found.collect() for term in row["terms"]}


def test_copies_do_not_hide_revealing_words(spark):
    # addresses made up for the test
    plain = [f"plain text {i} of many words" for i in range(400)]
    texts = [f"a{i} b{i} nickname ann@b.com c{i} d{i}" for i in range(4)]
    copies = [texts[0]] * 60 + [f"{texts[1]} {' and so on' * 4} {i}" for i in range(60)]
    assert "nickname" in revealed(spark, plain + texts)
    assert "nickname" in revealed(spark, plain + texts + copies)


def test_a_name_beside_several_values_is_revealing(spark):
    # names, addresses and numbers made up for the test
    plain = [f"plain text {i} of many words" for i in range(400)]
    signed = [f"a{i} b{i} regards Kowalczyk ann@b.com +1 (234) 555-0100 10.1.2.3 c{i} d{i}" for i in range(4)]
    assert "kowalczyk" in revealed(spark, plain + signed)


def test_words_beside_a_value_that_occurs_once_are_judged(spark):
    # name and address made up for the test
    plain = [f"plain text {i} of many words" for i in range(400)]
    found = revealed(spark, plain + ["many words regards Kowalczyk ann@b.com plain text"])
    assert "kowalczyk" in found and not found & {"plain", "text", "many", "words"}


def test_every_word_counts_towards_how_rare_a_value_is(spark):
    # address made up for the test; with a seventh fewer words the nickname would tell too little
    texts = [f"a{i} nickname ann@b.com c{i}" for i in range(4)] + [f"x{i} nickname y{i}" for i in range(2)]
    texts += [" ".join(f"word{i}-{j}" for j in range(10)) for i in range(160)]
    found = privacy.revealing_terms(spark.createDataFrame([(t,) for t in texts], "text string"), near_words=1)
    assert "nickname" in {term for row in found.collect() for term in row["terms"]}


def test_ruling_out_common_words_early_changes_no_result(spark, monkeypatch):
    # names and addresses made up for the test
    texts = [f"plain text {i} of many words" for i in range(400)]
    texts += [f"a{i} regards Kowalczyk ann@b.com of many words" for i in range(4)] + ["text regards Nowak eve@b.com plain"]
    found = []
    for one_in in (1, 1 << 62):
        monkeypatch.setattr(privacy, "DRAWN", one_in)
        found.append(revealed(spark, texts))
    assert found[0] == found[1] and "kowalczyk" in found[0]


def test_numbers_short_names_and_distant_neighbours_are_judged(spark):
    # names, numbers and addresses made up for the test
    plain = [f"plain text {i} of many words" for i in range(400)]
    texts = plain + [f"many words client 7731904 Bo {'=' * 300} ann@b.com plain text"]
    assert {"7731904", "bo"} <= revealed(spark, texts)
    found = privacy.sanitise(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert found.where("doc_id = 400").first()["text"] == f"many words [TERM] [TERM] [TERM] {'=' * 300} [EMAIL] plain text"


def test_private_data_in_tables_with_hardly_any_text(spark, empty):
    # addresses made up for the test
    assert privacy.sanitise(empty).count() == 0
    for name in "abcd":
        assert revealed(spark, [f"{name}@b.com"] + [""] * 1000) == set()


def test_mix_meets_targets_and_repeats_itself(docs, empty):
    plan = lambda: mixing.plan_mix(docs, block_words=300, shard_words=900).toPandas()
    one, two = plan(), plan()
    assert len(one) == docs.count()
    key = lambda t: sorted(map(str, zip(t["id"], t["size"], t["shards"].map(list))))
    assert key(one) == key(two)
    one["taken"] = one["size"] * one["shards"].map(len)
    assert (one["shards"].map(len) <= 3).all() and abs(one.groupby("source", dropna=False)["target"].first().sum() - one["size"].sum()) < 1e-6
    for _, source in one.groupby("source", dropna=False):
        gap = abs(source["taken"].sum() - source["target"].iloc[0])
        unused = source[(source["shards"].map(len) < 3) & (source["size"] > 0)]["size"]
        assert gap <= max([1, *unused])
    assert mixing.mix(docs, block_words=300, shard_words=900).columns == docs.columns
    assert mixing.plan_mix(empty).count() == 0 and mixing.mix(empty).count() == 0


def test_mix_does_not_depend_on_the_parts_blocks_are_numbered_in(docs, monkeypatch):
    plan = lambda: sorted(map(str, mixing.plan_mix(docs, block_words=50, shard_words=400).collect()))
    whole = plan()
    monkeypatch.setattr(mixing, "PART_BLOCKS", 2)
    monkeypatch.setattr(mixing, "PART_BITS", 3)
    assert plan() == whole


def test_quota_tree_keeps_every_block(spark):
    quotas = spark.createDataFrame([([5, 0, 7, 1000],)], "quotas array<bigint>")
    rows = mixing.split_quotas(quotas, 5, 1).groupBy("source_no").agg(F.sum("number")).collect()
    assert sorted(map(tuple, rows)) == [(0, 5), (1, 0), (2, 7), (3, 1000)]


def test_vector_search(spark):
    random = np.random.default_rng(2)
    vectors = [v.tolist() for v in random.integers(-50, 50, (600, 8)).astype(float)]
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(600, None, "x"), (601, [float("nan")] * 8, "x"), (602, [None] * 8, "x"), (603, vectors[3], "x"), (None, vectors[1], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    space = np.array(vectors + [vectors[3]])
    ids = np.array([*range(600), 603])
    exact = kdtree.exact_top_k(table, F.col("id") % 60 == 0, 10, shard_rows=150).toPandas()
    near = forest.nearest(table, F.col("id") % 60 == 0, 10, shard_rows=700, share=0.3).toPandas()
    hits = 0
    for query in range(0, 600, 60):
        scores = space @ space[query]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:10]
        mine = exact[exact["query_id"] == query].sort_values("rank")
        assert mine["id"].tolist() == ids[order].tolist() and mine["score"].tolist() == scores[order].tolist()
        hits += len(set(near[near["query_id"] == query]["id"]) & set(ids[order].tolist()))
    assert hits >= 90
    assert kdtree.exact_top_k(table.limit(0), F.lit(True), 3).count() == 0


def test_toxicity_on_held_out_texts(spark):
    random = np.random.default_rng(4)
    plain = lambda: " ".join(random.choice([f"word{i}" for i in range(300)], 40))
    rows = [(i, plain() + (" nastyword, foulword" if i % 6 == 0 else ""), int(i % 6 == 0)) for i in range(600)]  # insults made up for the test
    table = spark.createDataFrame(rows, "name long, text string, toxic int")
    model = toxicity.fit(table, table.where("name < 400"))
    odd = spark.createDataFrame([(1000, None, 0), (1001, "", 0)], table.schema)
    found = table.where("name >= 400").union(odd).withColumn("score", toxicity.toxicity(model, F.col("text"))["score"]).collect()
    assert all((r["score"] >= 0.3) == bool(r["toxic"]) for r in found)
    assert toxicity.fit(table, table.limit(0)).base == 0


def test_documents_that_share_a_key_stay_apart(spark):
    texts = ["one two three four", "five six seven eight", "red green blue black", "north south east west"]
    rows = [(key, text, 1) for key, text in zip([None, None, 7, 7], texts)] + [(7, texts[3], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, name int")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.text for r in kept.collect()) == sorted(texts)


def test_neighbours_at_the_usual_share(spark):
    random = np.random.default_rng(5)
    vectors = random.standard_normal((12_000, 32)) @ random.standard_normal((32, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = forest.nearest(table, F.col("id") % 200 == 0, 20).toPandas()
    hits = 0
    for query, near in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len({*near["id"]} & {*np.argsort(-scores)[:20].tolist()})
    assert hits / (20 * 60) >= 0.9


def test_private_data_beside_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([(1, "write to ann@example.org", ["x"], 5), (2, None, None, 6)], "doc_id long, text string, _terms array<string>, spans int")  # made-up address
    assert sorted(privacy.sanitise(docs).collect()) == [(1, "write to [EMAIL]", ["x"], 5), (2, None, None, 6)]
    assert {r.doc_id: len(r.spans) for r in privacy.find_private(docs).collect()} == {1: 1, 2: 0}
