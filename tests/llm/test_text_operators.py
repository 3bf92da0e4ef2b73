"""The text operators against brute force, exact round trips and held-out accuracy."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from panelspark.llm import (byte_pairs, language, likelihood, main_text, near_copies, packing, quality, search,
                            sharding, token_files)
from panelspark.llm.components import connected_components
from panelspark.llm.tables import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, kept string, a string"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefgh", k=RANDOM.randint(2, 9))) for _ in range(400)]


def sentence(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


def made_up_rows():
    """Made-up documents: nulls, empty and very long texts, copies, odd spacing, clashing columns."""
    texts = [None, "", " \n\t ", "one", "one two three", "Ünï code 12½ ∑∑  double  spaces \n\n end ", "a" * 5000,
             sentence(9000), "x\0y  z", "<|endoftext|> as text", "1234 567"]
    base = sentence(300).split(" ")
    for i in range(12):  # near copies
        texts.append(" ".join(base[:20 * i % 290] + [f"new{i}"] + base[20 * i % 290 + 1:]))
    texts += [sentence(120) for _ in range(20)] + [texts[-1], texts[7]]
    return [(i, t, ["xx", None][i % 2], [None, "s"][i % 2], None, "x", "y", "z") for i, t in enumerate(texts)]


ROWS = made_up_rows()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_frequent_shingles_are_counted_over_all_texts(spark):
    # made-up texts; only some with an odd hash hold the passage, so half of all texts don't show it
    quotes = (F.col("id") % 33 == 0) & (F.pmod(F.xxhash64("id"), F.lit(2)) == 1)
    text = F.concat(F.when(quotes, "one passage that many quote ").otherwise(""),
                    *[F.concat(F.lit(f"w{i}x"), "id", F.lit(" ")) for i in range(6)])
    texts = spark.range(0, 6000, 1, 3).select(F.col("id").alias("doc_id"), text.alias("text"))
    found = near_copies.frequent_shingles(texts, 6000)
    assert found.tolist() == near_copies.shingle_sets(["one passage that many quote"])[0].tolist()


def test_frequent_shingles_are_counted_exactly(spark):
    # made-up texts; three passages in so many of the last documents, of which over 120 are many
    held = {"first passage that some quote": 121, "second passage that some quote": 120, "third passage that some quote": 100}
    quotes = [F.when(F.col("id") >= 12000 - n, F.lit(f"{p} ")).otherwise("") for p, n in held.items()]
    own = [F.concat(F.lit(f"w{i}x"), "id", F.lit(" ")) for i in range(6)]
    texts = spark.range(0, 12000, 1, 1).select(F.col("id").alias("doc_id"), F.concat(*own[:5], quotes[0], own[5], quotes[1],
                                                                                   own[0], quotes[2]).alias("text"))
    found = near_copies.frequent_shingles(texts, 12000)
    assert found.tolist() == near_copies.shingle_sets(["first passage that some quote"])[0].tolist()


def test_rare_shingles_crowd_no_cell_however_few_texts_a_task_has(spark):
    text = F.concat(*[F.concat(F.lit(f"w{i}x"), "id", F.lit(" ")) for i in range(9)])  # made up for the test
    texts = spark.range(0, 3000, 1, 40).select(F.col("id").alias("doc_id"), text.alias("text"))
    assert not near_copies.crowded_cells(texts, 30).any()
    quoting = texts.withColumn("text", F.lit("one passage that many quote"))
    assert near_copies.crowded_cells(quoting, 2999).sum() == 1 and not near_copies.crowded_cells(quoting, 3000).any()


def test_hashing_many_texts_takes_little_room():
    texts = [f"{i} " + "some made-up words of a text " * 70 for i in range(950)]  # 1.9 million characters
    tracemalloc.start()
    found = [s for _, sets in near_copies._sets(iter([pd.DataFrame({"text": texts})])) for s in sets]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == len(texts) and most < 30e6


def test_near_copies_equal_all_pairs(docs, empty):
    sets = {r[0]: shingles(r[1]) for r in ROWS}
    group = {i: i for i in sets}
    for _ in sets:  # the smallest id spreads along the links
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.near_copy_groups(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}
    assert near_copies.near_copy_groups(empty).count() == 0


def test_similar_sets_share_a_signature():
    random_sets = np.random.default_rng(2)
    for size in [1, 2, 3, 4, 5, 8, 13, 30, 60, 200, 900] * 8:
        a = np.unique(random_sets.integers(0, 1 << 64, size, dtype=np.uint64))
        extra = random_sets.integers(0, size // 3 + 1)
        drop = max((size + extra - near_copies.PERCENT * (size + extra) // 100) - extra - 1, 0)
        b = np.unique(np.concatenate([a[random_sets.permutation(len(a))[drop:]],
                                      random_sets.integers(0, 1 << 64, extra, dtype=np.uint64)]))
        if near_copies.linked(a, b):
            for frequent in (a[:0], np.sort(a[::2]), a):
                assert np.isin(near_copies.signatures(a, frequent), near_copies.signatures(b, frequent)).any()


def test_components_of_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(101, 100), (102, 101)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100, 102: 100}


def test_packing(docs, empty):
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    found = packing.pack_documents(docs, vocabulary).toPandas()
    for doc_id, text, *_ in ROWS:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        mine = found[found["doc_id"] == doc_id].sort_values("piece")
        assert mine["length"].sum() == len(ids) and (mine["length"].iloc[1:] == 2048).all()
        for r in mine.itertuples():
            assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
    ordered = found.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"] == ordered["offset"]).all()
    assert found.groupby("sequence_id")["length"].sum().max() <= 2048
    lengths = dict(Counter(found["length"].tolist()))
    assert packing.fewest_possible(lengths, 2048) <= found["sequence_id"].nunique() \
        <= packing.sequences(packing.best_fit(lengths, 2048))
    assert packing.pack_documents(empty, vocabulary).count() == 0


def fewest(items, capacity):
    best = len(items)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(items):
            best = len(bins)
            return
        for j in range(len(bins)):
            if bins[j] >= items[i]:
                place(i + 1, bins[:j] + [bins[j] - items[i]] + bins[j + 1:])
        place(i + 1, [*bins, capacity - items[i]])

    place(0, [])
    return best


def test_bin_completion_is_optimal_on_small_problems():
    for _ in range(150):
        capacity = RANDOM.choice([10, 20, 50])
        items = sorted((RANDOM.randint(capacity // 8 or 1, capacity * 2 // 3) for _ in range(RANDOM.randint(1, 9))),
                       reverse=True)
        plan = packing.pack_counts(dict(Counter(items)), capacity)
        assert Counter(s for f, n in plan for s in f * n) == Counter(items)
        assert packing.sequences(plan) == fewest(items, capacity) and all(sum(f) <= capacity for f, _ in plan)


def test_sharding(docs, empty):
    found = sharding.shard_by_bytes(docs, 5).toPandas()
    sizes = {i: len((t or "").encode()) + 8 for i, t, *_ in ROWS}
    assert dict(zip(found["doc_id"], found["size"])) == sizes
    slots = found.groupby("shard")["slot"].agg(["min", "max", "count", "nunique"])
    assert ((slots["min"] == 0) & (slots["max"] + 1 == slots["count"]) & (slots["nunique"] == slots["count"])).all()
    by_text = {}
    for doc_id, text, *_ in ROWS:
        by_text.setdefault(text or "", set()).add(int(found.loc[found["doc_id"] == doc_id, "shard"].iloc[0]))
    assert all(len(s) == 1 for s in by_text.values())
    assert sharding.shard_by_bytes(empty).count() == 0


def test_smallest_capacity_equals_trying_all():
    for _ in range(50):
        sizes = [RANDOM.randint(1, 30) for _ in range(RANDOM.randint(1, 12))]
        cuts = [0, *sharding.cut_points(sizes, 3), len(sizes)]
        every = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:]))
                    for a in range(len(sizes) + 1) for b in range(a, len(sizes) + 1))
        assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == every == sharding.smallest_capacity(sizes, 3)


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    vocabulary = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    token_files.write_token_files(docs, vocabulary, f"{tmp_path}/a")
    start = 0
    for r in token_files.read_token_files(spark, f"{tmp_path}/a").orderBy("doc_id").collect():
        ids = np.frombuffer(r["ids"], dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(ROWS[r["doc_id"]][1] or "", add_special_tokens=False).ids, 1]
        assert r["start"] == start
        start += len(ids)
    token_files.write_token_files(empty, vocabulary, f"{tmp_path}/b")
    assert token_files.read_token_files(spark, f"{tmp_path}/b").count() == 0


def test_byte_pairs_round_trip(spark, docs, empty):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    bpe = tiktoken.Encoding("test", pat_str=byte_pairs.WORDS.pattern, mergeable_ranks=byte_pairs.token_bytes(ranks),
                            special_tokens={})
    found = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, ranks), ranks).collect()
    texts = {r[0]: r[1] or "" for r in ROWS}
    assert len(found) == len(texts)
    for r in found:
        assert np.frombuffer(r["ids"], dtype="<u4").tolist() == bpe.encode_ordinary(texts[r["doc_id"]])
        assert hashlib.sha256(r["decoded"]).digest() == hashlib.sha256(texts[r["doc_id"]].encode()).digest()
    assert byte_pairs.encode_documents(empty, ranks).count() == 0


def test_search_equals_brute_force(spark):
    values = np.random.default_rng(1).normal(0, 0.2, (300, 12))
    values[200:260] = values[3]  # ties
    table = [(i, v.tolist()) for i, v in enumerate(values)]
    table += [(400, None), (401, [None] * 12), (402, [float("nan")] * 12), (403, []), (None, [1.0]), (5, table[5][1])]
    vectors = search.whole_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>"))
    codes = np.floor(values * 64).astype(int)
    found = search.top_k(vectors, F.col("vec_id") % 20 == 0, 7).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 300, 20):
        scores = codes @ codes[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)).tolist() if i != q][:7]
        expected += [(q, n + 1, i, int(scores[i])) for n, i in enumerate(order)]
    assert [tuple(r) for r in found] == expected


def test_main_text(spark):
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><li>Home<li>News</nav>"
            "<div class='cookie-notice'>We use cookies, really, a lot of them, everywhere.</div>"
            "<article><h1>Head &amp; line</h1><p>First  part,\nwith <b>bold</b>.<br><p>Second&nbsp;part."
            "<section class=comments><p>Nice, very nice!</section></article><aside>Also read</aside></body></html>")
    plain = "<div><a>Menu</a></div><div id=content><p>Long text, with marks, and more. <p>And an end.</div>"
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", plain), (5, "u", "<p")],
                                  "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    assert found == {1: "Head & line\n\nFirst part, with bold.\n\nSecond part.", 2: "", 3: "",
                     4: "Long text, with marks, and more.\n\nAnd an end.", 5: found[5]}


def test_main_text_keeps_all_parts_of_an_unmarked_article():
    part = "Some text of the article, with marks, and with more words than any menu has."
    inner = (f"<h1>Title</h1><p>{part}</p>" * 10 + f"<blockquote>{part}</blockquote><ul><li>One<li>Two</ul>"
             f"<section id=end><h2>End</h2><p>{part}</p></section><table><tr><td>3<td>4</table>")
    page = (f"<body><div><ul><li><a href=a>Home</a><li><a href=b>News</a></ul></div><div id=content>{inner}</div>"
            "<div>Imprint</div></body>")
    expected = ["Title", part] * 10 + [part, "One", "Two", "End", part, "3", "4"]
    assert main_text.main_text(page).split("\n\n") == expected
    top = f"<body><ul><li><a href=a>Home</a><li><a href=b>News</a></ul>{inner}</body>"
    assert main_text.main_text(top).split("\n\n") == expected


@pytest.mark.parametrize("start", [
    "div class='content no-sidebar'", "main class='has-sidebar'", "article class='post comments-open'",
    "div class='sidebar-right'", "article class='social'"])
def test_main_text_of_articles_named_after_other_parts(start):
    text = "The text of the article, with marks, and long enough."
    page = (f"<body><div class='site-header'>A name, and a motto.</div><{start}><h1>Title</h1><p>{text}</p>"
            f"<div class='comments-area'><p>{text * 3}</p></div></{start.split()[0]}></body>")
    assert main_text.main_text(page) == f"Title\n\n{text}"


def test_quality_rules(spark, empty):
    banner = "subscribe to our letter and read all about it every single day of the week"
    table = [(i, "\n".join([banner] * (i % 3 == 0) * 8 + [sentence(60)]), "host") for i in range(60)]
    table += [(100 + i, sentence(300) if not i else None, "host") for i in range(2)]
    copied = sentence(200)
    table += [(200 + i, copied + f"\nend{i} {sentence(4)}", "host") for i in range(40)]
    docs = spark.createDataFrame(table, "doc_id long, text string, source string")
    verdict, common = quality.judge_documents(docs)
    assert [r["line"] for r in common.collect()] == [quality.line_hash(banner)]
    found = {r["doc_id"]: r["kept"] for r in verdict.collect()}
    assert found == {i: i % 3 > 0 for i in range(60)} | {100: True, 101: False} | {200 + i: True for i in range(40)}
    assert quality.without_common_lines(docs).count() == sum(found.values())
    assert quality.judge_documents(empty)[0].count() == 0


def test_common_lines_of_a_large_source_with_few_words(spark):
    words = [f"vocabulary{i}" for i in range(12)]
    banner = "all rights reserved by the publisher"
    table = [(i, "\n".join([banner] * (i % 2) + [" ".join(RANDOM.choices(words, k=60))]), "host") for i in range(400)]
    _, common = quality.judge_documents(spark.createDataFrame(table, "doc_id long, text string, source string"))
    assert [r["line"] for r in common.collect()] == [quality.line_hash(banner)]


def test_languages_on_held_out_documents(spark, data_dir, docs, empty):
    folder = os.path.join(data_dir, "sf0.01")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held_out = language.held_out_languages(spark, folder).where("held_out").join(known, "doc_id")
    right, every = held_out.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count(F.lit(1))).first()
    assert right > 0.97 * every
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, F.lit(True)).collect()}
    assert found[0] == found[1] == found[10] == language.UNKNOWN and found[3] == "xx"
    assert language.identify_languages(empty, F.lit(True)).count() == 0


def test_corpus_without_language_labels_keeps_its_texts(spark):
    table = [(1, "some words", None), (2, "12 34", None), (3, None, None), (4, "mots", None)]
    docs = spark.createDataFrame(table, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 4}


def test_corpus_keeps_texts_without_an_id_of_their_own(spark):
    a, b, c, d = (sentence(80) for _ in range(4))
    table = [(None, a, "xx", "s"), (1, b, "xx", "s"), (1, c, "xx", "s"), (2, c, "xx", "s"), (None, b, "xx", "s"),
             (1, b, "xx", "s"), (4, d + " end", "xx", "s"), (3, d, "xx", "s")]
    docs = spark.createDataFrame(table, "doc_id long, text string, lang string, source string")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
    assert sorted((r["text"], r["doc_id"]) for r in docs.collect()) == sorted([(a, None), (b, 1), (c, 1), (d, 3)])


def test_likelihood_prefers_the_order_it_has_seen(spark, docs, empty):
    table = [(i, " red green blue" * 150) for i in range(60)] + [(100, " red blue green" * 150), (101, None)]
    found = {r["doc_id"]: r for r in likelihood.pseudo_likelihood(
        spark.createDataFrame(table, "doc_id long, text string")).collect()}
    assert found[0]["per_word"] > found[100]["per_word"]
    assert found[101]["n_words"] == 0 and found[101]["log_likelihood"] == 0 and found[101]["per_word"] is None
    assert likelihood.pseudo_likelihood(docs).count() == len(ROWS)
    assert likelihood.pseudo_likelihood(empty).count() == 0
