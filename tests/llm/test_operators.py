"""Training-data operators against brute force, exact round trips and defined results for odd rows.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from postlens.llm import (cover_tree, html_text, licenses, mixing, packing, quality, recurrent, sharding, text_dedup, toxicity,
                          vector_dedup, vector_search)

SCHEMA = "doc_id long, text string, source string, id string, size string, draw string, label string"
WORDS = [f"w{i}" for i in range(300)]
rng = random.Random(5)


def prose(n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def rows_of(texts):
    """Documents with extra columns whose names the operators use inside."""
    return [(i, text, f"s{i % 4}" if i % 9 else None, "x", "y", "z", "l") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    base = prose(120)
    near = [" ".join(w if j != 10 * i else "new" for j, w in enumerate(base.split())) for i in range(8)]
    return [None, "", " \n\t", "one", "One", *near, *[base] * 5, *(prose(rng.randint(1, 80)) for _ in range(60)), prose(9000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(rows_of(texts), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def components(nodes, linked):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        low, high = sorted((top(a), top(b)))
        parent[high] = low
    return {n: top(n) for n in nodes}


@pytest.mark.parametrize("length", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, texts, length):
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j:j + length]) for j in range(max(1, len(words) - length + 1))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components(sets, links)
    got = {r.doc_id: r for r in text_dedup.near_duplicates(docs, shingle_words=length).collect()}
    assert {i: r.component_id for i, r in got.items()} == expected
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_the_corpus_keeps_documents_that_differ_in_every_twentieth_word(spark):
    words = [f"w{i}" for i in range(120)]
    other = ["new" if i % 20 == 10 else w for i, w in enumerate(words)]
    once = ["new" if i == 10 else w for i, w in enumerate(words)]
    df = spark.createDataFrame(rows_of([" ".join(w) for w in (words, other, once)]), SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, df, "").collect()) == [0, 1]


def test_a_chain_of_near_duplicates_within_one_hub_group_is_found(spark, monkeypatch):
    monkeypatch.setattr(text_dedup, "MOST_LISTED", 4)
    monkeypatch.setattr(text_dedup, "BLOCK_DOCUMENTS", 8)
    words = prose(200).split()
    chain = [" ".join(f"n{i}" if i < 6 * step else w for i, w in enumerate(words)) for step in range(20)]
    df = spark.createDataFrame(rows_of(chain), SCHEMA)
    assert {r.component_id for r in text_dedup.near_duplicates(df).collect()} == {0}


def test_vectors_equal_all_pairs(spark):
    random_ = np.random.default_rng(1)
    centers = random_.normal(size=(6, 16))
    vectors = [list(map(float, centers[i % 6] + random_.normal(scale=0.07, size=16))) for i in range(150)]
    vectors += [vectors[0]] * 4 + [[2 * x for x in vectors[1]], None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15]
    df = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    good = {i: np.array(v) / np.linalg.norm(v) for i, v in enumerate(vectors[:-4])}
    links = [(a, b) for a in good for b in good if a < b and good[a] @ good[b] >= 0.95]
    expected, count = components(range(len(vectors)), links), Counter(n for pair in links for n in pair)
    got = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(df).collect()}
    assert {i: (r.n_links, r.component_id) for i, r in got.items()} == {i: (count[i], c) for i, c in expected.items()}
    assert vector_dedup.near_duplicate_vectors(df.limit(0)).count() == 0


def test_single_precision_vectors_stay_so_and_group_as_their_doubles_do(spark):
    random_ = np.random.default_rng(6)
    centers = random_.normal(size=(5, 8))
    vectors = [[float(x) for x in (centers[i % 5] + random_.normal(scale=0.1, size=8)).astype(np.float32)] for i in range(80)]
    vectors += [vectors[3], [0.0, 1.0] * 4, [-0.0, 1.0] * 4, None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7]
    single = spark.createDataFrame([*enumerate(vectors), (None, vectors[0]), (7, vectors[7])], "vec_id long, embedding array<float>")
    found = [sorted(map(repr, vector_dedup.near_duplicate_vectors(df).collect()))
             for df in (single, single.select("vec_id", single.embedding.cast("array<double>").alias("embedding")))]
    assert found[0] == found[1] and len(found[0]) == len(vectors) + 2
    classes = single.selectExpr("vec_id AS id", "1L AS copies", "embedding AS vector").limit(9)
    assert vector_dedup.in_cells(classes, vector_dedup.unit(centers)).schema["vector"].dataType.simpleString() == "array<float>"


@pytest.mark.parametrize("chunks", [1, 2])
def test_vector_chains_hold_together_across_tiles(monkeypatch, chunks):
    monkeypatch.setattr(cover_tree, "TILE", 4)
    monkeypatch.setattr(cover_tree, "LEAF_POINTS", 8)
    random_ = np.random.default_rng(4)
    axes = np.eye(16)
    chain = np.array([np.cos(t) * axes[i] + np.sin(t) * axes[i + 1] for i in range(15) for t in np.radians(range(0, 90, 15))])
    order = random_.permutation(len(chain))
    chain, first = chain[order], order % chunks == 0
    linked = (chain @ chain.T >= 0.95) & ~np.eye(len(chain), dtype=bool) & ((first[:, None] != first) | (chunks == 1))
    rows = pa.table({"id": np.arange(len(chain)), "copies": np.ones(len(chain), np.int64), "is_first": first, "vector": list(chain)})
    found = vector_dedup.join_chunks(0.95)(rows).to_pydict()
    counts = Counter()
    for i, links in zip(found["id"], found["links"]):
        counts[i] += links
    assert [counts[i] for i in range(len(chain))] == linked.sum(1).tolist()
    assert components(range(len(chain)), zip(found["id"], found["least"])) == components(range(len(chain)), np.argwhere(linked).tolist())


def test_search_equals_scoring_every_row(spark):
    random_ = np.random.default_rng(2)
    vectors = [list(map(float, v)) for v in random_.normal(scale=0.2, size=(200, 12))]
    vectors[7] = vectors[8] = vectors[9]
    df = spark.createDataFrame([*enumerate(vectors), (500, None), (501, [float("inf")] * 12)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_k(df.where("vec_id < 10"), df).collect()}
    whole = np.floor(256 * np.array(vectors)).astype(int)
    for query in range(10):
        order = sorted((-int(whole[query] @ whole[i]), i) for i in range(200) if i != query)[:5]
        assert [got[query, k + 1] for k in range(5)] == [(i, -s) for s, i in order]
    assert vector_search.top_k(df.where("vec_id < 0"), df).count() == 0


def smallest_capacity(sizes, shards):
    for capacity in range(max(sizes), sum(sizes) + 1):
        used, room = 1, capacity
        for size in sizes:
            if size > room:
                used, room = used + 1, capacity
            room -= size
        if used <= shards:
            return capacity


@pytest.mark.parametrize("bits", [2, 14])
def test_shards_have_the_smallest_capacity(docs, no_docs, texts, bits):
    rows = sharding.assign_shards(docs, shards=5, bits=bits, more_bits=3).collect()
    groups = defaultdict(int)
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        groups[r.text_key] += r["size"]
    assert len({(r.text_key, r.shard) for r in rows}) == len(groups)
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by_shard.values())
    alone = sharding.oversized(sorted(groups.values(), reverse=True), sum(groups.values()), 5)
    large = sorted(groups, key=lambda k: -groups[k])[:alone]
    rest = [groups[k] for k in sorted(groups) if k not in large]
    assert max(sum(r["size"] for r in own) for s, own in by_shard.items() if s >= alone) == smallest_capacity(rest, 5 - alone)
    assert sharding.assign_shards(no_docs).count() == 0


def test_mix_reaches_capped_targets(docs, no_docs, texts):
    rows = mixing.mix(docs, mixing.weights_in_order(docs)).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, mixing.mix(docs, mixing.weights_in_order(docs)).collect()))
    taken, sizes = Counter(), Counter()
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").split()) and 0 <= r.taken <= 3 * r["size"] and r.copies <= 3
        taken[r.source] += r.taken
        sizes[r.source] += r["size"]
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights, total = {s: i % 3 + 1 for i, s in enumerate(order)}, sum(sizes.values())
    low, high = 0.0, 3.0 * total
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(3 * sizes[s], level * weights[s]) for s in order) < total else (low, level)
    assert all(abs(taken[s] - min(3 * sizes[s], high * weights[s])) <= 1 for s in order)
    assert mixing.mix(no_docs, mixing.weights_in_order(no_docs)).count() == 0
    mixed = mixing.mixed_documents(docs, mixing.weights_in_order(docs))
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)


def test_license_places_and_suppression(spark):
    found = {r.doc_id: r for r in licenses.scan(spark.createDataFrame([
        (0, "Licensed under CC BY-NC 4.0. All rights\nreserved"), (1, "cc by cc by, ccby CC--BY"), (2, None), (3, " .. "),
        (4, "GNU General Public License v3"), (5, "Acción y nada más, licencia"), (6, "MIT License")],
        "doc_id long, text string")).collect()}
    labels = {i: sorted({d.label for d in r.detections or []}) for i, r in found.items()}
    assert "cc-by-nc-4.0" in labels[0] and "cc-by" not in labels[0] and "cc-by-nc" not in labels[0]
    assert labels[4] == ["gpl-3.0"] and labels[6] == ["mit"]
    assert {i: r.n_words for i, r in found.items()} == {0: 10, 1: 7, 2: 0, 3: 0, 4: 5, 5: 5, 6: 2}
    places = {p.label: p.places for p in found[1].phrases}
    assert places["cc-by"] == [0, 2, 5]
    assert {p.label: p.places for p in found[0].phrases}["reserved"] == [7]


def test_wrapped_and_indented_notices_are_found(spark):
    notices = {
        "mpl-2.0": "Mozilla Public\nLicense, version\r\n    2.0", "lgpl": "Lesser  General\n\tPublic License", "agpl": "Affero\nGeneral Public License",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any\n      purpose with or without\nfee",
        "mit": "Permission is\n  hereby granted, free of\ncharge", "public-domain": "in the public\ndomain",
        "cc-by-sa-4.0": "Creative\u00a0Commons Attribution-Share\nAlike 4.0", "gpl": "General\nPublic  License"}
    df = spark.createDataFrame([(i, f"Söme\n words {text}\n") for i, text in enumerate(notices.values())], "doc_id long, text string")
    found = {r.doc_id: [(d.label, d.start, d.end) for d in r.detections or []] for r in licenses.scan(df).collect()}
    assert found == {i: [(label, 12, 12 + len(text))] for i, (label, text) in enumerate(notices.items())}


def test_packed_ids_are_those_of_the_tokenizer(docs, no_docs, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.packed(docs, with_ids=True).collect()
    whole, places = defaultdict(dict), defaultdict(list)
    for r in rows:
        whole[r.doc_id][r.piece] = r.ids
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [x for _, piece in sorted(whole[i].items()) for x in piece]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for own in places.values():
        ends = np.cumsum([0] + [length for _, length in sorted(own)])
        assert [offset for offset, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= 4096
    assert packing.packed(no_docs).count() == 0


def test_filling_swaps_for_two():
    plan = packing.plan({60: 1, 25: 1, 20: 1, 19: 1, 21: 1}, 100)
    assert len({row[4] for row in plan}) == 2
    assert sum(row[2] - row[1] for row in plan) == 5


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title><script>x('</p>')</script></head><body><nav>menu</nav><div class=\"ad\">buy</div>"
            "<article><h1>Head &amp; tail</h1><p>a  <b>b</b>\n c<p>d<br>e<div class='comments'>no</div></article><footer>f</footer>")
    html = [page, page.replace("<p>d<br>e", ""), None, "", "plain &lt; text", "<p>open", "<article><p>x</p></article><article>y</article>"]
    df = spark.createDataFrame([(i, "http://h.example/1" if i % 2 else None, h) for i, h in enumerate(html)],
                               "page_id long, url string, html string")
    got = {r.page_id: r.main_text for r in html_text.with_main_text(df).collect()}
    assert got == {0: "Head & tail\na b c\nd e", 1: "Head & tail\na b c", 2: "", 3: "", 4: "plain < text", 5: "open", 6: "x"}
    assert html_text.with_main_text(df.limit(0)).count() == 0


@pytest.mark.parametrize("page, expected", [
    ('<body><div class="layout has-sidebar"><article><p>a b</p></article></div></body>', "a b"),
    ('<body><div class="sidebar"><article><p>a b</p></article></div></body>', "a b"),
    ("<title>A long name of the page</title><body><form><div><p>a b</p><p>c</p></div></form></body>", "a b\nc"),
    ('<article><p>a b c d e f</p><p class="related-work">g</p><p id="share-price">h</p><p class="x related">i</p></article>', "a b c d e f\ng\nh"),
    ("<body><form>find</form><p>a b c d</p><nav>menu</nav></body>", "a b c d"),
])
def test_elements_around_the_text_are_not_skipped(page, expected):
    assert html_text.main_text(page, None) == expected


def test_texts_that_a_host_repeats_are_no_main_text(spark):
    stories = [[prose(12) for _ in range(n)] for n in (1, 3, 2, 1500)]
    page = "<body><div>Home</div><div>News</div><div><p>{}</p></div><div>We use biscuits</div></body>"
    html = [page.format("</p><p>".join(story)) for story in stories]
    rows = [(i, f"http://h.example/{i}", h) for i, h in enumerate(html)]
    rows += [(10, "http://copies.example/1", html[0]), (11, "http://copies.example/2", html[0]),
             (12, "http://near.example/1", html[1]), (13, "http://near.example/2", html[1].replace("</body>", "<p>7</p></body>"))]
    got = {r.page_id: r.main_text for r in html_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(4)] == ["\n".join(story) for story in stories]
    assert got[10] == got[11] == "\n".join(["Home", "News", *stories[0], "We use biscuits"])
    assert stories[1][0] in got[12] and stories[1][0] in got[13]


def test_quality_on_held_out_documents(spark):
    texts = [prose(40) if i % 3 else " ".join([rng.choice(WORDS)] * 40) for i in range(300)] + [None, ""]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.train(docs, labels)).collect()
    right = [(r.quality_score >= 0.3) == bool(r.doc_id % 3) for r in scored if r.doc_id < 300 and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert len(right) > 30 and np.mean(right) > 0.95
    flat = quality.train(docs, labels.limit(0))
    assert all(0 <= r.quality_score <= 1 for r in quality.score_quality(docs, flat).collect())


def test_toxicity_finds_planted_words_anywhere(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAINING_STEPS", 60)
    texts = []
    for i in range(240):
        words = prose(60 if i else 3000).split()
        if i % 4 == 0:
            for _ in range(4):
                words.insert(len(words) - rng.randint(1, 50), rng.choice(["vile", "foul"]))
        texts.append(" ".join(words))
    docs = spark.createDataFrame(rows_of([*texts, None, ""]), SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1, 240)], "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity_score for r in toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()}
    assert scores[0] >= 0.3 and scores[240] == scores[241] == 0
    held_out = [i for i in range(240) if zlib.crc32(str(i).encode()) % 4 == 2]
    assert np.mean([(scores[i] >= 0.3) == (i % 4 == 0) for i in held_out]) > 0.9


def test_network_gradients():
    network = recurrent.WindowNetwork([12, 9])
    network.weights = {name: value.astype(float) for name, value in network.weights.items()}
    random_ = np.random.default_rng(3)
    rows, labels = random_.integers(1, 9, (2, 4, 6)), np.array([0.0, 1, 1, 0])
    rows[:, 1, 3:] = 0

    def loss():
        chance = recurrent.chance(network.logits(rows).astype(float))
        return -np.mean(labels * np.log(chance) + (1 - labels) * np.log(1 - chance))

    for name, gradient in network.gradients(rows, labels).items():
        weight = network.weights[name]
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept = weight[at]
        weight[at] = kept + 0.01
        high = loss()
        weight[at] = kept - 0.01
        assert abs((high - loss()) / 0.02 - gradient[at]) < 1e-3
        weight[at] = kept
