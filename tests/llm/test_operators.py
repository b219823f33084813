"""Every operator against a brute-force version on small tables made up for the tests, odd rows included."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesstar.llm import (
    language_model, mixing, near_copies, near_vectors, nearest, packing, repeated_passages, suffixes, toxicity, url_filter,
)

COLUMNS = "doc_id long, text string, source string, kept string, _extra int"
LAST = 2**63 - 1


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, shared passages, repeated rows, nulls, empty and very long texts."""
    chance = random.Random(3)
    words = ["".join(chance.choices("abcdeé", k=chance.randint(1, 6))) for _ in range(400)]
    text = lambda n: " ".join(chance.choice(words) for _ in range(n))
    passage, base = text(70), text(120)
    near = base.split()
    near[60] = "Changed"
    texts = [base, base, " ".join(near), text(30) + "\n" + passage + " " + text(20), passage + "\t" + text(90), passage, None, "", " \n ",
             "one", "One two", "a" * 900, text(60_000),
             "".join(c.upper() if c.isascii() else c for c in base)]
    out = [(10 + i, t, "xyz"[i % 3], "clash", i) for i, t in enumerate(texts)]
    return [*out, out[3], (None, passage, None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


def test_packing_places_every_token_once(spark, docs, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path).collect()
    for doc_id, text, *_ in rows[:12]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted({(p.start, p.length, p.ids_crc32) for p in pieces if p.doc_id == doc_id})
        assert [(s, n, zlib.crc32(ids[s:s + n].tobytes())) for s, n, _ in own] == own and sum(n for _, n, _ in own) == len(ids)
    for sequence in {p.sequence_id for p in pieces}:
        end = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= 4096
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_packed_pieces_carry_their_token_ids(spark, docs, rows):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = corpus_pipeline.pack(spark, docs, "").collect()
    for doc_id, text, *_ in rows[:12]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = [p for p in pieces if p.doc_id == doc_id]
        assert own and all(p.ids == ids[p.start:p.start + p.length] for p in own)


def test_windows_are_filled_to_the_brim():
    counts = {int(n): int(c) for n, c in Counter(np.random.default_rng(1).integers(1, 900, 5000).tolist()).items()}
    plan = packing.plan_windows(counts, 1000)
    used = Counter()
    for times, filling in plan:
        used.update({n: k * times for n, k in filling.items()})
    assert used == counts
    assert sum(t for t, _ in plan) <= sum(n * c for n, c in counts.items()) / 1000 * 1.005 + 1


def test_toxicity_finds_words_stems_misspellings_and_spares_quotations():
    matcher = toxicity.Matcher([("grump", True), ("villain", False)])
    found = lambda text: [int(m) for m in matcher.hits(text)[1]]
    assert sorted(found("grumpy villain, vilain villlain vollain")) == [0, 2, 3, 3, 3]
    assert found("grum villa vln") == [] and found("") == []
    model = toxicity.ToxicityModel(matcher, np.array([0.9, 0, 0.9, 0.8]), 0.01)
    assert model.score("you villain") > 0.8 > 0.3 > model.score('he said "villain" again') > model.score(None)


def test_toxicity_learns_from_labels(spark):
    chance = random.Random(5)
    text = lambda bad: " ".join(chance.choices("abcdefghijklm", k=30) + ["gribble"] * bad + chance.choices("nopqrstuvw", k=9))
    table = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(200)] + [(None, 1), ("x", None)]
    model = toxicity.fit(spark.createDataFrame(table, "text string, toxic int"))
    assert ("gribble", False) in model.matcher.lexicon
    assert model.score("a gribble b") >= 0.3 > model.score("a b c")
    assert toxicity.fit(spark.createDataFrame([], "text string, toxic int")).score("a") < 0.3


def test_words_with_a_learned_stem_are_found_misspelled(spark):
    matcher = toxicity.Matcher([("grump", True), ("grump", False), ("grumpy", False)])
    assert sorted(matcher.hits("grumpiest grump grumpy grimp gumpy grunpy trumpet")[1].tolist()) == [0, 0, 0, 3, 5, 5]
    chance = random.Random(5)
    text = lambda i: " ".join(chance.choices("abcdefghijklm", k=30) + ["gribble" + ["r", "d", "s"][i // 4 % 3]] * (i % 4 == 0) + chance.choices("nopqrstuvw", k=9))
    model = toxicity.fit(spark.createDataFrame([(text(i), int(i % 4 == 0)) for i in range(200)], "text string, toxic int"))
    assert any(stem for _, stem in model.matcher.lexicon)
    assert model.score("a grubbler b") >= 0.3 > model.score("a b c")


def test_an_ordinary_word_spares_only_its_own_spelling(spark):
    chance = random.Random(5)
    text = lambda word: " ".join(chance.choices("abcdefghijklm", k=30) + [word] + chance.choices("nopqrstuvw", k=9))
    table = [(text("gribble" if i % 4 == 0 else "dribble" if i == 1 else "x"), int(i % 4 == 0)) for i in range(200)]
    model = toxicity.fit(spark.createDataFrame(table, "text string, toxic int"))
    assert model.score("a gribbel gribbl b") >= 0.3 > model.score("a dribble b")


def test_repeated_passages(docs, rows):
    order = lambda i: LAST if i is None else i
    first: dict = {}
    words = [(order(r[0]), (r[1] or "").encode().split()) for r in rows]
    for i, w in words:
        for k in range(len(w) - 49):
            first[tuple(w[k:k + 50])] = min(i, first.get(tuple(w[k:k + 50]), i))
    expected = []
    for i, w in words:
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for j in range(50)}
        expected.append((i, len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    found = repeated_passages.remove_repeated_passages(docs)
    assert "_extra" in found.columns
    assert sorted((order(r.doc_id), r.n_removed, r.kept) for r in found.collect()) == sorted(expected)
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_repeated_strings(docs, rows):
    order = lambda i: LAST if i is None else i
    marks = {(order(r.doc_id), r.text): r.mark for r in docs.select("doc_id", "text", F.xxhash64("text").alias("mark")).collect()}
    seen, expected = set(), {}
    for i, text in sorted(marks, key=lambda k: (k[0], marks[k])):
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k:k + 100])
        expected[i, text] = (len(gone), sum(k - 1 not in gone for k in gone), bytes(b for k, b in enumerate(data) if k not in gone))
    found = suffixes.remove_repeated_strings(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_removed, r.n_spans, bytes(r.kept)) == expected[order(r.doc_id), r.text]
    assert suffixes.remove_repeated_strings(docs.limit(0)).count() == 0


def test_multikey_sort_orders_like_bytes():
    import pyarrow as pa
    chance = random.Random(2)
    values = [bytes(chance.choices(b"ab", k=chance.randint(0, 30))) for _ in range(3000)]
    order, same = suffixes.multikey_sort(suffixes.byte_keys(pa.array(values, pa.binary())), (np.arange(3000),))
    assert [values[i] for i in order] == sorted(values)
    assert same.tolist() == [False] + [values[a] == values[b] for a, b in zip(order, order[1:])]


def test_near_copies(docs, rows):
    found = near_copies.group_near_copies(docs)
    groups = {r.doc_id: r.component_id for r in found.collect() if r.doc_id is not None}
    assert {i for i, c in groups.items() if c == 10} == {10, 11, 12, 23}  # copies, one changed word, other case
    assert groups[15] == 15 and groups[16] == 16 and groups[17] == 17  # a passage within others; null; empty
    assert found.where("text IS NULL").agg(F.max("n_shingles")).first()[0] == 0
    assert near_copies.group_near_copies(docs.limit(0)).count() == 0


def test_near_copies_equal_brute_force(spark):
    """Families of texts with more and more changed words, and texts chained by sentences that a few of them share."""
    chance = random.Random(8)
    word = lambda: "".join(chance.choices("abcdefgh", k=5))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(chance.randint(4, 150))]
        for _ in range(chance.randint(1, 12)):
            texts.append(" ".join(base))
            if chance.random() < 0.7:
                base = [*base]
                base[chance.randrange(len(base))] = word()
    sentences = [" ".join(word() for _ in range(20)) for _ in range(160)]
    texts += [" ".join(sentences[(i + k * 37) % 160] for k in range(4)) for i in range(120)]
    shingles = [{tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(shingles):
        for j in range(i):
            if 100 * len(a & shingles[j]) >= 90 * len(a | shingles[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_copies.group_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group)) and len({r.n_shingles for r in found}) > 5


def test_chained_documents_are_not_compared_all_with_all(spark):
    pairs = [(i, s) for i in range(1500) for s in (i, (i + 1) % 1500)]  # each shingle links two neighbours of a ring
    groups = spark.createDataFrame([(i, 0) for i in range(1500)], "digest long, group long")
    units = near_copies.comparison_units(groups, spark.createDataFrame(pairs, "digest long, shingle long")).groupBy("group").count().collect()
    assert len(units) == 1500 and {r["count"] for r in units} == {2}
    everywhere = spark.createDataFrame([(i, s) for i in range(50) for s in range(9)], "digest long, shingle long")
    units = near_copies.comparison_units(groups.where("digest < 50"), everywhere).groupBy("group").count().collect()
    assert [r["count"] for r in units] == [50]


def test_pipeline_links_one_changed_word_in_fifty(spark):
    words = [f"word{i}" for i in range(50)]
    pair = [(1, " ".join(words)), (2, " ".join([*words[:25], "changed", *words[26:]]))]
    table = spark.createDataFrame(pair, "doc_id long, text string").withColumn("source", F.lit("a"))
    assert near_copies.group_near_copies(table, one_each=True).count() == 2
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, table, "").collect()] == [1]


CLASHING = ("score", "kept", "n_removed", "component_id", "n_shingles", "size", "taken", "target", "source_size")


def test_stages_keep_columns_that_are_named_like_results(spark, rows, tmp_path):
    """Every stage but the last returns the columns it got, and its decision takes effect."""
    chance = random.Random(9)
    clean = [" ".join("".join(chance.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(120)]
    texts = [t + " gribble" * (i % 4 == 0) for i, t in enumerate(clean)] + [clean[1], clean[2] + " x", "\ufffd" + clean[3][:300], None, ""]
    docs = spark.createDataFrame([(i, t, "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_chars long")
    docs = docs.select("*", *[F.concat(F.lit(c), "doc_id").alias(c) for c in CLASHING])
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(110)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    def run(apply):
        out = apply(spark, docs, str(tmp_path))
        assert out.schema.simpleString() == docs.schema.simpleString()
        found = out.collect()
        assert all(r[c] == f"{c}{r.doc_id}" for r in found for c in CLASHING) and all(r.n_chars == len(r.text or "") for r in found if r.text)
        return {r.doc_id: r.text for r in found}, len(found)
    kept, _ = run(corpus_pipeline.drop_toxic)
    assert all(i not in kept for i in range(0, 120, 4)) and len(kept) >= 90
    kept, _ = run(corpus_pipeline.drop_near_copies)
    assert set(range(len(texts))) - set(kept) == {120, 121}
    kept, number = run(corpus_pipeline.cut_repeated_strings)
    assert number == len(texts) and kept[0] == texts[0] and kept[120] == "" and kept[122] == "\ufffd" and kept[123] is None
    _, number = run(corpus_pipeline.mix)
    assert number > 60


def vectors(spark):
    chance = np.random.default_rng(4)
    base = chance.normal(size=(300, 16))
    base[100:140] = base[0] + chance.normal(size=(40, 16)) * 0.05
    base[200:220] = base[5]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(base.astype(np.float32))]
    odd = [(300, None, 1), (301, [float("nan")] * 16, 1), (302, [0.0] * 16, 1), (303, rows[0][1], None), (None, rows[0][1], 0), (304, [None] * 16, 0)]
    return base.astype(np.float32).astype(float), spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")


def test_nearest_vectors_are_exact(spark):
    base, table = vectors(spark)
    found: dict = {}
    for r in nearest.search_top(table, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = np.floor(np.vstack([base, np.zeros(16), base[0]]) * 1024).astype(int)
    ids = np.array([*range(300), 302, 303])
    for query in range(0, 300, 50):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:10]
        assert sorted(found[query]) == [(k + 1, ids[i], scores[i]) for k, i in enumerate(best)]
    assert nearest.search_top(table.limit(0), F.lit(True)).count() == 0


def test_nearest_vectors_over_many_regions(spark):
    """Clusters far apart, many equal vectors and two lengths, in trees of a few rows each."""
    chance, rows = np.random.default_rng(12), []
    for size in (6, 6, 6, 9):
        center = chance.normal(size=size) * 5
        rows += [(len(rows) + i, (center + chance.normal(size=size) * (i >= 60)).tolist()) for i in range(150)]
    found: dict = {}
    for r in nearest.search_top(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 25 == 0, tree_rows=20).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = [np.floor(np.array(v) * 1024).astype(int) for _, v in rows]
    assert len(found) == 24
    for query, best in found.items():
        scores = sorted((-int(v @ whole[query]), i) for i, v in enumerate(whole) if i != query and len(v) == len(whole[query]))[:10]
        assert sorted(best) == [(k + 1, i, -s) for k, (s, i) in enumerate(scores)]


def test_queries_go_only_to_regions_that_can_hold_a_better_score(spark):
    pivots, regions = {2: np.array([[10.0, 0.0], [0.0, 10.0], [-10.0, 0.0]])}, {2: [(0, 1.0, 2), (1, 1.0, 1), (2, 1.0, 1)]}
    rows = [(1, 2, [10, 0], 0, 0, 95.0), (2, 2, [9, 0], 0, 1, None)]
    asked = spark.createDataFrame(rows, "vec_id long, dim int, whole array<long>, region int, tree int, floor double")
    found = sorted((r.vec_id, r.region, r.tree) for r in nearest.open_trees(asked, pivots, regions).collect())
    assert found == [(1, 0, 1), (2, 0, 0), (2, 1, 0), (2, 2, 0)]


def test_nearest_vectors_with_large_components(spark):
    rows = [(i, [float(i % 7), 3_000_000.0 if i == 4 else float(i), -1.5]) for i in range(40)]
    found = nearest.search_top(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 8, k=3).collect()
    whole = [[int(np.floor(1024 * x)) for x in v] for _, v in rows]
    scores = sorted(((-sum(a * b for a, b in zip(whole[8], v)), i) for i, v in enumerate(whole) if i != 8))[:3]
    assert sorted((r["rank"], r.vec_id, r.score) for r in found) == [(k + 1, i, -s) for k, (s, i) in enumerate(scores)]


def test_near_vectors_of_two_lengths_and_a_shared_direction(spark):
    """Every group is found by brute force too; all vectors point much the same way, so their codes agree more by chance."""
    chance, rows = np.random.default_rng(6), []
    for size in (12, 12, 12, 20):
        shared = chance.normal(size=size)
        for _ in range(60):
            base = shared * 2 + chance.normal(size=size)
            rows += [(len(rows) + k, (base + chance.normal(size=size) * 0.12 * k).tolist(), 1) for k in range(3)]
    unit = [np.array(v) / np.linalg.norm(v) for _, v, _ in rows]
    links = np.array([[len(a) == len(b) and a @ b >= 0.98 for b in unit] for a in unit])
    found = {r.vec_id: r for r in near_vectors.group_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    for own in (range(540), range(540, 720)):
        assert sum(found[i].n_links for i in own) >= 0.9 * (links[own].sum() - len(own)) > 0
    lower = [min(np.flatnonzero(links[i])) for i in range(len(rows))]
    assert all(found[i].component_id <= i and found[i].kept == (found[i].component_id == i) for i in range(len(rows)))
    assert np.mean([found[i].component_id <= lower[i] for i in range(len(rows))]) >= 0.9


def test_near_vectors(spark):
    base, table = vectors(spark)
    unit = base / np.linalg.norm(base, axis=1)[:, None]
    true = (unit @ unit.T >= 0.98) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)
    links = true.sum(1) - 1
    found = {r.vec_id: r for r in near_vectors.group_near_vectors(table.where("vec_id IS NOT NULL")).collect()}
    assert sum(found[i].n_links for i in range(300)) >= 0.95 * links.sum()
    assert all(found[i].n_links <= links[i] for i in range(300))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(300, 305))
    assert near_vectors.group_near_vectors(table.limit(0)).count() == 0


def test_mixing_meets_targets(docs):
    sized = docs.withColumn("size", mixing.word_count(F.col("text")))
    mixed = mixing.mix_sources(sized)
    rows = mixed.collect()
    assert all(r.taken <= 3 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 and own[0].target <= 3 * own[0].source_size + 1e-6
    assert sorted(map(repr, rows)) == sorted(map(repr, mixing.mix_sources(sized).collect()))
    taken = mixing.take_mix(mixed)
    assert taken.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(r.taken for r in rows)
    assert mixing.mix_sources(sized.limit(0)).count() == 0


def test_estimates_mix_to_a_distribution():
    """Over all 256 next bytes, the mixed probabilities of one context add up to one."""
    keys = np.array([0x6161616161 << 8 | b for b in range(256)] + [0x6161626262 << 8 | 97], np.uint64)
    counts = np.zeros(257, np.int64)
    counts[[97, 98, 256]] = 5, 2, 9
    probability, _ = language_model.subtree(keys, counts)
    assert probability[:256].prod(1).sum() == pytest.approx(1)
    assert probability[:256].prod(1).argmax() == 97


def test_language_model_scores(spark, docs, rows):
    table = docs.withColumn("held_out", F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False)))
    found = language_model.score_texts(table).collect()
    tokens = [(r[0], [*language_model.lower_ascii((r[1] or "").encode()).split(), 0]) for r in rows]
    counts = Counter(t for i, ts in tokens if i is None or i % 5 for t in ts)
    total, spread = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    expected = {i: sum(log10((counts[t] + 0.1) / spread) for t in ts) for i, ts in tokens if i is not None}
    assert {r.train_tokens for r in found} == {total} and len(found) == len(rows)
    assert all(r.base_score == pytest.approx(expected[r.doc_id], rel=1e-5) for r in found if r.doc_id is not None)
    assert all(r.score < 0 for r in found)


def test_urls(spark):
    urls = ["http://a.com/x", "https://b.example.com/en/1", "http://WWW.example.com/en/1?q#f", "http://x.net/es/2", "http://notcom/", "nothing", None,
            "http://free-casino.org/win"]
    pages = spark.createDataFrame([(i, u, "<p>free casino word</p>", "clash") for i, u in enumerate(urls)], "page_id long, url string, html string, rule string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert found[0] == ("a.com", "/x", "com/", "allow")
    assert found[1][2:] == ("example.com/en/", "block") and found[2] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert found[3][2:] == ("net/es/", "block") and found[4][2] is None
    assert found[5][:3] == found[6][:3] == ("", "", None)
    assert url_filter.segment("freecasino", {"free": 5, "casino": 5, "a": 9}, 100) == ["free", "casino"]
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_urls_without_a_rule_are_judged_by_what_decided_urls_share(spark):
    """Blocked sites (made up for the test) share a word with an undecided one; letters inside another word do not count."""
    urls = [f"http://casino{i}.freecasino.net/es/casino/{i}" for i in range(40)] + [f"http://garden{i}.com/roses" for i in range(60)]
    asked = ["http://casinogarden.org/casino/casino", "http://freecasino.org/", "http://essex.gov/", "http://garden.org/roses", "http://a.net/fr/x", "http://b.org/es/"]
    html = "<p>free casino garden roses essex sex</p>" * 20
    table = [(i, u, html) for i, u in enumerate([*asked, *urls])]
    pages = spark.createDataFrame(table, "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages).collect()}
    assert [found[i] for i in range(6)] == ["block", "block", "allow", "allow", "block", "allow"]
    undecided = url_filter.judge_urls(pages.where("page_id < 4"))
    assert {r.verdict for r in undecided.collect()} == {"allow"}  # nothing to learn from


def test_components_of_chains_stars_and_rings(spark):
    from salesstar.llm.components import connected_components
    links = [(i, i + 1) for i in range(1, 30)] + [(100, k) for k in range(101, 120)] + [(205, 201), (201, 203), (203, 205), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 31)} | {k: 100 for k in range(101, 120)} | {203: 201, 205: 201}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_windows_of_short_pieces_are_hashed_together():
    import pyarrow as pa
    from salesstar.llm.text import RollingHash, byte_symbols, mix
    chance = random.Random(6)
    pieces = [bytes(chance.choices(b"abc", k=n)) for n in (12, 9, 10, 0, 31)]
    text, row, at, place, hashes = suffixes.piece_windows(pa.array(pieces, pa.binary()), 10)
    assert list(zip(row.tolist(), at.tolist())) == [(i, k) for i, p in enumerate(pieces) for k in range(len(p) - 9)]
    assert [text[p:p + 10] for p in place] == [pieces[i][k:k + 10] for i, k in zip(row, at)]
    assert hashes.tolist() == [h for p in pieces for h in mix(RollingHash(byte_symbols(p)).windows(10)).tolist()]
    assert len(suffixes.piece_windows(pa.array([], pa.binary()), 10)[-1]) == 0


def test_near_copies_leave_no_shingles_of_all_documents_behind(docs, monkeypatch):
    kept = {}
    stage, discard = near_copies.stage, near_copies.discard
    monkeypatch.setattr(near_copies, "stage", lambda df: kept.setdefault((t := stage(df)).staged_path, t))
    monkeypatch.setattr(near_copies, "discard", lambda t: (kept.pop(t.staged_path), discard(t)))
    near_copies.group_near_copies(docs)
    assert kept and not [t.columns for t in kept.values() if "_doc" in t.columns and "tried" in t.columns]
