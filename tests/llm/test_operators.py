"""Training-data operators against brute force, on small made-up rows with odd ones among them."""

import re
from collections import defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forklens.llm import chat, contamination, language, mixing, near, nearest, pages, perplexity, repeats, sharding
from forklens.session import cut_lineage

DOCS = "doc_id bigint, text string, source string, lang string"


def made_up(seed=1, n=60):
    """Texts of random words: copies, near copies, shared passages, nulls, empty and short texts."""
    rng = np.random.default_rng(seed)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choice(words, 120))
    texts = [None, "", "   \n", "one", "ONE", "two words", "é ü"]
    while len(texts) < n:
        own = list(rng.choice(words, int(rng.integers(5, 300))))
        texts.append(" ".join(own))
        if rng.random() < 0.5:
            own[len(own) // 2] = "changed"
            texts.append(" ".join(own))
        if rng.random() < 0.3:
            texts.append(" ".join(own[:20]) + " " + passage + " " + " ".join(own[20:40]))
        if rng.random() < 0.2:
            texts.append(texts[-1])
    return [(i, t, [None, "a", "b", "c"][i % 4], "en") for i, t in enumerate(texts)]


def test_near_duplicates_equal_all_pairs(spark):
    rows = made_up()
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    root = {i: i for i in sets}
    for _ in sets:  # labels settle within as many rounds as there are documents
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    found = near.link_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), root[i]) for i, s in sets.items()}


def test_repeats_equal_a_count_of_all_strings(spark):
    rows, length = made_up(2), 400
    data = {i: (t or "").encode() for i, t, *_ in rows}
    places = defaultdict(int)
    for b in data.values():
        for k in range(len(b) - length + 1):
            places[b[k : k + length]] += 1
    folder = spark.conf.get("spark.forklens.output.dir") + "/repeats"
    spark.createDataFrame(rows, DOCS).write.mode("overwrite").parquet(folder)
    found = {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(spark.read.parquet(folder), length).collect()}
    for i, b in data.items():
        gone = {p for k in range(len(b) - length + 1) if places[b[k : k + length]] > 1 for p in range(k, k + length)}
        assert found[i] == bytes(x for p, x in enumerate(b) if p not in gone)


def test_copies_of_a_passage_are_compared_once(spark):
    passage = " ".join(f"passage{i}" for i in range(200))
    docs = spark.createDataFrame([(i, f"{i % 2} {passage}") for i in range(300)] + [(300, "a" * 3000)], "row bigint, text string")
    every = np.full(1 << (repeats.TABLE_BITS - 6), 2**64 - 1, np.uint64)
    found = repeats.different_surroundings(docs, 400, every).groupBy("h").agg(F.count("copies").alias("n"), F.sum("copies").alias("all")).collect()
    assert max(r.n for r in found) <= 4 and max(r["all"] for r in found) > 2000


def test_suffixes_that_share_a_long_prefix():
    rng = np.random.default_rng(3)
    text = bytes(rng.choice([97, 98], 3000).astype(np.uint8)) + b"a" * 300
    at = np.arange(len(text) - 64)
    counts = defaultdict(int)
    for k in at:
        counts[text[k : k + 64]] += 1
    expected = [counts[text[k : k + 64]] > 1 for k in at]
    assert repeats.repeated_suffixes(text, at, np.zeros(len(at), int), 64).tolist() == expected


def test_leaks_of_long_and_short_items(spark):
    docs = [(1, "a b c d e f g h i j k l"), (2, "x Short ITEM y"), (3, None), (4, "b c d e f g h i j"), (5, "yes; yes")]
    items = [(7, "b c d e f g h i j k"), (8, "short item"), (9, None), (10, "yes"), (8, "short item")]
    found = contamination.leaks(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found.collect()}
    assert got == {1: (12, 10, ["7"]), 2: (4, 2, ["8"]), 3: (0, 0, []), 4: (9, 0, []), 5: (2, 2, ["10"])}


def test_templates_go_and_articles_stay(spark):
    menu = "<div class=x><p>All our articles</p></div>"  # nothing but its recurrence tells that this is a menu
    html = [f"<body>{menu}<div><p>Story number {i} is &lt;this&gt;\n  one.</p></div></body>" for i in range(6)]
    rows = [(i, "http://a.example/x", h) for i, h in enumerate(html)]
    rows += [(10, "http://b.example/", html[0]), (11, None, None), (12, "http://b.example/", "<p>a<nav>b</nav><article><h1>c</h1>d<footer>e</footer>")]
    found = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert [found[i] for i in range(6)] == [f"Story number {i} is <this> one." for i in range(6)]
    assert found[10] == "All our articles\nStory number 0 is <this> one."
    assert (found[11], found[12]) == ("", "c\nd")


def test_names_around_an_article_do_not_drop_it():
    story = "<p>This is the story itself, the longest text here.</p><div class=comments><p>A comment.</p></div>"
    for around in ("<article class='post comments-open'>", "<div class='content with-sidebar'>", "<div id=page class=no-sidebar>", "<form>"):
        tag = around[1:].split()[0].rstrip(">")
        found = pages.parse(f"<body><div class=menu><p>Home</p></div>{around}{story}</{tag}><form><p>Search</p></form></body>")
        assert found.blocks == ["This is the story itself, the longest text here."], around


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="\\<>[]/sINTimage:a1 ", max_size=30))
def test_escapes_are_reversible(text):
    # The patterns mean the same to Python as to Spark.
    escaped = re.sub(r"\\|[<\[](?=/?s>|/?INST\]|(?:image|audio|document):)", lambda m: m[0] + "\\", text)
    assert re.sub(r"([\\<\[])\\", r"\1", escaped) == text
    assert not re.search(r"</?s>|\[/?INST\]", escaped)


def test_attachments_keep_their_place(spark):
    part = f"array<{chat.PART}>"
    parts = [("text", "see ", None, None), ("image", None, "a.png", 2), ("text", "<image:1>", None, None)]
    rows = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id int, turn int, role string, parts {part}")
    found = chat.format_conversations(rows).select(chat.formatted_text(F.col("segments")).alias("text"), "attachments", "tokens").first()
    assert found.text == "<s>[INST]user[/INST]see <image:1><\\image:1></s><s>[INST]assistant[/INST]</s>"
    assert [(a.ref, a.tokens) for a in found.attachments] == [("a.png", 512)] and found.tokens == 512


def test_shards_hold_groups_together(spark):
    rows = spark.createDataFrame(made_up(4, 300), DOCS)
    placed = sharding.document_shards(rows, 4).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == rows.count() and sizes.max() < 1.1 * sizes.min()
    assert placed.groupby("text_crc32").shard.nunique().max() == 1
    assert all(sorted(s) == list(range(len(s))) for _, s in placed.groupby("shard").slot)
    assert sharding.document_shards(rows.limit(0), 4).count() == 0


def test_sources_reach_their_targets(spark):
    plan = mixing.curriculum(spark.createDataFrame(made_up(5, 200), DOCS), [5, 2, 1]).toPandas()
    by_source = plan.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by_source.target - by_source.taken) <= 1).all()
    assert (plan.taken <= 3 * plan["size"]).all() and plan.taken.sum() > 0


def test_repeated_sources_last_through_the_mix(spark):
    rows = [(i, f"w{i} " * 50, "heavy" if i % 4 == 0 else "light") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    order = [r.source for r in mixing.mixed(docs, [5, 1]).collect()]
    shares = [order[i : i + 40].count("heavy") / 40 for i in range(0, 400, 40)]
    assert len(order) == 400 and all(0 <= b <= a + 0.05 for a, b in zip(shares, shares[1:], strict=False)) and shares[-1] > 0.4


def test_rows_of_the_mix_without_or_with_one_id(spark):
    rows = [(None, "a b", "x"), (None, "c d", "x"), (1, "e f", "x"), (1, "g h", "x"), (1, "g h", "x"), (2, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    assert sorted(r.text for r in mixing.mixed(docs, [1]).collect()) == ["a b", "c d", "e f", "g h", "g h"]


def test_nearest_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(500, 16))
    vectors[10:20] = vectors[10]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16)]
    found = nearest.nearest(spark.createDataFrame(rows, "vec_id int, embedding array<double>"), F.col("vec_id") % 10 == 0).collect()
    hits = 0
    for q in range(0, 500, 10):
        gaps = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        gaps[q] = np.inf
        hits += len(set(np.lexsort((np.arange(500), gaps))[:10].tolist()) & {r.vec_id for r in found if r.query_id == q})
    assert len(found) == 500 and hits >= 450


def test_language_of_held_out_texts(spark):
    rng = np.random.default_rng(7)
    words = {"xx": ["the", "and", "thing", "with"], "yy": ["der", "und", "nicht", "für"]}
    rows = [(i, " ".join(rng.choice(words[k], 40)), k) for i, k in enumerate(["xx", "yy"] * 60)] + [(900, None, "xx"), (901, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = language.identify(docs, language.fit(docs, F.col("doc_id") % 3 != 0)).where("doc_id % 3 = 0 or doc_id >= 900").collect()
    assert all(r.lang_pred == ("und" if r.doc_id >= 900 else r.lang) for r in found)


def test_probabilities_after_each_word_add_up_to_one(spark):
    model = perplexity.sample(cut_lineage(perplexity.pair_counts(spark.createDataFrame(made_up(8), DOCS))))
    alone = {r.w: r.alone for r in model.words.collect()}
    pairs = {(r.c, r.w): r.n - model.discount * r.tables for r in model.pairs.collect()}
    assert len(alone) == model.size and abs(sum(alone.values()) + model.unknown - 1) < 1e-9
    for r in model.contexts.collect():
        new = perplexity.STRENGTH + model.discount * r.tables
        after = [(pairs.get((r.c, w), 0) + new * p) / (perplexity.STRENGTH + r.customers) for w, p in alone.items()]
        assert min(after) > 0 and abs(sum(after) + new * model.unknown / (perplexity.STRENGTH + r.customers) - 1) < 1e-9


def test_each_word_has_its_own_followers(spark):
    texts = ["red apple", "bed linen"] * 20 + ["red apple", "red linen", "bed linen", "bed apple", "red unheard", None]
    folder = spark.conf.get("spark.forklens.output.dir") + "/followers"
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.mode("overwrite").parquet(folder)
    found = {r.doc_id: r for r in perplexity.score(spark.read.parquet(folder), F.col("doc_id") >= 40).collect()}
    assert len(found) == len(texts) and found[40].score > found[41].score + 1 and found[42].score > found[43].score + 1
    assert [(found[i].n_tokens, found[i].n_known) for i in (40, 44, 45)] == [(3, 3), (3, 2), (1, 1)]
    assert found[44].score < found[41].score and found[0].train_tokens == 120
