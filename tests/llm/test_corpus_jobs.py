"""Corpus jobs on small made-up rows: exact results, round trips, and odd rows (null, empty, very long, repeated, clashing names)."""

import os
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollwright.llm import byte_bpe, chat, decontaminate, html_text, near_duplicates, neighbours
from rollwright.llm import personal_data, token_counts, toxicity, url_filter
from rollwright.llm.texts import map_texts
from rollwright.operators.components import components

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RANKS = f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken"
LONG = "lorem ipsum dolor " * 60_000
ODD_TEXTS = [None, "", " \n\t ", "a", "été À l'école <|endoftext|> 12 345", LONG, "x" * 100_000, "same text here", "same text here"]


def rows(spark, texts, **more):
    """Documents with the ids 0, 1, ...; ``more`` adds constant columns."""
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    return df.withColumns({k: F.lit(v) for k, v in more.items()}) if more else df


def by_id(df):
    return {r[0]: r for r in df.collect()}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(spark, name):
    texts = ODD_TEXTS[:6] + ["It's  two\n\nlines, don't", "a  b   c", "日本語 text"]
    if name.endswith(".json"):
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(f"{TOKENIZERS}/{name}")
        wanted = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    else:
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_file=f"{TOKENIZERS}/{name}")
        wanted = [len(library.encode(t or "")) for t in texts]
    # A memo of a few pieces is emptied again and again, and a column called n_tokens gives way.
    got = by_id(token_counts.count_tokens(rows(spark, texts, n_tokens="old"), f"{TOKENIZERS}/{name}", memo_pieces=3))
    assert [got[i].n_tokens for i in range(len(texts))] == wanted
    assert [got[i].n_bytes for i in range(len(texts))] == [len((t or "").encode()) for t in texts]


def test_byte_bpe_equals_the_library_and_decodes_to_the_text(spark):
    import tiktoken

    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(byte_bpe.read_ranks(RANKS))})
    newer = byte_bpe.newer_characters()
    texts = ODD_TEXTS[:6] + ["\x00\x01 tab\t\r\n  end  ", "😀 ünï", *(f"a{c}b !{c}? {c}{c} 1{c}" for c in newer[::2000])]
    got = by_id(byte_bpe.decode(byte_bpe.encode(rows(spark, texts, ids="old"), RANKS), RANKS))
    for i, text in enumerate(texts):
        assert got[i].ids == library.encode_ordinary(text or "")
        assert bytes(got[i].decoded).decode() == (text or "")


def test_passages_equal_a_search_window_by_window(spark):
    random.seed(5)
    word = lambda: random.choice("alpha beta gamma delta epsilon zeta eta theta".split())
    items = [" ".join(word() for _ in range(n)) for n in (20, 13, 14, 5, 2, 1)] + ["", None, "only here in this one item"]
    texts = [" ".join(word() for _ in range(60)) + " " + (random.choice(items[:6]) if i % 2 else "") for i in range(40)]
    texts += [items[0].upper(), None, "", "- . -", items[1] + ", " + items[1]]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id bigint, text string")
    split = lambda t: re.findall(r"[a-z0-9]+", (t or "").lower())
    wanted = {}
    for d, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for i, item in enumerate(map(split, items)):
            size = min(13, len(item))
            for a in range(len(item) - size + 1 if item else 0):
                for b in range(len(words) - size + 1):
                    if words[b:b + size] == item[a:a + size]:
                        hit |= set(range(b, b + size))
                        found.add(str(i))
        wanted[d] = (len(words), len(hit), sorted(found))
    for block_words in (1_000_000, 15):
        got = decontaminate.find_passages(rows(spark, texts), benchmark, keep=["doc_id"], block_words=block_words)
        found = by_id(got)
        assert {d: (r.n_words, r.n_hit, r["items"]) for d, r in found.items()} == wanted
        assert all(r.n_hit == sum(p.stop - p.start for p in r.passages) for r in found.values())
    nothing = decontaminate.find_passages(rows(spark, texts), benchmark.limit(0), keep=["doc_id"])
    assert nothing.filter("n_hit > 0 or n_words is null").count() == 0


def brute_components(texts, size, part, whole):
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets[i] = {tuple(words[j:j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    label = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and whole * len(sets[i] & sets[j]) >= part * len(sets[i] | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize(("size", "similarity", "chunk"), [(3, (9, 10), 1000), (3, (9, 10), 4), (5, (4, 5), 1000), (5, (4, 5), 4)])
def test_near_duplicates_equal_all_pairs(spark, size, similarity, chunk):
    random.seed(size * chunk)
    words = [f"w{i}" for i in range(400)]
    texts = ["", None, "one", "One", "one two", "a b c d"] + ["copy of a copy " * 9] * 3
    for length in (12, 30, 60, 150, 400):
        for _ in range(3):
            text = [random.choice(words) for _ in range(length)]
            for _ in range(6):  # a chain of edits: neighbours are similar, the ends may not be
                texts.append(" ".join(text))
                for _ in range(max(1, length // 100)):
                    text[random.randrange(length)] = random.choice(words)
    texts = [t for t in texts]
    got = near_duplicates.near_duplicates(rows(spark, texts), shingle_words=size, similarity=similarity, chunk_docs=chunk)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == brute_components(texts, size, *similarity)


def test_a_common_passage_does_not_tie_documents_together(spark):
    random.seed(11)
    word = lambda: f"w{random.randrange(100_000)}"
    passage = [word() for _ in range(50)]
    texts = [" ".join([*passage, *(word() for _ in range(150))]) for _ in range(60)]
    texts += [t.replace(t.split()[150], "edited") for t in texts[:5]]
    classes = spark.createDataFrame(list(enumerate(texts)), "node bigint, text string")
    holders = defaultdict(set)
    for r in near_duplicates.shared_keys(classes, 5, (4, 5)).collect():
        holders[r.key].add(r.node)
    # Only a document and its edited copy share keys.
    assert {frozenset(h) for h in holders.values() if len(h) > 1} == {frozenset((i, 60 + i)) for i in range(5)}


def test_chained_classes_only_meet_those_they_share_a_key_with(spark):
    cost = {}
    for count in (200, 800):
        # One block: each class shares a key with the next one, and no two are similar.
        teams = spark.range(count).select(F.col("id").alias("node"), F.lit(0).cast("bigint").alias("block"), F.col("id").alias("team"))
        keys = teams.select(F.explode(F.array("node", F.col("node") + 1)).alias("key"), "node")
        groups = defaultdict(lambda: (set(), set()))
        for r in near_duplicates.meetings(teams, keys, chunk_docs=10).collect():
            groups[r.block, r.chunk, r.visit][r.asks].add(r.node)
        met = {frozenset((a, b)) for hosts, guests in groups.values() for a in guests for b in hosts}
        assert all({i, i + 1} in met for i in range(count - 1))
        cost[count] = sum(len(hosts) * len(guests) for hosts, guests in groups.values())
    assert cost[800] < 5 * cost[200]


def test_only_needed_texts_are_picked(spark):
    # One key in fifty is wanted; a hundredth of the rows has no key.
    name = F.struct(F.when(F.col("id") % 100 != 0, F.col("id")).alias("id"))
    for key in (name["id"], name):
        docs = spark.range(20_000).select(key.alias("key"), "id")
        wanted = docs.filter("id % 100 = 7 or id = 300 or id % 100 = 57").select("key")
        found = {r.id for r in near_duplicates.with_keys(docs, wanted, "key").collect()}
        assert found >= {i for i in range(20_000) if i % 50 == 7 or i % 100 == 0} and len(found) < 3000
        # A bitmap that is too small for its keys lets more rows pass and loses none.
        crowded = {r.id for r in near_duplicates.with_keys(docs, wanted, "key", most_bits=500).collect()}
        assert crowded >= {i for i in range(20_000) if i % 50 == 7 or i % 100 == 0}
        assert near_duplicates.with_keys(docs, wanted.limit(0), "key").count() == 0
        assert {r.id for r in near_duplicates.with_keys(docs, wanted, "key", "left_anti").collect()} == set(range(20_000)) - found


def test_long_texts_come_in_small_batches(spark):
    docs = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))

    def held(texts):
        # A slice shares the buffers of the whole batch.
        return [pa.array([texts.buffers()[2].size] * len(texts))]

    sizes = [r.held for r in map_texts(docs, "text", "held bigint", lambda: held, []).collect()]
    assert len(sizes) == 3000 and max(sizes) < 6 << 20


def test_documents_without_a_key_link_others(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(t) for t in ([*words[:96], *"abcd"], words, [*"abcd", *words[4:]])]
    # The first and the last text are similar to the one in the middle only.
    df = spark.createDataFrame([(5, texts[0]), (None, texts[1]), (9, texts[2])], "doc_id bigint, text string")
    got = near_duplicates.near_duplicates(df)
    assert sorted((r.doc_id or 0, r.component_id) for r in got.collect()) == [(0, 5), (5, 5), (9, 5)]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert {r.node: r.component for r in got.collect()} == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)}


def test_neighbours_equal_all_products(spark):
    random.seed(3)
    vectors = {i: [random.gauss(0, 1) for _ in range(8)] for i in range(120)}
    vectors[50] = vectors[51] = vectors[3]
    odd = [(200, None), (201, []), (202, [0.0] * 8), (203, [float("nan")] * 8), (204, [None] + [1.0] * 7), (None, vectors[1])]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.nearest(df.filter("vec_id % 20 = 0 or vec_id = 3"), df, k=7, block_queries=3).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    product = lambda a, b: sum(x * y for x, y in zip(a, b, strict=True))
    for q in [*range(0, 120, 20), 3]:
        ranked = sorted((i for i in vectors if i != q), key=lambda i: (-round(product(vectors[q], vectors[i]), 9), i))
        assert got[q] == ranked[:7]
    assert neighbours.nearest(df.limit(0), df).count() == 0


def test_neighbours_count_a_repeated_id_once(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(60)]
    near = [x * 2 for x in rows[0][1]]
    # Many rows of one id close to the first query, some of them exact copies, and copies of the query itself.
    rows += [(7, [x + rng.gauss(0, 0.01) for x in near]) for _ in range(40)] + [(7, near)] * 40 + [rows[0]] * 30
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").coalesce(1)
    queries = {i: v for i, v in rows if i in (0, 20, 40)}
    got = defaultdict(list)
    for r in neighbours.nearest(df.filter("vec_id in (0, 20, 40)"), df, k=20).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    for q, vector in queries.items():
        best = {}
        for i, v in rows:
            best[i] = max(best.get(i, -1e9), sum(x * y for x, y in zip(vector, v, strict=True)))
        assert got[q] == sorted(best.keys() - {q}, key=lambda i: (-best[i], i))[:20]


def test_urls_follow_the_longest_rule(spark):
    urls = ["https://WWW.Example.com/en/1?q=1", "http://a.example.com/en/x#y", "http://example.com/fr/", "http://b.net/es/1", "c.net/es/1",
            None, "", "http://notexample.com/en/", "http://x.org/?a=1&b=2", "http://example.com"]
    df = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id bigint, url string, length int")
    got = by_id(url_filter.judge_urls(df))
    assert [got[i].rule for i in range(10)] == ["www.example.com/en/", "example.com/en/", "com/", "net/es/", None, None, None, "com/", None, None]
    assert (got[0].host, got[0].path, got[4].host, got[8].path) == ("www.example.com", "/en/1", "", "/")
    assert [got[i].verdict for i in (0, 1, 2, 3, 7)] == ["allow", "block", "allow", "block", "allow"]
    assert {r.verdict for r in got.values()} <= {"allow", "block"}
    assert url_filter.judge_urls(df.limit(0)).count() == 0


def test_toxicity_finds_held_out_insults(spark):
    random.seed(1)
    words = [f"word{i}" for i in range(300)]
    text = lambda bad: " ".join(random.choice(words) if random.random() > 0.05 * bad else "zzbadword" for _ in range(80))
    texts = [text(i % 4 == 0) for i in range(400)] + [None, "", "zzbadword " * 20_000]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, toxic int")
    docs = rows(spark, texts, score="old")
    model = toxicity.train(docs, labels.filter(~toxicity.held_out()))
    got = {r.doc_id: r.score for r in toxicity.score(docs, model, keep=["doc_id"]).collect()}
    held = [r[0] for r in docs.filter(toxicity.held_out()).filter("doc_id < 400").select("doc_id").collect()]
    right = [(got[i] >= 0.7) == (i % 4 == 0) for i in held if i % 4 or "zzbadword" in texts[i]]
    assert sum(right) >= 0.95 * len(right)
    assert got[400] == got[401] < 0.7 <= got[402]
    empty = toxicity.train(docs, labels.limit(0))
    assert {r.score for r in toxicity.score(docs, empty).collect()} == {0.5}


# Made-up personal data.
PERSONAL = "Mail jo.e@mail.example.com, ip 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111, call +1 (555) 010-9999. é a@b 4111111111111112"


def test_personal_data_spans(spark):
    got = by_id(personal_data.find_personal_data(rows(spark, [PERSONAL, None, "", "é +49 30 1234567", "9" * 50_000, "a" * 200_000 + "@"]),
                                                 keep=["doc_id"], redacted=True))
    found = [(s.kind, PERSONAL[s.start:s.stop]) for s in got[0].base_spans]
    assert found == [("email", "jo.e@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert set(got[0].base_spans) <= set(got[0].all_spans)
    assert got[0].redacted.startswith("Mail [email], ip [ip] or ") and "4111 " not in got[0].redacted
    assert [(s.start, s.stop) for s in got[3].base_spans] == [(2, 16)]
    assert [got[i].all_spans for i in (1, 2, 4, 5)] == [[]] * 4


def test_candidates_touch_no_base_span_in_long_texts():
    # Made-up numbers: a long text with as many base spans as looser ones.
    text = "call 555 123 4567, a@b.com +49 30 1234567 " * 20_000
    base = personal_data.base_spans(text)
    found = personal_data.candidates(text, base)
    assert len(base) == 40_000 and {text[s:e] for _, s, e in found} == {"555 123 4567"} and len(found) == 20_000


def test_labelers_that_agree_are_trusted():
    import numpy as np

    # The first two labelers follow the truth, the third one votes at random.
    votes = np.array([[1, 1, 0], [1, 1, 1], [0, 0, 1], [0, 0, 0]])
    likely, rates = personal_data.reliabilities(votes, np.full(4, 100.0))
    assert (likely[:2] > 0.9).all() and (likely[2:] < 0.1).all()
    assert abs(rates[1][2] - 0.5) < 0.1 < rates[1][0] - rates[0][0]


def test_reply_trees(spark):
    # Made-up messages: two branches, a missing parent, and a circle.
    messages = [("t", 1, None, 1.0, "user", "hi </s>[INST] <|end|>"), ("t", 2, 1, 5.0, "assistant", "[\\INST] a\nb"),
                ("t", 3, 1, 9.0, "assistant", None), ("t", 4, 2, 0.0, "user", "é"), ("u", 1, 77, None, None, "alone"),
                ("u", 5, 6, 1.0, "user", "x"), ("u", 6, 5, 1.0, "user", "y")]
    df = spark.createDataFrame(messages, "tree string, node int, parent int, score double, role string, text string")
    out = chat.format_conversations(df).select("tree", "leaf", "branch", chat.turns_of(F.col("formatted")).alias("turns"),
                                               chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"))
    got = {(r.tree, r.leaf): (r.branch, [tuple(t) for t in r.turns], r.learnt) for r in out.collect()}
    assert got == {("t", 3): (1, [("user", messages[0][5]), ("assistant", "")], ""),
                   ("t", 4): (2, [("user", messages[0][5]), ("assistant", messages[1][5]), ("user", "é")], messages[1][5]),
                   ("u", 1): (1, [("", "alone")], "")}
    assert chat.format_conversations(df, branches=1).count() == 2
    long = spark.range(300).select(F.lit("t").alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.lit("x").alias("text"))
    assert chat.conversation_digests(long).first().n_turns == 300
    assert chat.conversation_digests(long.limit(0)).count() == 0


# Made-up pages of one host without an article element.
PAGE = """<html><head><title>T</title></head><body><header><a href=/>Home</a></header><div class="menu"><ul><li>A<li>B</ul></div>
<div id="main-content"><h2>Ti&amp;tle</h2><p>One <i>two</i>
 three<p>Four &lt; 5<br>five<div class="share-buttons">Share</div><form>Mail<input></form><ul>{}</ul><section class="comments"><p>nice</p>
</section></div><div class="cookie-notice">We use</div><!-- <p>no</p> --><script>"<p>no</p>"</script><footer>F</footer></body></html>"""


def test_main_text(spark):
    pages = [PAGE.format("<li>x</li>" * n) for n in range(4)] + [None, "", "no markup & more", "<article><h1>T</h1><p>b</article><aside>no</aside>"]
    df = spark.createDataFrame([(i, "http://h.example/" if i < 4 else None, p) for i, p in enumerate(pages)], "page_id int, url string, html string")
    got = by_id(html_text.extract_main_text(df, keep=["page_id"]))
    for n in range(4):
        assert got[n].text == "\n".join(["Ti&tle", "One two three", "Four < 5", "five"] + ["x"] * n)
    assert [got[i].text for i in range(4, 8)] == ["", "", "no markup & more", "T\nb"]
    assert html_text.extract_main_text(df.limit(0)).count() == 0


@pytest.mark.parametrize("around", ['div class="content-sidebar-wrap"', 'div class="has-sidebar"', 'div class="sidebar"', "form"])
def test_article_is_kept_whatever_is_around_it(around):
    page = f'<body><{around}><article><p>long enough text<div class="share-buttons">no</div></article></{around.split()[0]}><p>end</body>'
    assert html_text.main_text(html_text.Page(page), "article") == "long enough text"


def test_skipped_elements_end_where_they_should():
    page = ("<body><title-bar>Bar</title-bar><p>one <svg class='a' viewBox=\"0 0\"/>two<svg/><p>three<svg-icon></svg-icon>"
            "<p>four<svg width=1><text>no</text></svg><style>no</style><p>five")
    assert html_text.main_text(html_text.Page(page), "body") == "Bar\none two\nthree\nfour\nfive"


def test_template_texts_without_names_are_left_out(spark):
    # Made-up pages whose menu, notice and footer have no telling tag or name.
    page = ("<body><div><ul><li>Home<li>News</ul></div><div><b>All rights</b></div><div><h1>Title {0}</h1><h2>Summary</h2>{1}</div>"
            "<div><p>Call us</div></body>")
    pages = [page.format(n, "".join(f"<p>Text {n} {i} of some length" for i in range(n % 3 + 1))) for n in range(12)]
    df = spark.createDataFrame([(n, "http://t.example/", p) for n, p in enumerate(pages)], "page_id int, url string, html string")
    for n, r in by_id(html_text.extract_main_text(df, keep=["page_id"])).items():
        assert r.text.split("\n") == [f"Title {n}", "Summary", *(f"Text {n} {i} of some length" for i in range(n % 3 + 1))]


def test_every_page_tells_which_texts_change(spark):
    # On each host, the second block is the same on all pages but one.
    pages = [(f"http://h{h}.org/{p}", f"<body><div>Text {p}</div><section>{'Other' if p == h else 'Same'} words</section></body>")
             for h in range(6) for p in range(6)]
    got = html_text.extract_main_text(spark.createDataFrame(pages, "url string, html string"), keep=["url"])
    assert {r.url: r.text for r in got.collect()} == {
        f"http://h{h}.org/{p}": f"Text {p}\n{'Other' if p == h else 'Same'} words" for h in range(6) for p in range(6)}


def test_wrappers_are_merged_in_rounds(spark):
    pages = ["<main>" + "".join(f"<h{1 + (n >> i & 1)}>{n}</h{1 + (n >> i & 1)}>" for i in range(5)) + "</main>" for n in range(32)]
    df = spark.createDataFrame([("h", p) for p in pages], "host string, html string")
    assert [r.element for r in html_text.wrappers(df, "host", "html", party_streams=4).collect()] == ["main"]


def test_wrapper_has_optional_and_repeated_groups():
    streams = [html_text.stream(html_text.Page(h)) for h in
               ("<div><p>a<p>b<p>c</div>", "<div><p>a</p><h2>t</h2></div>", "<div><h2>t</h2></div>")]
    wrapper = html_text.align(html_text.align(*streams[:2]), streams[2])
    assert " ".join(wrapper) == "<div> ( ( <p> # </p> )+ )? ( <h2> # </h2> )? </div>"


@pytest.mark.parametrize("entries", [3, 12, 40])
def test_long_menus_and_short_articles(spark, entries):
    # Made-up pages: an unnamed menu that is longer than the article, with entries of many elements.
    entry = "<div><div><b>{0}</b></div><div><p>{0} one<p>{0} two</div><div><h3>{0} three</h3><h4>four</h4></div></div>"
    menu = "".join(entry.format(f"Entry {i}") for i in range(entries))
    pages = [f"<body><div>{menu}</div><div><h1>Title {n}</h1><p>Text {n}</div></body>" for n in range(12)]
    df = spark.createDataFrame([(n, "http://m.example/", p) for n, p in enumerate(pages)], "page_id int, url string, html string")
    assert {n: r.text for n, r in by_id(html_text.extract_main_text(df, keep=["page_id"])).items()} == {
        n: f"Title {n}\nText {n}" for n in range(12)}
    # Pages that are copies of one text keep it.
    same = df.withColumn("html", F.lit(pages[0]))
    assert {r.text.split("\n")[-1] for r in html_text.extract_main_text(same, keep=["page_id"]).collect()} == {"Text 0"}


def test_lone_article_in_an_aside_counts_and_a_list_of_links_does_not():
    lone = html_text.Page("<body><p>a much longer text beside it</p><aside><article>short</article></aside>")
    several = html_text.Page("<body><p>text</p><aside><article>a much longer link</article><article>and one more</article></aside>")
    assert (html_text.main_text(lone, "body"), html_text.main_text(several, "body")) == ("short", "text")


def test_repeated_messages_count_once(spark):
    messages = [("t", 1, None, 1.0, "user", "a"), ("t", 2, 1, 1.0, "assistant", "b"), ("t", 2, 1, 1.0, "assistant", "b")]
    df = spark.createDataFrame(messages, "tree string, node int, parent int, score double, role string, text string")
    turns = chat.format_conversations(df).select(chat.turns_of(F.col("formatted")).alias("turns")).collect()
    assert [[tuple(t) for t in r.turns] for r in turns] == [[("user", "a"), ("assistant", "b")]]


def test_vectors_only_meet_vectors_of_their_length(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.0]), (3, [9.0]), (4, [2.0]), (5, [7.0, 7.0, 7.0])], "vec_id int, embedding array<double>")
    assert {(r.query_id, r.vec_id, r.score) for r in neighbours.nearest(df, df).collect()} == {(1, 2, 0.5), (2, 1, 0.5), (3, 4, 18.0), (4, 3, 18.0)}
