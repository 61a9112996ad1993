"""The corpus operators against brute force and exact round trips, on rows made up here."""

import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from worklens.llm.candidates import links_among
from worklens.llm.chat import conversation_digests, escape, format_conversations, format_turn, parse, unescape
from worklens.llm.decontamination import contained_items, without_items
from worklens.llm.fuzzy_lines import _found, _texts, without_repeated_lines
from worklens.llm.host_trust import Rule, judged_urls
from worklens.llm.language import identified, learn
from worklens.llm.main_text import main_texts
from worklens.llm.near_copies import PARTNERS, _apart, _odd_cells, _seats, near_copies
from worklens.llm.nearest import top_products, whole_vectors
from worklens.llm.packing import pack, plan
from worklens.llm.repeated_passages import without_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: ``extra`` and ``id`` clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, id string"


def made_up(seed: int, n: int = 60) -> list[str | None]:
    """Texts with copies, near copies, shared passages, periodic and odd ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    texts = [None, "", " \n\t ", "one", "One two", "a " * 200, "x y " * 150, "x y " * 150 + "z"]
    passage = rng.choices(vocabulary, k=60)
    while len(texts) < n:
        words = rng.choices(vocabulary, k=rng.randrange(5, 300))
        texts.append(" ".join(words))
        for _ in range(rng.randrange(3)):
            near = list(words)
            near[rng.randrange(len(near))] = "changed"
            texts.append("\n".join([" ".join(near), " ".join(passage if rng.random() < 0.3 else [])]))
    return texts


def table(spark, texts):
    return spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_near_copies_match_brute_force(spark, n, percent):
    texts = made_up(1)
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(table(spark, texts), n, percent).collect()}
    assert found == {k: (len(s), root[k]) for k, s in enumerate(sets)}


@pytest.mark.parametrize("window", [26, 35])
def test_repeated_passages_match_brute_force(spark, window):
    texts = made_up(2)
    words = [WORD.findall(text or "") for text in texts]
    counts = Counter(tuple(w[k:k + window]) for w in words for k in range(len(w) - window + 1))
    found = {r.doc_id: r.text for r in without_repeats(table(spark, texts), window).collect()}
    for k, w in enumerate(words):
        gone = {j for s in range(len(w) - window + 1) if counts[tuple(w[s:s + window])] > 1 for j in range(s, s + window)}
        assert found[k] == " ".join(x for j, x in enumerate(w) if j not in gone)


def test_items_are_found_exactly(spark):
    texts = made_up(3)
    items = [None, "", "one", " ".join(texts[20].split()[:12]), "not there at all, is it?", texts[30].upper() + "!"]
    rows = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")

    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    wanted = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items)
              if shingles(item) and 100 * len(shingles(item) & shingles(text)) >= 80 * len(shingles(item))}
    assert {(r.doc_id, r.item_id) for r in contained_items(table(spark, texts), rows).collect()} == wanted and wanted
    clean = without_items(table(spark, texts), rows)
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in wanted}
    assert clean.columns == ["doc_id", "text", "id"]


def test_one_of_each_line_stays(spark):
    long = " ".join(f"w{k}" for k in range(120))
    texts = ["Same line.\nown one", "same LINE\n---\n" + long, None, "", long + " more\nsame line", "---"]
    found = {r.doc_id: (r.text, r.n_removed) for r in without_repeated_lines(table(spark, texts)).collect()}
    assert found[0] == ("Same line.\nown one", 0) and found[1] == ("---\n" + long, 1)
    assert found[2] == (None, 0) and found[3] == ("", 0) and found[5] == ("---", 0)
    assert "same line" not in found[4][0]


def test_only_the_lines_to_compare_are_shuffled(spark):
    rows = table(spark, ["One line.\nand  Another!\n\nthe last", None, "alone\n"])
    wanted = spark.createDataFrame([(7, 0, 1), (8, 0, 3), (9, 2, 0)], "id long, doc_id long, line int")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = _texts(rows, wanted)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert {tuple(r) for r in found.collect()} == {(7, "and another"), (8, "the last"), (9, "alone")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Lines are cut out of the documents below the exchange, not above it.
    assert plan.index("Exchange") < plan.index("MapInArrow")


def test_all_similar_lines_with_a_common_token_go(spark):
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrst"
    lines = []
    for k in range(600):
        line = " ".join("".join(rng.choices(letters, k=rng.randrange(3, 9))) for _ in range(12))
        slips = rng.sample([at for at, letter in enumerate(line) if letter != " "], 6)
        lines += [line, "".join("z" if at in slips else letter for at, letter in enumerate(line))]
    rows = table(spark, lines)
    tokens = {r.doc_id: [r.tokens[k:k + 4] for k in range(0, len(r.tokens), 4)] for r in _found(rows).collect()}
    alike = {k + 1 for k in range(0, len(lines), 2) if any(a == b for a, b in zip(tokens[k], tokens[k + 1]))}
    gone = {r.doc_id for r in without_repeated_lines(rows).filter("n_removed > 0").collect()}
    assert len(alike) > 100 and gone == alike


def test_lines_of_high_edit_similarity_go(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrst", k=rng.randrange(2, 10)))
    lines = []
    for k in range(200):
        words = [word() for _ in range(5 + k % 46)]
        near = list(words)
        for at in rng.sample(range(len(words)), max(1, len(words) // 6)):
            near[at] = word()
        lines += [" ".join(words), " ".join(near)]
    rows = table(spark, lines)
    # Every pair of lines, by the plain definition of edit similarity.
    a, b = (rows.selectExpr(f"doc_id as {x}", f"text as text_{x}") for x in "ab")
    close = {r.b for r in a.join(b, a["a"] < b["b"]).filter(
        "5 * levenshtein(text_a, text_b, cast(greatest(length(text_a), length(text_b)) div 5 as int)) between 0 and greatest(length(text_a), length(text_b))")
        .collect()}
    gone = {r.doc_id for r in without_repeated_lines(rows).filter("n_removed > 0").collect()}
    assert len(close) > 100 and gone <= close and len(gone) >= 0.95 * len(close)


def test_groups_are_compared_by_single_members(spark):
    # All even ids are similar, and linked in two halves by a token of each; odd ones are similar to none.
    posts = [(token, k, 100, 0) for k in range(0, 600, 2) for token in (1, 2 + k // 300, 4 + k // 300)]
    posts += [(1, k, 100, 0) for k in range(1, 21, 2)]
    compared = []

    def verified(pairs):
        compared.extend((r.a, r.b) for r in pairs.select("a", "b").collect())
        return pairs.filter("a % 2 = 0 and b % 2 = 0").select("a", "b")

    rows = spark.createDataFrame(posts, "token long, id long, size int, mark long")
    links = [(r.a, r.b) for r in links_among(rows, 80, verified, rounds=2).collect()]
    reached = {0}
    while more := {x for pair in links if reached & set(pair) for x in pair} - reached:
        reached |= more
    assert reached == set(range(0, 600, 2))
    pairs = {frozenset(pair) for pair in compared}
    assert len(pairs) == len(compared) < 5000  # 300 similar ids with 10 others, and little else


def test_plans_hold_every_piece_and_little_air():
    rng = np.random.default_rng(4)
    for capacity, n in ((7, 30), (64, 500), (2048, 3000)):
        counts = np.bincount(rng.integers(1, capacity + 1, n), minlength=capacity + 1)
        packing, held = plan(counts, capacity), np.zeros(capacity + 1, dtype=int)
        for times, lengths in packing:
            assert times > 0 and sum(lengths) <= capacity
            for length in lengths:
                held[length] += times
        assert (held == counts).all()
        assert sum(t for t, _ in packing) <= 1.1 * (counts * np.arange(capacity + 1)).sum() / capacity + 1


def test_packed_ids_are_the_tokenizers(spark):
    import zlib

    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    texts = [None, "", "two  spaces \n\n x ", "a<|endoftext|>b", "it's we'LL 12³", "long text " * 60]
    rows = pack(table(spark, texts), folder, capacity=50).orderBy("doc_id", "piece").collect()
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for k, text in enumerate(texts):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        mine = [r for r in rows if r.doc_id == k]
        assert [r.ids_crc32 for r in mine] == [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in mine]
        assert sum(r.length for r in mine) == len(ids) and all(r.length == 50 for r in mine[1:])
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 50


def test_chat_round_trip(spark):
    # Made-up turns full of the template's own marks.
    rng, parts = random.Random(5), ["### ", "</turn>", "\\", "\n", "a", "#", "é😀"]
    turns = [("".join(rng.choices(parts, k=rng.randrange(3))), "".join(rng.choices(parts, k=rng.randrange(9)))) for _ in range(3000)]
    assert parse("".join(format_turn(*turn)[0] for turn in turns)) == turns
    assert all(unescape(escape(text)) == text for _, text in turns)
    rows = spark.createDataFrame([(1, 1, "assistant", "b"), (1, 0, "user", None), (1, None, None, "a"), (2, 0, "assistant", "</turn>")],
                                 "conv_id long, turn long, role string, text string")
    found = {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(format_conversations(rows)).collect()}
    assert found == {1: (3, 1), 2: (1, 7)}


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(6)
    rows = [(k, [float(x) for x in rng.normal(size=8)]) for k in range(300)] + [(300 + k, [1.0] * 8) for k in range(50)]
    rows += [(400, None), (401, [float("nan")] * 8), (402, [])]
    vectors = whole_vectors(spark.createDataFrame(rows, "id long, v array<float>"), "v", 64).select("id", "vector")
    data = {r.id: np.array(r.vector) for r in vectors.collect()}
    assert len(data) == 350
    found = {(r.query_id, r.rank, r.id, r.score) for r in top_products(vectors, vectors.filter("id % 100 = 0"), 5).collect()}
    wanted = set()
    for q in (0, 100, 200, 300):
        best = sorted((-int(data[q] @ v), k) for k, v in data.items() if k != q)[:5]
        wanted |= {(q, rank + 1, k, -score) for rank, (score, k) in enumerate(best)}
    assert found == wanted


def test_languages_are_told_apart(spark):
    rng = random.Random(7)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(40))
    kinds = {"aa": ["the", "ing", "er"], "bb": ["ción", "os", "ll"]}
    rows = [(k, make(kinds[lang]), lang) for k in range(200) for lang in kinds] + [(-1, None, "aa"), (-2, "123 !", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identified(documents.filter("doc_id % 5 = 0 or doc_id < 0"), learn(documents.filter("doc_id % 5 <> 0"))).collect()
    assert all(r.lang_pred == ("und" if r.doc_id < 0 else r.lang) for r in found)


def test_main_text_of_pages(spark):
    body = "words of the article " * 8
    page = ("<head><title>T</title></head><body><nav>Menu</nav><div class='cookie-notice'>Notice</div><main><h1>A &lt;b&gt;</h1>"
            f"<p>One <i>two</i>\n three<!-- no --><p>{body}</main><div id=comments>Me too</div><script>a<b</script><footer>F</footer>")
    rows = spark.createDataFrame([(1, "http://a/1", page), (2, None, None), (3, "http://a/2", "")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_texts(rows).collect()}
    assert found == {1: f"A <b>\nOne two three\n{body.strip()}", 2: "", 3: ""}


def test_trust_follows_links(spark):
    pages = [(1, "http://Good.org/a", '<a href="http://mid.net/x">'), (2, "http://mid.net/?x=/y", None),
             (3, "http://farm.net/q#z", "<a href=https://x.com/de/1>"), (4, "https://x.com/de/1", ""), (5, None, "x"), (6, "no host", "")]
    rules = [Rule("org", "/", "allow"), Rule("com", "/de/", "block")]
    found = judged_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [
        ("good.org", "/a", "org/", "allow"), ("mid.net", "/", None, "allow"), ("farm.net", "/q", None, "block"),
        ("x.com", "/de/1", "com/de/", "block"), ("", "", None, "allow"), ("", "", None, "allow")]


def test_distrust_reaches_every_linking_host(spark):
    pages = [(0, "https://x.com/de/1", "")] + [(k, f"http://h{k}.net/", "<a href=https://x.com/de/1>") for k in range(1, 4001)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert judged_urls(rows, [Rule("com", "/de/", "block")]).filter("verdict = 'block'").count() == 4001


def test_heading_and_introduction_belong_to_the_article(spark):
    body = "<p>" + "words of the article " * 40 + "</p>"
    inner = f"<h1>Heading</h1><div class=intro><p>Introduction</div><div class=body>{body}</div>"
    pages = [f"<body><nav>Menu</nav><article>{inner}</article><div class=ad>Buy</div></body>", f"<body><nav>Menu</nav><div class=page>{inner}</div></body>",
             f"<body><h1>Heading</h1><p>Introduction</p><article>{body}</article><aside>More</aside></body>"]
    # Many pages of one host, and one page that is built in another way.
    rows = [(k, f"http://h{k % 3}/{k}", pages[k % 3]) for k in range(30)] + [(30, "http://h0/x", pages[2])]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in found} == {f"Heading\nIntroduction\n{('words of the article ' * 40).strip()}"} and len(found) == 31


def test_short_items_are_found_in_long_documents(spark):
    rng = random.Random(9)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    items = [" ".join(words(5 + k % 2)) for k in range(600)]
    texts = [" ".join([*words(rng.randrange(100, 300)), item, *words(200)]) for item in items]
    rows = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contained_items(table(spark, texts), rows).collect()} == {(k, k) for k in range(600)}


def test_rare_languages_are_learned(spark):
    rng = random.Random(10)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(40))
    kinds = {"aa": ["the", "ing", "er"], "bb": ["ción", "os", "ll"], "cc": ["szcz", "ów", "ię"]}
    rows = [(make(kinds[lang]), lang) for lang, n in (("aa", 3000), ("bb", 3000), ("cc", 4)) for _ in range(n)]
    model = learn(spark.createDataFrame(rows, "text string, lang string"), rows=50)
    new = spark.createDataFrame([(make(parts), lang) for lang, parts in kinds.items() for _ in range(10)], "text string, lang string")
    assert all(r.lang == r.lang_pred for r in identified(new, model).collect())


def test_empty_tables(spark):
    none = table(spark, []).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (near_copies(none), without_repeats(none), contained_items(none, items), without_repeated_lines(none),
                   pack(none, os.environ["TOKENIZER_DIR"]), identified(none, learn(none.selectExpr("text", "id as lang")))):
        assert result.count() == 0


def test_class_names_that_only_mention_a_sidebar(spark):
    """Made-up pages: the article lies in containers that say what the page has or lacks."""
    body = "words of the article " * 8
    pages = [f"<main class='content no-sidebar'><p>{body}</main><div class=sidebar>Links</div>",
             f"<div class='page has-sidebar'><article><p>{body}</article><div class='left-sidebar'>Links</div></div>",
             f"<div class='site-header'>Site</div><article><div class='post-header'><h1>Title</h1></div><p>{body}</article>"]
    rows = [(k, f"http://host{k}/", page) for k, page in enumerate(pages)]
    found = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {0: body.strip(), 1: body.strip(), 2: f"Title\n{body.strip()}"}


def test_number_signs_are_no_letters(spark):
    documents = spark.createDataFrame([(1, "some words here", "en"), (2, "\u00bd \u00b2", None), (3, "\u00bd a", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in identified(documents, learn(documents)).collect()}
    assert found == {1: "en", 2: "und", 3: "en"}


def test_odd_cells_never_exceed_what_sets_differ_in():
    rng = np.random.default_rng(3)
    for size, new in ((300, 20), (3000, 200), (513, 510), (2000, 2000)):
        tokens = rng.integers(0, 2**63, size + new, dtype=np.uint64)
        # The second set is smaller, so it may have fewer cells.
        one, two = tokens[:size], tokens[size // 20 + new // 2:size + new // 2]
        cells = [_odd_cells(x, max(8, (len(x) - 1).bit_length())) for x in (one, two)]
        differ = len(np.setxor1d(one, two))
        assert _apart(*cells) == _apart(*cells[::-1]) <= differ
        assert _apart(*cells) * 4 > min(differ, size)


def test_tokens_travel_once_for_each_partner(spark):
    """All that are compared with the same document share one copy of its tokens."""
    pairs = spark.createDataFrame([(1, b) for b in range(2, 2 + PARTNERS // 2)] + [(2, 3)], "a long, b long")
    seats = {r.doc_id: [tuple(s) for s in r.seats] for r in _seats(pairs).collect()}
    assert seats[1] == [(1, 0, None)]
    assert sorted(seats[3]) == [(1, 0, 3), (2, 0, 3)]
    assert sum(map(len, seats.values())) == pairs.count() + 2
