"""Quality scores, repeated lines, benchmark items, URL rules and page texts."""

import os
import random

from market_lake.llm import decontamination, line_dedup, page_text, quality, queries, url_rules


def test_quality_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = queries.quality_scores(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in scored) >= 0.95 * len(scored) > 0


def test_quality_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None, 0.0), (2, "", 0.0), (2, "some words", 0.0)], "doc_id long, text string, quality_score double")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality.score_documents(docs, none).collect()] == [0.5] * 3
    assert quality.keep_good_documents(docs, none, least=0.5).columns == docs.columns


def test_lines_of_a_site_go(spark):
    rows = [(i, f"own line {i}\n  menu \n\nend {i}", "a.org") for i in range(10)]
    rows += [(20, "menu\nkept", "b.org"), (21, "menu", None), (22, None, "a.org"), (23, "menu\nmenu", "a.org")]
    got = line_dedup.drop_boilerplate_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), dropped_col="gone").collect()
    expected = {i: (f"own line {i}\n\nend {i}", 1) for i in range(10)}
    assert {r.doc_id: (r.text, r.gone) for r in got} == expected | {20: ("menu\nkept", 0), 21: ("menu", 0), 22: (None, 0), 23: ("", 2)}


def test_rare_boilerplate_goes_and_copied_articles_stay(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    notice, article = "All rights reserved.", [prose(60) for _ in range(5)]
    texts = [prose(60) for _ in range(380)] + [f"{prose(60)}\n{notice}" for _ in range(8)]
    # Made-up near copies: each has a word of its own at the end.
    texts += ["\n".join([*article, f"{prose(1)}"]) for _ in range(12)]
    df = spark.createDataFrame([(i, t, "a.org") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate_lines(df).collect()}
    assert got == {i: t.removesuffix(f"\n{notice}") for i, t in enumerate(texts)}


def edits(item, text):
    """Fewest edits between an item and any part of a text."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_items_found_within_their_budget():
    rng = random.Random(9)
    for _ in range(400):
        item = decontamination.plain("".join(rng.choice("abc ") for _ in range(30))) or "a"
        text = "".join(rng.choice("abc ") for _ in range(rng.randint(0, 90)))
        least = edits(item, decontamination.plain(text))
        found = decontamination.EditMatcher([(7, item)], 0.3).search(text)
        assert found == ({7: least} if text.strip() and least <= int(len(item) * 0.3) else {})


def test_contaminated_documents_go(spark):
    item = "The quick brown fox jumps over the lazy dog near the old river bank today."
    docs = [(1, f"intro {item.upper()} outro"), (2, "nothing of the kind"), (3, None), (4, item.replace("lazy", "lazzy").replace(" ", "\n")), (5, "")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (1, "another item text entirely"), (2, None), (None, "x")], "item_id long, text string")
    assert {tuple(r) for r in decontamination.find_benchmark_items(df, benchmark).collect()} == {(1, 1, 0), (4, 1, 1)}
    assert {r.doc_id for r in decontamination.drop_contaminated(df, benchmark).collect()} == {2, 3, 5}
    assert decontamination.drop_contaminated(df, benchmark.where("false")).count() == 5


def test_longest_rule_decides(spark):
    rules = [("org", "/", "allow"), ("bad.org", "/x/", "block"), ("bad.org", "/x/ok", "allow")]
    urls = {
        "http://www.BAD.org/x/1?q#f": ("www.bad.org", "/x/1", "bad.org/x/", "block"),
        "https://bad.org/x/ok.html": ("bad.org", "/x/ok.html", "bad.org/x/ok", "allow"),
        "http://notbad.org/x/": ("notbad.org", "/x/", "org/", "allow"),
        "http://bad.org": ("bad.org", "", None, "allow"),
        "bad.org/x/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(i, u, "clash") for i, u in enumerate([*urls, None])], "page_id long, url string, host string")
    got = url_rules.judge_urls(df, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [*urls.values(), urls[None]]


def test_cascade_is_exact_over_its_universe(spark):
    keys = [f"host{i}.org/" for i in range(3000)]
    listed, universe = (spark.createDataFrame([(k,) for k in some], "key string") for some in (keys[::7], keys))
    cascade = url_rules.build_cascade(listed, universe)
    assert [k in cascade for k in keys] == [i % 7 == 0 for i in range(3000)]


PAGE = """<html><head><title>No</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><a href=a>Home</a></nav>
<div class="cookie-notice">We use cookies to make this site better for everyone who reads it.</div>
<article><h1>Title &amp; more</h1><p>First <b>bold</b>word&nbsp;here.<br>Next line<p>See <a href=b>this</a>.<script>var x="</p>no";</script>
<div id="comments"><p>A reader says a lot of things about this article here.</p></div></article>
<aside>Other stories that you may like to read after this one.</aside><form>Mail <input></form><footer>&copy; 2024</footer>"""


def test_main_text_of_a_page(spark):
    expected = "Title & more\nFirst boldword here. Next line\nSee this."
    rows = [(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>a&lt;<"), (5, "u", "<b>" * 2000 + "deep")]
    got = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = [expected, expected, "", "", "a<<", "deep"]
    assert [(r.text, r.n_chars) for r in got] == [(t, len(t)) for t in texts]


def test_items_without_end_tags_close_with_their_list():
    story = "This is the story that people came to read, and it goes on for a while."
    for items in ("<li><a href=a>Home</a>" * 300, "<li><div>Home" * 300):
        assert page_text.main_text(f"<nav><ul>{items}</ul></nav><article><p>{story}</p></article>") == story
    rows = "<tr><td>a<td>b" * 300
    assert page_text.main_text(f"<aside><table>{rows}</table></aside><article><p>{story}</p></article>") == story


def test_an_item_ends_where_the_next_one_starts():
    reader = page_text.BlockReader()
    reader.feed("<ul><li class=menu>a<ul><li>b<li>c</ul>d<li>e</ul><dl><dt class=ad>f<dd>g</dl><table><tr class=ad><td>h<tr><td class=ad>i<td>j</table>")
    reader.close()
    assert [(b.text, b.frame) for b in reader.blocks] == [(t, t in "abcdfhi") for t in "abcdefghij"]


def test_articles_inside_wrappers_and_after_open_buttons():
    # Made-up pages.
    prose = "<p>" + "Words that make up the article of this page. " * 9 + "</p>"
    menu, foot = "<nav><a href=a>Home</a> <a href=b>News</a></nav>", "<footer>Copyright, all rights reserved.</footer>"
    article = f"<h1>Title</h1>{prose}{prose}"
    text = "\n".join(["Title"] + [prose[3:-4].strip()] * 2)
    for page in (
        f'{menu}<div class="has-sidebar"><article>{article}</article><div class="sidebar">Other pages to read.</div></div>{foot}',
        f'{menu}<div class="post ad-free">{article}</div>{foot}',
        f"<form>{menu}{article}{foot}</form>",
        f"{menu}<button>Menu<article>{article}</article>{foot}",
        f"{menu}<div><button>Menu</div>{article}{foot}",
    ):
        assert page_text.main_text(f"<body>{page}</body>") == text, page[:60]
    assert page_text.main_text(f"<form>{menu}<div>{prose}{prose}</div>{foot}</form>") == text.removeprefix("Title\n")


def test_the_tree_weighs_neighbours():
    # Two links in an article: between paragraphs they belong to it, beside other links they don't.
    def kept(sizes, at):
        node, row = page_text.block_classifier(), page_text.features(sizes)[at]
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        return node >= 0.5

    links, prose = (5, 5, False, True), (60, 0, False, True)
    assert kept([prose, links, prose], 1) and not kept([links, links, links], 1)


def test_no_pages(spark):
    assert page_text.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
