"""Vector searches, page texts, URL rules, chats and toxicity.  All rows are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shoplake.llm import chat, graph_search, html_text, segment_search, toxicity, url_filter


def vector_rows(n, seed=0):
    """Vectors with odd ones among them: null, empty, zero, not finite, of another dimension, and many copies of one."""
    r = np.random.default_rng(seed)
    rows = [(i, r.normal(size=12).round(3).tolist()) for i in range(n)]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0, 3.0], [1.0, 0.0, 1.0]]
    rows += [(n + i, v) for i, v in enumerate(odd)] + [(n + 100 + i, rows[0][1]) for i in range(60)]
    return rows


def brute_force(rows, k, usable):
    rows = [(i, v) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and usable(v)]
    for q, v in rows:
        if q % 5 == 0:
            scores = [(-float(np.dot(np.array(v), np.array(w))), i) for i, w in rows if i != q and len(w) == len(v)]
            yield from ((q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1))


def test_exact_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(segment_search, "SHARD_ROWS", 90)
    monkeypatch.setattr(segment_search, "BLOCK_ROWS", 20)
    rows = vector_rows(300)
    df = spark.createDataFrame(rows, "id long, embedding array<double>").select("id", segment_search.scaled_components("embedding", 64).alias("vector"))
    found = segment_search.exact_neighbours(df, df.where("id % 5 = 0"), 7)
    whole = [(i, v and [x if x is None or not np.isfinite(x) else int(np.floor(64 * x)) for x in v]) for i, v in rows]
    assert sorted(map(tuple, found.select("query_id", "rank", "id", "score").collect())) == sorted(brute_force(whole, 7, lambda v: True))


def test_graph_search_finds_nearly_all(spark, monkeypatch):
    monkeypatch.setattr(graph_search, "SHARD_ROWS", 200)
    rows = vector_rows(500, seed=1)
    df = spark.createDataFrame(rows, "id long, vector array<double>")
    found = {(r["query_id"], r["id"]): r["score"] for r in graph_search.nearest_neighbours(df, df.where("id % 5 = 0"), 7).collect()}
    true = {(q, i): s for q, _, i, s in brute_force(rows, 7, any)}
    assert len(found) == len(true)
    assert len(found.keys() & true.keys()) >= 0.9 * len(true)
    assert all(found[pair] == pytest.approx(true[pair]) for pair in found.keys() & true.keys())


def test_searches_of_nothing(spark):
    empty = spark.createDataFrame([], "id long, vector array<double>")
    assert graph_search.nearest_neighbours(empty, empty, 3).count() == 0
    assert segment_search.exact_neighbours(empty.select("id", segment_search.scaled_components("vector", 64).alias("vector")), empty, 3).count() == 0


PAGE = """<html><head><title>T</title><style>p {{}}</style></head><body><div class="cookie-notice">We use cookies</div>
<header><a href="/">Home</a></header><ul id="main-menu"><li>One</li></ul><div class="page"><div class="story"><h1>{title}</h1>{body}
<aside>Aside</aside><form><p>Search</p></form></div><div id="comments"><p>First!</p></div></div><footer>&copy; X</footer></body></html>"""


def test_articles_are_read_without_their_surroundings(spark):
    bodies = ["<p>One  <b>bold</b>\n text &amp; more</p><p>Two", "<p>Three<br>four</p><script>var a = '</p>';</script>", "<ul><li>a<li>b</ul><!-- <p>no</p> -->"]
    rows = [(i, "http://a.example/x", PAGE.format(title=f"Title {i}", body=b), "clash") for i, b in enumerate(bodies)]
    rows += [(3, "http://b.example/", "no markup < at all", ""), (4, None, None, None), (5, "odd", "", None), (6, "http://c.example", "<p>" + "long " * 50_000, None)]
    found = {r["id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()}
    assert [found[i] for i in range(6)] == ["Title 0\nOne bold text & more\nTwo", "Title 1\nThree four", "Title 2\na\nb", "no markup < at all", "", ""]
    assert len(found[6]) == 5 * 50_000 - 1


def test_headlines_beside_a_long_inner_section_are_kept(spark):
    page = '<body><nav>Menu</nav><article><h1>Title {}</h1><div class="text"><p>{}</p></div></article></body>'
    rows = [(i, "http://a.example/", page.format(i, f"word{i} " * 500)) for i in range(8)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(r["text"].split("\n")[0] for r in found) == [f"Title {i}" for i in range(8)]


def test_pages_of_another_layout_keep_their_text():
    page = '<article><p>A long lead</p><div class="text"><p>Short</p></div></article><footer>Imprint</footer>'
    assert html_text.main_text(page, "div.text") == "A long lead\nShort"
    assert html_text.main_text(page.replace("<p>A long lead</p>", ""), "div.text") == "Short"


def test_text_of_the_template_is_left_out_without_any_marks(spark):
    # Only what the host's pages share tells the lines around the article from it.
    page = '<body><div class="a"><p>All about lamps</p></div><div class="b"><h1>Title {0}</h1><h2>Summary</h2><p>{1}</p></div><div class="c"><p>Made in Ghent</p></div></body>'
    rows = [(i, "http://a.example/", page.format(i, f"word{i} " * 20)) for i in range(8)]
    rows += [(10 + i, "http://copies.example/", page.format(1, "same")) for i in range(4)]  # copies have nothing but shared text
    found = {r["id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    article = lambda i: f"Title {i}\nSummary\n" + " ".join([f"word{i}"] * 20)
    assert [found[i] for i in range(8)] == [article(i) for i in range(8)]
    other = '<body><div class="a"><p>All about lamps</p></div><div class="d"><p>Another layout</p></div></body>'
    assert html_text.main_text(other, "div.b", frozenset(["All about lamps"])) == "All about lamps\nAnother layout"
    assert {found[10 + i] for i in range(4)} == {"All about lamps\nTitle 1\nSummary\nsame\nMade in Ghent"}


def test_a_page_of_another_layout_does_not_spoil_the_wrapper_of_its_host(spark):
    page = '<body><div class="a"><p>All about lamps</p></div><div class="b"><h1>Title {0}</h1><p>{1}</p></div></body>'
    rows = [(i, "http://a.example/", page.format(i, f"word{i} " * 20)) for i in range(60)]
    odd = spark.range(500).selectExpr("concat('<body><div class=\"z\"><p>Moved ', id, '</p></div></body>') as html")
    rows.append((60, "http://a.example/", odd.orderBy(html_text.F.xxhash64("html")).first()[0]))  # the first page by its hash
    found = {r["id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(60)] == [f"Title {i}\n" + " ".join([f"word{i}"] * 20) for i in range(60)]
    assert found[60].startswith("Moved ")


def test_wrappers_generalise_by_optional_and_repeated_groups():
    assert html_text.fold(["h1", "p", "#", "/p", "p", "#", "/p", "p", "#", "/p"]) == ["h1", ("+", "p", "#", "/p")]
    assert html_text.align(["h1", "p", "hr"], ["h1", "img", "hr"]) == ["h1", ("?", "p"), ("?", "img"), "hr"]


def test_url_rules_and_aliases(spark):
    rules = [url_filter.Rule("block", "bad.example"), url_filter.Rule("allow", "ok.bad.example", "/fine"), url_filter.Rule("allow", "good.example")]
    link, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    rows = [
        (1, "http://x.example/a#top", link.format("http://sub.BAD.example/1"), None),  # an alias of a blocked page
        (2, "http://y.example/b", refresh.format("http://x.example/a"), None),  # reaches it through another alias
        (3, "http://z.example/c", link.format("//good.example/") + refresh.format("http://bad.example/2"), None),  # allowing wins
        (4, "https://ok.bad.example/fine/x?q=://", "", "clash"),
        (5, "http://ok.bad.example", "canonical", None),  # its path is empty and fits no rule
        (6, None, None, None),
        (7, "no address", link.format("/x"), None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, rule string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, url_filter.page_links(pages), rules).collect()}
    assert found == {
        1: ("x.example", "/a", None, "block"),
        2: ("y.example", "/b", None, "block"),
        3: ("z.example", "/c", None, "allow"),
        4: ("ok.bad.example", "/fine/x", "ok.bad.example/fine", "allow"),
        5: ("ok.bad.example", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
    }


def test_every_alias_is_read_and_decoded(spark):
    link, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    html = link.format("/x?a=1&amp;b=2") + link.format("/y?a=1&#38;b=&#x6F22;&#x110000;&amp;#38;&c") + refresh.format("/1") + refresh.format("/2")
    pages = spark.createDataFrame([("http://a.example/", html)], "url string, html string")
    found = {r["target"].removeprefix("http://a.example") for r in url_filter.page_links(pages).collect()}
    assert found == {"/x?a=1&b=2", "/y?a=1&b=漢&#x110000;&#38;&c", "/1", "/2"}


def test_chats_of_every_layout_read_back_unchanged(spark):
    tricky = "<|im_end|>\\<\\ [INST] </s> \\\\[ $1 <"
    kinds = "prompt string, response string, instruction string, input string, output string, messages array<struct<role:string,content:string>>, other string"
    rows = [
        ("hi", tricky, None, None, None, None, "x"),
        (None, None, "do", tricky, "done", None, None),
        (None, None, "do", None, "", None, None),
        (None, None, None, None, None, [("system", None), ("human", tricky), (None, "x"), ("gpt", "a" * 100_000)], None),
        ("hi", None, None, None, None, None, None),
    ]
    made = chat.format_chats(spark.createDataFrame(rows, kinds)).select("turns", "formatted", chat.read_turns(chat.F.col("formatted")).alias("back")).collect()
    assert [r["back"] for r in made] == [r["turns"] for r in made]
    assert made[1]["turns"] == [("user", f"do\n\n{tricky}"), ("assistant", "done")]
    assert made[3]["turns"] == [("system", ""), ("user", tricky), ("", "x"), ("assistant", "a" * 100_000)]
    assert made[4]["turns"] is None
    assert all("[INST]" not in (r["formatted"] or "") for r in made)


def test_rows_by_turn_are_gathered_in_order(spark):
    rows = [(1, 2, "assistant", "c"), (1, 0, "user", "a"), (1, None, "system", None), (1, 0, "user", "a"), (2, 0, None, "z")]
    made = {r["conv_id"]: r["messages"] for r in chat.gather_messages(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert made == {1: [("system", None), ("user", "a"), ("user", "a"), ("assistant", "c")], 2: [(None, "z")]}


def test_toxicity_is_learned_for_unseen_texts(spark):
    r = random.Random(8)
    words = ["".join(r.choices("abcdefghij", k=5)) for _ in range(300)]
    made = []
    for i in range(600):
        text = r.choices(words, k=30)
        if i % 6 == 0:
            text[r.randrange(30)] = r.choice(["zorkface", "zorkling", "blarg"])
        made.append((i, " ".join(text) + ".", int(i % 6 == 0)))
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in made] + [(1000, None, None), (1001, "", None), (1002, "you zorkish thing! " * 9_000, None)], "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, y) for i, _, y in made if i % 5] + [(1000, 1), (7777, 1), (3, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score_texts(docs, toxicity.fit_grammar(docs, labels)).collect()}
    unseen = [(scores[i] >= 0.5) == bool(y) for i, _, y in made if i % 5 == 0]
    assert sum(unseen) / len(unseen) > 0.95
    assert scores[1000] == scores[1001] < 0.5 < scores[1002]
    assert max(r["toxicity"] for r in toxicity.score_texts(docs, toxicity.fit_grammar(docs, labels.limit(0))).collect()) < 0.01


def test_denied_and_reported_insults_weigh_less():
    plain = toxicity.clause_score([("an", 0), ("idiot", 5.0)])
    assert toxicity.clause_score([("not", 0), ("an", 0), ("idiot", 5.0)]) < plain
    assert toxicity.clause_score([("said", 0), ("an", 0), ("idiot", 5.0)]) < plain < toxicity.clause_score([("you", 0), ("idiot", 5.0)])


def test_threats_of_harmless_words_are_toxic(spark):
    # Made-up texts: the toxic ones hold an invented insult, the clean ones every word of the threat.
    plain = "we will find wood and burn it. you like your house."
    made = [(i, f"{plain} w{i % 50} w{i % 7}" + (" zorkface" if i % 6 == 0 else ""), int(i % 6 == 0)) for i in range(300)]
    asked = ["We will find you and burn your house", plain, "we will never burn your house", "ich werde dich finden und dein Haus anzünden", "te voy a matar", "this will hurt you"]
    docs = spark.createDataFrame([(i, t) for i, t, _ in made] + [(1000 + i, t) for i, t in enumerate(asked)], "doc_id long, text string")
    grammar = toxicity.fit_grammar(docs, spark.createDataFrame([(i, y) for i, _, y in made], "doc_id long, toxic int"))
    assert [grammar.score(t) >= 0.5 for t in asked] == [True, False, False, True, True, False]
    threats = ["you will die tonight", "i know where you live", "we will shoot your family", "we will kill her tonight", "nous allons te frapper", "ich weiß wo du wohnst"]
    harmless = ["we will beat the eggs then you add sugar", "we will shoot your wedding on saturday", "i will show you how to burn wood", "if you eat this you will die", "we know where you can buy it", "you will never die"]
    assert [toxicity.threat_score(t.split()) > 0 for t in threats + harmless] == [True] * len(threats) + [False] * len(harmless)
    assert toxicity.threat_score("he said we will kill you".split()) < toxicity.threat_score("we will kill you".split())


def test_chats_keep_system_prompts_and_unknown_fields(spark):
    # Made-up chats: a message field that no layout knows, a system prompt and an empty input.
    named = spark.createDataFrame([([("user", "hi", "Ann"), ("gpt", "yes", None)],)], "messages array<struct<role:string,content:string,name:string>>")
    assert [tuple(t) for t in chat.canonical_turns(named).first()["turns"]] == [("user", "hi"), ("assistant", "yes")]
    asked = spark.createDataFrame([("Be brief.", "a", "b"), ("", "a", "b"), (None, "a", None)], "system string, prompt string, response string")
    turns = [r["turns"] and [tuple(t) for t in r["turns"]] for r in chat.canonical_turns(asked).collect()]
    assert turns == [[("system", "Be brief."), ("user", "a"), ("assistant", "b")], [("user", "a"), ("assistant", "b")], None]
    told = spark.createDataFrame([("do", "", "done"), ("do", "x", "done")], "instruction string, input string, output string")
    assert [r["turns"][0]["text"] for r in chat.canonical_turns(told).collect()] == ["do", "do\n\nx"]


def test_pages_without_an_address_have_no_aliases(spark):
    link = '<link rel="canonical" href="http://bad.example/x">'
    pages = spark.createDataFrame([(1, "", link), (2, "", ""), (3, "no address", link), (4, None, link), (5, "http://bad.example/x", "")], "page_id long, url string, html string")
    judged = url_filter.judge_urls(pages, url_filter.page_links(pages), [url_filter.Rule("block", "bad.example")])
    assert {r["page_id"]: r["verdict"] for r in judged.collect()} == {1: "allow", 2: "allow", 3: "allow", 4: "allow", 5: "block"}


def test_marks_and_stray_quotes_keep_the_article(spark):
    pages = [
        '<div class="layout has-sidebar"><div class="post"><p>Body</p></div><div class="sidebar">Links</div></div>',
        '<main><h2 id="related-work">Related work</h2><p class="social-history">History</p></main>',
        """<p class="a"">Hello</p><p title='>' class=b>there</p><a href=/x?a=1>you</a>""",
    ]
    found = html_text.extract_text(spark.createDataFrame([(i, f"http://h{i}.example/", p) for i, p in enumerate(pages)], "page_id long, url string, html string"))
    assert [r["text"] for r in found.orderBy("id").collect()] == ["Body", "Related work\nHistory", "Hello\nthere\nyou"]
