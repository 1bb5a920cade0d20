"""Edit fingerprints and page texts on made-up documents and pages."""

from __future__ import annotations

import hashlib
import random
import time

from casaflow.llm import edit_fingerprints as prints
from casaflow.llm.page_text import extract_pages, main_text, minimum_cut


def test_likeness_follows_edits():
    rng = random.Random(3)
    letters = "abcdefghijklmnop qrstuvé"
    text = "".join(rng.choices(letters, k=4000))
    few, many = list(text), list(text)
    for edits, into in ((20, few), (800, many)):
        for _ in range(edits):
            place = rng.randrange(len(into))
            into[place : place + rng.randint(0, 1)] = rng.choice(["", rng.choice(letters)])
    near = [prints.likeness(prints.text_fingerprint(text), prints.text_fingerprint(t)) for t in (text, "".join(few), "".join(many), text[::-1])]
    assert near[0] == 1.0 and near[1] > 0.7 and near[1] > near[2] > near[3] and near[3] < 0.1
    half = prints.likeness(prints.text_fingerprint(text), prints.text_fingerprint(text[:1500]))
    assert 0.25 < half < 0.5


def test_comparison_with_edited_and_next_text(odd_docs, odd_rows, no_docs):
    got = {r.doc_id: r for r in prints.compare_with_edits(odd_docs).collect()}
    assert len(got) == len(odd_rows)
    ordered = sorted(((i, t or "") for i, t, _ in odd_rows), reverse=True)
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        row, own = got[doc_id], prints.text_fingerprint(text)
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (row.fingerprint, row.edited_fingerprint) == (own, prints.text_fingerprint(edited))
        assert row.near_edited == prints.likeness(own, row.edited_fingerprint)
        assert row.near_next == prints.likeness(own, prints.text_fingerprint(following))
    assert prints.compare_with_edits(no_docs).count() == 0
    nameless = prints.compare_with_edits(odd_docs.limit(3).selectExpr("null as doc_id", "text"))
    assert nameless.count() == 3


def test_similar_documents(spark):
    rng = random.Random(5)
    text = " ".join(rng.choices(["oak", "elm", "ash", "fir", "yew", "box"], k=500))
    other = " ".join(rng.choices(["red", "blue", "green", "grey"], k=500))
    rows = [(1, text), (2, text[:1000] + "x" + text[1000:]), (3, other), (4, text)]
    df = spark.createDataFrame([(i, prints.text_fingerprint(t)) for i, t in rows], "doc_id long, fingerprint string")
    assert {(r.doc_id, r.similar_id) for r in prints.similar_documents(df, 0.6).collect()} >= {(2, 1), (4, 1)}
    assert not [r for r in prints.similar_documents(df, 0.6).collect() if 3 in (r.doc_id, r.similar_id)]


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(2)
    for _ in range(60):
        n = rng.randint(1, 7)
        terminal = [(rng.random() * 3, rng.random() * 3) for _ in range(n)]
        edges = [(a, b, rng.random()) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(kept):
            own = sum(t[0] if not k else t[1] for t, k in zip(terminal, kept))
            return own + sum(c for a, b, c in edges if kept[a] != kept[b])

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert abs(cost(minimum_cut(terminal, iter(edges))) - best) < 1e-6


# made-up pages
PLAIN = """<!DOCTYPE html><html lang="en"><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header class="site-header"><a href="/">Home</a></header><nav><ul><li><a href="/a">The</a></li></ul></nav><!-- ad -->
<div class="ad">Buy this now.</div><article><h1>A title</h1><p><b>Bold &amp; unclosed.<br><p>Text  with
<i>in</i>line &lt;marks&gt; and a <a href="/x">link</a>.</p><p>Buy this now.</p><aside>Read also</aside></article>
<div id="comments"><article><p>I liked this long and thoughtful story very much, thank you for it.</p></article></div>
<form><label>Mail</label><button>Send</button></form><div class="cookie-notice">We use cookies.</div><footer>&copy; T</footer></body></html>"""
ARTICLE = "A title Bold & unclosed. Text with inline <marks> and a link. Buy this now."


def test_main_text():
    assert main_text(PLAIN) == ARTICLE
    assert main_text(PLAIN[: PLAIN.index("<aside>")]) == ARTICLE
    bare = "<body><div class=menu><a href=/>Home</a> <a href=/b>News</a></div><div><h1>Title of it</h1>" + "<p>Some words that make up a paragraph of the story.</p>" * 3 + "</div><div class='sidebar'><p>Other stories</p></div>"
    assert main_text(bare) == "Title of it" + " Some words that make up a paragraph of the story." * 3
    for nothing in (None, "", "<html>", "<nav><a href=/>x</a></nav>", "<!-- x", "<script>x", "<a href=/x", "<"):
        assert main_text(nothing) == ""


def test_names_of_wrappers_do_not_hide_the_article():
    story = "Some words that make up a paragraph of the story, which goes on for a while. " * 3
    body, text = f"<h1>Title of it</h1><p>{story}</p><p>{story}</p>", " ".join(f"Title of it {story}{story}".split())
    rest = "<div class='sidebar'><div><p>Other stories</p></div></div><div id='comments'><article><p>I liked it very much.</p></article></div>"
    for name in ("content-sidebar-wrap", "site has-sidebar", "elementor-widget elementor-widget-theme-post-content", "site comments-open"):
        for inner in (f"<main><article>{body}</article></main>", f"<div class='elementor-widget-container'>{body}</div>"):
            assert main_text(f"<body><div class='{name}'>{inner}</div>{rest}</body>") == text
            assert main_text(f"<body><div class='{name}'>{inner}{rest}</div></body>") == text
    short = "<div class='site has-sidebar'><main><article><p>Few words.</p></article></main></div>"
    assert main_text(short) == "Few words."


def test_extract_pages(spark):
    schema = "page_id long, url string, html string, text string, n_chars string"
    rows = [(1, "u", PLAIN, "x", "y"), (1, "u", PLAIN, "x", "y"), (None, None, None, None, None), (3, "v", "<p>" + "word " * 50_000, None, None)]
    got = sorted(tuple(r) for r in extract_pages(spark.createDataFrame(rows, schema)).select(*map(lambda c: c, ["n_chars", "text"])).collect())
    assert got == sorted([(len(ARTICLE), ARTICLE)] * 2 + [(0, ""), (249_999, ("word " * 50_000).strip())])


def test_scripts_headlines_and_very_long_pages():
    told = "Some words that make up a paragraph of the story. " * 3
    assert main_text(f"<script>var a='<!--';</script><article><p>{told}</p></article>") == told.strip()
    assert main_text(f"<article><header><h1>Its headline</h1></header><p>{told}</p></article>") == f"Its headline {told.strip()}"
    page = f"<body>{f'<p>{told}</p><ul class=menu><li><a href=x>go home</a></li></ul>' * 20_000}</body>"
    start = time.perf_counter()
    assert main_text(page).count("story") == 60_000 and len(page) > 4_000_000
    assert time.perf_counter() - start < 60


def test_similar_pairs_share_a_band():
    """Edited copies of made-up texts, many of which cross the limit between two levels of length."""
    draw, pairs, met, crossed = random.Random(5), 0, 0, 0
    for size in [draw.randrange(40, 2_000) for _ in range(700)] + [draw.randrange(250, 262) for _ in range(200)]:
        text = "".join(draw.choice("abcdefghij klmnop") for _ in range(size))
        at = draw.randrange(size)
        edited = text[:at] + draw.choice(["", "x", "some new words"]) + text[at + draw.randrange(size // 12) :]
        one, other = prints.text_fingerprint(text), prints.text_fingerprint(edited)
        if prints.likeness(one, other) >= 0.8:
            pairs += 1
            met += not set(prints.band_keys(one)).isdisjoint(prints.band_keys(other))
            crossed += one.split(":")[0] != other.split(":")[0]
    assert pairs > 200 and crossed > 5 and met >= 0.99 * pairs, (pairs, crossed, met)
