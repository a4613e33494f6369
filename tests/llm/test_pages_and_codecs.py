"""Pages, archives, URLs, piece codec and vector search, on small tables made up for the tests."""

import hashlib
import io

import numpy as np
import pytest
import sentencepiece

from fleetpulse.llm import html_text, url_filter, vector_search, warc
from fleetpulse.llm.sentencepiece_codec import MARKER, PieceModel
from fleetpulse.session import new_workspace

PAGE = """<html><head><title>T</title><script>x = "<p>no</p>"</script></head><body class="header-on">
<nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies, a lot of them, and say so at length.</div>
<article><h1>Fish &amp; chips</h1><p>First,  <b>bold</b>&nbsp;line<br>goes on.<p>Second one.<div class=ad>Buy!</div>
<table><tr><td>a<td>b<tr><td>c</table><ul><li>x<li>y</ul><form><input value=q>Search</form></article>
<section id="comments"><p>Nice article, I liked it very much, thank you!</p></section><footer>&copy; me</footer>"""


def test_main_text():
    assert html_text.main_text(PAGE).split("\n\n") == [
        "Fish & chips", "First, bold line goes on.", "Second one.", "a b", "c", "x", "y"]
    plain = '<body><div id=menu>Home, News</div><div><div class="sidebar">Other</div><p>Long text, with marks.<p>End</div>'
    assert html_text.main_text(plain) == "Long text, with marks.\n\nEnd"
    assert [html_text.main_text(x) for x in (None, "", "<p>", "just text", "<script>x")] == ["", "", "", "just text", ""]


LONG = "<p>A long paragraph, with marks, that says a lot.</p><p>Another one, also long, and with marks.</p>"
LONG_TEXT = ["A long paragraph, with marks, that says a lot.", "Another one, also long, and with marks."]


def test_path_scores_choose_the_content():
    page = f"<body><article>Teaser</article><div>{LONG}</div><div>Imprint</div>"
    assert html_text.main_text(page).split("\n\n") == LONG_TEXT
    page = (f"<body><ul><li>Home<li>News</ul><div><h1>Title</h1></div><div><p>Intro</p><div>{LONG}</div><p>End</p></div>"
            "<div>Imprint</div>")
    assert html_text.main_text(page).split("\n\n") == ["Title", "Intro", *LONG_TEXT, "End"]
    page = f"<body><div>Imprint</div><article><div><h2>Title</h2>by me</div><div>{LONG}</div></article>"
    assert html_text.main_text(page).split("\n\n") == ["Title", "by me", *LONG_TEXT]


def test_left_out_end_tags_hide_no_content():
    article = f"<article>{LONG}</article>"
    for page in (f"<html><head><title>T</title><meta charset=utf-8><body>{article}", f"<head><title>T</title>{article}",
                 f"<head><noscript><link href=x></head><body>{article}<noscript>x</noscript>",
                 f"<body><noscript><img src=x>{article}", f"<body><div><select><option>One</div>{article}<select></select>",
                 f"<body><div><svg><g></div>{article}<svg></svg>",
                 f"<body><div><button><div>Menu</div> more</button></div>{article}"):
        assert html_text.main_text(page).split("\n\n") == LONG_TEXT, page


def test_extract_keeps_rows_and_columns(spark):
    pages = spark.createDataFrame([(1, PAGE, "old"), (1, PAGE, "old"), (2, None, None)], "page_id long, html string, text string")
    rows = html_text.extract(pages).collect()
    assert len(rows) == 3 and sorted(len(r["text"]) for r in rows)[0] == 0


def test_rules_and_verdicts(spark):
    urls = ["http://A.Example.com/en/x?y", "https://www.example.com/en/", "http://b.net/es/1", "http://x.com", "no url", None,
            "http://bcom/", "http://casino-slots.example/en/1", "http://village-school.example/en/1", "http://x.com?/en/"]
    pages = spark.createDataFrame([(u, "h", "v") for u in urls], "url string, host string, verdict string")
    model = url_filter.fit(url_filter.example_urls(spark))
    rows = {r["url"]: r for r in url_filter.judge(pages, ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/"],
                                                  model).collect()}
    assert [(rows[u]["host"], rows[u]["path"], rows[u]["rule"]) for u in urls] == [
        ("a.example.com", "/en/x", "example.com/en/"), ("www.example.com", "/en/", "www.example.com/en/"),
        ("b.net", "/es/1", "net/es/"), ("x.com", "", None), ("", "", None), ("", "", None), ("bcom", "/", None),
        ("casino-slots.example", "/en/1", None), ("village-school.example", "/en/1", None), ("x.com", "", None)]
    assert [rows[u]["verdict"] for u in urls[:3] + urls[7:9]] == ["block", "allow", "block", "block", "allow"]


def test_archive_round_trip(spark):
    long = "WARC/1.1\r\n\r\n" + "é" * 600
    rows = [(1, "http://a/1", long), (2, None, long), (3, "http://a/3\r\nx", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None)]
    pages = warc.mark_revisits(spark.createDataFrame(rows, "capture_id long, url string, payload string"), "capture_id")
    folder = new_workspace(spark, "test") + "/archives"
    warc.write(pages.selectExpr("*", "nullif(original, capture_id) refers_to"), folder)
    got = {r["capture_id"]: r for r in warc.assemble(warc.read(spark, folder)).collect()}
    assert len(got) == 6
    for key, _, payload in rows:
        capture = got[f"<urn:capture:{key}>"]
        body = (payload or "").encode()
        assert capture["capture"]["payload_bytes"] == len(body)
        assert capture["capture"]["payload_digest"] == hashlib.sha1(body).hexdigest()
        assert capture["capture"]["record_type"] == ("revisit" if key < 3 else "response")
        assert capture["capture"]["refers_to"] == ("<urn:capture:3>" if key < 3 else None)
        assert capture["request"] and capture["metadata"]


def _field(number: int, kind: int, value) -> bytes:
    """A protocol-buffer field: a number (0), text (2) or 32-bit float (5)."""
    size = lambda n: bytes([n]) if n < 128 else bytes([n & 127 | 128]) + size(n >> 7)
    body = {0: lambda: size(value), 2: lambda: size(len(value)) + value, 5: lambda: np.float32(value).tobytes()}[kind]()
    return size(number << 3 | kind) + body


def test_pieces_match_sentencepiece():
    """A small unigram model, built here, gives the same ids in both."""
    words = {f"{MARKER}the": -2.0, f"{MARKER}th": -3.5, "e": -3.0, MARKER: -2.5, "n": -3.1, "en": -4.0, "th": -3.3, "t": -4.4, "h": -4.3,
             "é": -5.0, f"{MARKER}{MARKER}": -4.1, "then": -6.2, "hen": -5.5}
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *((f"<0x{b:02X}>", 0.0, 6) for b in range(256)),
              *((p, s, 1) for p, s in words.items())]
    proto = b"".join(_field(1, 2, _field(1, 2, p.encode()) + _field(2, 5, s) + _field(3, 0, k)) for p, s, k in pieces)
    proto += _field(2, 2, _field(3, 0, 1) + _field(35, 0, 1))
    proto += _field(3, 2, _field(1, 2, b"identity") + _field(3, 0, 1) + _field(4, 0, 0) + _field(5, 0, 1))
    library = sentencepiece.SentencePieceProcessor(model_proto=proto)
    own = PieceModel({259 + i: x for i, x in enumerate(words.items())}, list(range(3, 259)))
    for text in ("then the hen", "the  then", " thé x", "", "\n日本 the", "tttheeen" * 40):
        assert own.encode(text) == library.encode(text)
        assert own.decode(own.encode(text)) == text
    assert own.decode(own.encode(f" {MARKER} the{MARKER}")) == f" {MARKER} the{MARKER}"


@pytest.mark.parametrize("scale", [256, 1 << 22])
def test_top_k_matches_brute_force(spark, scale):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.normal(size=8).astype(np.float32).tolist()) for i in range(300)]
    vectors += [(i, vectors[7][1]) for i in range(300, 420)] + [(500, None), (510, [1.0] * 7 + [None]), (520, [float("nan")] * 8),
                                                               (530, [float("inf")] * 8), (540, [1.0, 2.0])]
    vectors += vectors[:3]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(5)
    got = vector_search.top_k(table, vector_search.F.col("id") % 10 == 0, scale=scale).collect()
    whole = {i: [int(np.floor(scale * float(np.float32(x)))) for x in v] for i, v in vectors[:420]}
    expected = []
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert vector_search.top_k(table.where("vec_id < 0"), vector_search.F.col("id") % 10 == 0).isEmpty()


def test_truncated_archive_ends_quietly():
    record = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 9\r\n\r\n"
    assert [r["payload"] for r in warc._parse(io.BytesIO(record + b"123456789\r\n\r\n" + record + b"123"))] == [b"123456789"]
