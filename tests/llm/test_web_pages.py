import gzip
import io
import zlib

import pytest

from ergflow.llm.page_text import align, extract_text, main_text, page_wrapper
from ergflow.llm.warc import derive_records, digest, parse_records, read_records, record_bytes, record_table, write_records

PAGE = """<!DOCTYPE html><html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a>Home</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Caf&eacute; &amp;
 more</h1><p>First <b>bold</b>text.<p>Second<br>line</p><!-- <p>no</p> --><div class="ad">Buy</div><form>Name</form></article>
<div id="comments"><p>Nice!</p></div><aside>Links</aside><footer>(c)</footer></body></html>"""
PLAIN = "<html><body><div>Site motto</div><div><p>{}</p><p>{}</p></div></body></html>"


def test_article_text(spark):
    rows = [(1, "http://a.example/x", PAGE), (2, None, None), (3, "bad", ""), (4, "http://b.example", "<p>cut off &lt; <b"), (5, "http://a.example/x", PAGE)]
    rows += [(k, f"http://C.example/{k}", PLAIN.format(f"one {k}", f"two {k}")) for k in range(10, 14)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame([(*r, 1) for r in rows], "page_id bigint, url string, html string, host int")).collect()}
    assert got[1] == got[5] == "Café & more\nFirst boldtext.\nSecond line"
    assert got[2] == got[3] == "" and got[4] == "cut off <"
    assert got[12] == "one 12\ntwo 12"  # the motto is the same on every page of the host


@pytest.mark.parametrize("region", ['html class="sidebar"', 'body class="has-sidebar widget"', 'main class="social"', 'article class="post comments"'])
def test_names_on_the_page_itself_are_no_furniture(region):
    assert main_text(f"<{region}><p>Text</p></{region.split()[0]}>") == "Text"


@pytest.mark.parametrize("name", ["has-sidebar", "comments-open", "has-header-image", "entry-header"])
def test_names_that_only_contain_a_furniture_word(name):
    assert main_text(f'<body><div class="layout {name}"><p>Text</p></div></body>') == "Text"


@pytest.mark.parametrize("name", ["sidebar", "comments", "cookie-notice", "site-footer", "related-posts", "comment-12", "post-comments"])
def test_whole_furniture_names(name):
    assert main_text(f'<body><p>Text</p><div class="x {name}"><p>Other</p></div></body>') == "Text"


@pytest.mark.parametrize("furniture", ['<div id="comments">{}</div>', "<aside>{}</aside>"])
def test_articles_in_furniture_do_not_replace_the_text(furniture):
    other = furniture.format("<article><p>Other</p></article>")
    assert main_text(f'<body><div class="content"><p>Text</p></div>{other}</body>') == "Text"


def test_copies_of_one_page_keep_their_text(spark):
    page = "<html><body><div><h1>Title</h1><p>Only text</p></div></body></html>"
    rows = [(k, f"http://a.example/{k}", page) for k in range(5)]
    found = extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert [r.text for r in found] == ["Title\nOnly text"] * 5


def test_wrapper_has_repeated_and_optional_groups():
    a, b = (page_wrapper(f"<body><ul>{'<li>x</li>' * n}</ul>{extra}<p>{n}</p></body>") for n, extra in ((2, ""), (3, "<section>new</section>")))
    merged = {item[0]: item[1:4] for item in align(a, b)}
    assert merged["#<body><ul><li>"][1] and merged["<section>"][0] and not merged["<ul>"][0]
    assert merged["#<body><p>"][2] is None  # texts differ: a slot


def test_archive_round_trip_and_derivatives(spark, workdir):
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-Note: 1\r\n\r\n" + "<p>café</p>WARC/1.1\r\n\r\n".encode("latin-1")
    headers = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.example/", "WARC-Date": "2021-01-01T00:00:00Z"}
    rows = [(headers, bytearray(body)), ({"WARC-Type": "response"}, None), ({"WARC-Type": "request"}, bytearray(b"GET"))]
    records = spark.createDataFrame(rows, "headers map<string,string>, block binary")
    files = write_records(records, f"file://{workdir}/archives").checkpoint()
    back = read_records(files).collect()
    assert sorted(bytes(r.block) for r in back) == sorted([body, b"", b"GET"])
    derived = {(r.record_type, r.refers_to): r for r in record_table(derive_records(read_records(files))).collect()}
    text, about = derived["conversion", "<urn:uuid:1>"], derived["metadata", "<urn:uuid:1>"]
    assert text.content.splitlines()[0] == "café" and text.target_uri == about.target_uri == "http://a.example/"
    assert text.block_digest == digest(text.content.encode()) and text.record_id in about.content and "http-x-note: 1" in about.content
    assert len(derived) == 4
    cut = record_bytes(headers, body) + record_bytes(headers, body)[:-20]
    assert len(list(parse_records(io.BytesIO(gzip.decompress(gzip.compress(cut)))))) == 1


@pytest.mark.parametrize("headers, body, text, reason", [
    ("Transfer-Encoding: chunked", b"5;x=1\r\n<p>ab\r\nA\r\nc</p><p>de\r\n0\r\n\r\n", "abc\nde", ""),
    ("Transfer-Encoding: chunked", b"<p>stored whole</p>\r\n", "stored whole", ""),
    ("Content-Encoding: gzip", gzip.compress(b"<p>packed</p>"), "packed", ""),
    ("Content-Encoding: deflate", zlib.compress(b"<p>packed</p>")[2:-4], "packed", ""),
    ("Content-Encoding: br", b"??", "", "content encoding br is not supported"),
    ("Content-Type: image/png", b"PNG <p>x</p>", "", "image/png is not text"),
])
def test_bodies_as_servers_send_them(spark, headers, body, text, reason):
    block = f"HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\n{headers}\r\n\r\n".encode() + body
    records = spark.createDataFrame([({"WARC-Type": "response"}, bytearray(block))], "headers map<string,string>, block binary")
    derived = {r.record_type: r.content for r in record_table(derive_records(records)).collect()}
    assert derived["conversion"] == text and ("conversion-empty: " + reason in derived["metadata"]) == bool(reason)
    assert "http-set-cookie: a=1\r\nhttp-set-cookie: b=2\r\n" in derived["metadata"]


@pytest.mark.parametrize("other", [
    "<button>Buy</button>", "<select><option>One<option>Two</select>", "<label>Name <b>here</b></label>", '<span class="ad">Buy <span>now</span> here</span>',
    '</p><p class="advert">Buy <b>now</b>', '</p><ul><li class="share">Share</li></ul><p>', '</p><div class="disqus_thread"><p>Nice</p></div><p>',
])
def test_controls_and_adverts_inside_the_text(other):
    assert main_text(f"<body><p>Text{other}</p><p>More <span>text</span></p></body>") == "Text\nMore text"
