"""Page text, url verdicts, personal data, secrets and quality on made-up rows."""

import base64
import json
import os
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockwise.llm import credentials, html, personal, quality, queries, urls

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home page</a></li></ul></nav><div class="cookie-notice"><p>We use cookies</p></div>
<article><header><h1>A &amp;amp; B</h1></header><p>First  <b>bo</b>ld&nbsp;text<br>line<!-- no --></p>
<div class="ad">Buy now</div><p>1 &lt; 2 <p>Last one<form><input name=q>Search</form></article>
<section id="comments"><p>Nice post, thank you all</p></section><aside>More</aside><footer>&copy; us</footer></body></html>"""


def test_all_of_a_marked_article_stays():
    weights = {"p>a": -3.0, "<a>": -1.0, "<p>": -1.0}
    linked = "<p><a href=/s>Source of it all</a></p>"
    page = f"""<ul><li><a href=/>Home page</a></li></ul><article>{linked}<p>{'word ' * 20}</p>
<div class="share-price">Shares fell 3 percent</div><div class="shareButtons">Tweet it</div>{linked}</article>"""
    text = " ".join(["word"] * 20)
    assert html.main_text(page, weights) == f"Source of it all\n{text}\nShares fell 3 percent\nSource of it all"


def test_best_region_equals_brute_force():
    rng = random.Random(5)
    weights = {"p": 1.0, "li>a": -2.0, "li": -0.7, "<b>": -3.0}
    for _ in range(200):
        blocks = [
            (rng.choice(["p", "li>a", "li"]), rng.randint(1, 5), Counter(b=rng.randint(0, 3)), str(n), False)
            for n in range(rng.randint(1, 9))
        ]

        def score(first, last):
            words = sum(weights[kind] * n for kind, n, *_ in blocks[first:last])
            return words + sum(weights["<b>"] * tags["b"] for _, _, tags, *_ in blocks[first + 1:last])

        best = max(score(i, j) for i in range(len(blocks)) for j in range(i + 1, len(blocks) + 1))
        found, texts = html._best_region(iter(blocks), weights)
        assert found == pytest.approx(max(best, 0.0))
        assert not texts or score(int(texts[0]), int(texts[-1]) + 1) == pytest.approx(best)


def test_broken_markup_takes_linear_time():
    """Unclosed tags and quotes of made-up pages, a megabyte each."""
    for piece in ("<a ", "<a b='", "<a '>'", "<!x", "<p x=\"'>a</p>", "</a "):
        start = time.process_time()
        html.main_text(piece * (1_000_000 // len(piece)), {})
        assert time.process_time() - start < 20, piece


def test_main_text_of_a_page():
    assert html.main_text(PAGE, {}) == "A &amp; B\nFirst bold text line\n1 < 2\nLast one"
    for empty in (None, "", "<p>", "<script>x", "<nav>only a menu</nav>"):
        assert html.main_text(empty, {}) == ""
    assert html.main_text("plain  text", {}) == "plain text"


def test_furniture_names_on_wrappers_keep_the_article():
    text = "The article has a few words of its own"
    menu, comments = "<nav><a href=/>Home page</a></nav>", f"<div id=comments><p>{'Nice post ' * 30}</p></div>"
    for page in (
        f'<div class="layout has-sidebar">{menu}<article><p>{text}</p></article><aside>More</aside></div>',
        f'<form id="page">{menu}<div class="with-menu"><main><p>{text}</p></main>{comments}</div></form><footer>us</footer>',
        f'<form>{menu}<div class="no-comments"><p>{text}</p><div class="ad">Buy now</div></div></form>',
        f'<article><div class="share-enabled"><p>{text}</p></div></article>{comments}',
        f'<div class="has-sidebar">{menu}<p>{text}',
    ):
        assert html.main_text(page, {}) == text
    page = f"<p>{text}</p><div class=comments><p>{'Nice post ' * 6}</p></div><p>Its end</p>"
    assert html.main_text(page, {}) == f"{text}\nIts end"


def test_learned_weights_leave_out_unmarked_furniture(spark):
    pages = [(f"<div><i>x</i> related links here</div><article><p>{'word ' * n}</p></article>",) for n in range(5, 60)]
    weights = html.fit_weights(spark.createDataFrame(pages, "html string"))
    page = f"<div><i>x</i> related links here</div><p>{'word ' * 30}</p><div>more links</div>"
    assert html.main_text(page, weights) == " ".join(["word"] * 30)


# Made-up host names of sites to block and to allow.
BLOCKED = "casino poker slots bingo betting adult porn escort pills viagra replica spam clickbait warez malware bonus".split()
ALLOWED = "news library museum docs garden physics weather recipes history council health science travel school music maps".split()


def labelled_urls(spark, split=slice(None)):
    return spark.createDataFrame([
        (f"https://{a}-{b}.example/page/{n}", blocked)
        for words, blocked in ((BLOCKED, True), (ALLOWED, False))
        for n, (a, b) in enumerate([(a, b) for a in words for b in words if a != b][split])
    ], "url string, blocked boolean")


def test_url_parts_rules_and_verdicts(spark):
    rows = [
        ("http://A.Example.org/es/1?x#y", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("https://example.org/en/19", "example.org", "/en/19", "example.org/en/1", "block"),
        ("https://notexample.org/en/19", "notexample.org", "/en/19", "org/", "allow"),
        ("http://a.com/de/#/fr/", "a.com", "/de/", "com/de/", "block"),
        ("http://casino-bonus.example.net/en/2", "casino-bonus.example.net", "/en/2", None, "block"),
        ("http://library.example.net/en/2", "library.example.net", "/en/2", None, "allow"),
        ("http://a.org", "a.org", "", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    table = spark.createDataFrame([(r[0], "clash") for r in rows], "url string, host string")
    found = [(r.url, *r.judged[:4]) for r in urls.judge_urls(table, labelled_urls(spark)).collect()]
    assert found == rows


def test_url_classifier_on_held_out_urls(spark):
    held_out = labelled_urls(spark, slice(1, None, 2))
    judged = urls.judge_urls(held_out, labelled_urls(spark, slice(0, None, 2)), rules={"none/": "allow"}).collect()
    assert sum((r.judged.verdict == "block") == r.blocked for r in judged) / len(judged) > 0.95


def test_urls_without_usable_labels_are_allowed(spark):
    labels = spark.createDataFrame([(None, True), ("no host", True), ("http://a.net/", None)], "url string, blocked boolean")
    pages = spark.createDataFrame([("http://casino.net/x",), (None,)], "url string")
    assert [r.judged.verdict for r in urls.judge_urls(pages, labels).collect()] == ["allow", "allow"]


# Made-up personal data.
PRIVATE = "x@y@mail.example.com, 10.0.0.256 or 1.2.3.4.5; card 4539 1488 0343 6467, 4539148803436468. +1 (212) 555-0100!"


def test_base_spans_equal_the_plain_patterns():
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= sum(map(str.isdigit, m)) <= 19 and personal._luhn(re.sub(r"\D", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= sum(map(str.isdigit, m)) <= 15),
    }
    texts = [PRIVATE, "", "a@b.c@d.e_f@g.h.i- .@x.y", "é1.1.1.1 +12 34567890 1-2-3-4-5-6-7-8-9-0-1-2-3-4", "@" * 9, "a" * 50_000]
    for text in texts:
        wanted = {
            (kind, m.start(), m.end())
            for kind, (pattern, good) in plain.items()
            for m in (re.finditer(pattern, text) if len(text) < 1000 else ()) if good(m[0])
        }
        assert set(personal.base_spans(text)) == wanted


@pytest.mark.parametrize("text", ["INFO(AT)FIRMA.DE", "Info [At] firma.de", "info(at)firma.de"])
def test_spelled_email_in_any_case(text):
    # Made-up addresses.
    assert [(c["kind"], c["start"], c["end"]) for c in personal.find_candidates(text)] == [("spelled_email", 0, len(text))]


def test_further_personal_data_needs_support(spark):
    rows = [(n, f"{PRIVATE} Contact: Mr James Miller, phone (212) 555-0{n:03d}.") for n in range(30)]
    rows += [(90, "Was Was Was. Ating Ating"), (91, None), (92, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    candidates = table.select("doc_id", personal.candidate_spans(F.col("text")).alias("candidates"))
    found = {r.doc_id: {s.kind for s in r.personal} for r in personal.personal_spans(candidates).collect()}
    assert found[1] == {"email", "ip", "card", "phone", "person", "national_phone"}
    assert found[90] == found[91] == found[92] == set()


def der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def test_encoded_secrets_must_decode():
    # Made-up keys and tokens: right structure, meaningless content.
    key = der(0x30, der(2, b"\0"), *(der(2, bytes([n]) * 40) for n in range(1, 9)))
    encoded = base64.b64encode(key).decode()
    header = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    good = [f"-----BEGIN RSA PRIVATE KEY-----\n{encoded}\n-----END RSA PRIVATE KEY-----", encoded, key.hex(), f"{header}.e30.c2ln"]
    kinds = [{kind for kind, *_ in credentials.find_secrets(f"see {text} there")} - {"hex"} for text in good]
    assert kinds == [{"private_key"}] * 3 + [{"signed_token"}]
    broken = [encoded[:60] + encoded[64:], encoded.replace("M", "N", 1), "eyJhbGciOiJ.e30.c2ln", "M" * 100]
    assert all(not credentials.find_secrets(f"see {text} there") for text in broken)


def test_private_keys_with_escaped_line_breaks():
    # A made-up key: right structure, meaningless content.
    key = der(0x30, der(2, b"\0"), *(der(2, bytes([n]) * 40) for n in range(1, 9)))
    encoded = base64.b64encode(key).decode()
    lines = ["-----BEGIN PRIVATE KEY-----", *re.findall(".{1,64}", encoded), "-----END PRIVATE KEY-----"]
    for end in ("\\n", "\\r\\n", "\\\\n"):
        armoured = end.join(lines)
        text = f'{{"private_key": "{armoured}{end}"}}'
        assert [text[s:e] for kind, s, e in credentials.find_secrets(text) if kind == "private_key"] == [armoured]
    text = f"KEY=first\\n{encoded}"
    assert [text[s:e] for kind, s, e in credentials.find_secrets(text) if kind == "private_key"] == [encoded]


def test_patterned_secrets():
    # Made-up credentials.
    text = 'password: secret: abcdefgh API_KEY="abcdefgh1" AKIA123456789012 AKIA1 ' + "0a" * 16 + " token=short"
    assert [(k, text[s:e]) for k, s, e in credentials.find_secrets(text)] == [
        ("assign", 'API_KEY="abcdefgh1'), ("access", "AKIA123456789012"), ("hex", "0a" * 16),
    ]
    assert credentials.find_secrets(None) == credentials.find_secrets("") == []


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    rows = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(rows) - len(set(rows)), len(repeated)
    )


def test_quality_measures_equal_a_plain_count(spark):
    texts = [
        None, "", " \n\t", "a b c d e f g h", "a b c d e f g h " * 2, "a " * 30, "1 2 3 4 5 6 7 8 9 x 1 2 3 4 5 6 7 8 9 y 2 3 4 5 6 7 8 9",
        "é ñ #*\n\nline\nline\n line\nline", "\x0bw\x0c|<>",
    ]
    table = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "n int, text string")
    found = table.select("n", quality.text_measures(F.col("text")).alias("m")).orderBy("n").collect()
    got = [(r.m.words.n_words, r.m.words.word_chars, r.m.n_symbols, r.m.lines.n_dup_lines, r.m.words.n_repeat_words) for r in found]
    assert got == [measures(t) for t in texts]


@pytest.fixture(scope="module")
def labelled(spark):
    folder = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.01"
    return queries.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()


def test_quality_verdicts_agree_with_labels(labelled):
    judged = labelled[~labelled.base_failed]
    assert (judged.kept == (judged.quality == 1)).mean() > 0.95
    assert judged[judged.quality == 1].kept.mean() > 0.98
