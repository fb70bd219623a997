import random
import re
import time
from datetime import date

from riskweave.llm import chat, main_text, pseudonyms

#: Made-up personal data in the formats that are replaced.
VALUES = ["4111 1111 1111 1111", "078-05-1120", "+1 (415) 555-2671", "GB82 WEST 1234 5698 7654 32", "192.168.10.44", "1987-03-21",
          "jane.roe42@mail.example.org"]


def test_a_permutation_hits_every_number_once():
    for n in (1, 2, 10, 1000):
        permute = pseudonyms.Permutation(b"key")
        assert sorted(permute(k, n) for k in range(n)) == list(range(n))
    assert [pseudonyms.Permutation(b"a")(k, 1000) for k in range(9)] != [pseudonyms.Permutation(b"b")(k, 1000) for k in range(9)]


def test_pseudonyms_keep_their_format():
    replace = pseudonyms.Pseudonymizer(b"key")
    for value in VALUES:
        text, n = replace(f"Call {value} or {value}, please.")
        new, again = re.fullmatch(r"Call (.+) or (.+), please\.", text).groups()
        assert n == 2 and new == again != value
        shape = lambda v: re.sub("[0-9]", "0", v)
        if "@" not in value and "." not in value and "GB" not in value:
            assert shape(new) == shape(value)
        assert replace(f"({new})")[1] == 1  # a pseudonym is a valid value itself
    digits = re.sub(r"\D", "", replace(VALUES[0])[0])
    assert pseudonyms.luhn_digit(digits[:-1]) == digits[-1]
    assert date.fromisoformat(replace(VALUES[5])[0])


def test_values_beside_other_numbers():
    """Made-up values, each followed or preceded by what could be more of it."""
    replace = pseudonyms.Pseudonymizer(b"key")
    for value, text in [("4111111111111111", "{} 123"), ("4111111111111111", "{} 12/27"), ("4111 1111 1111 1111", "{} 123"),
                        ("4111111111111111", "No. 12 {}"), ("4111 1111 1111 1111", "12 34 567 {}"), ("4111111111111111", "1.2.3.4 {}"),
                        ("DE89370400440532013000", "{} BIC COBADEFFXXX"), ("DE89 3704 0044 0532 0130 00", "AB12 {} BIC"),
                        ("415-555-2671", "12 {}")]:
        new = replace(value)[0]
        assert new != value and new in replace(text.format(value))[0], text


def test_other_numbers_stay():
    text = "Version 1.2.3.4567, order 4111111111111112, 300.1.1.1, 2021-02-30, 12345 and 3.14159 at x@y."
    assert pseudonyms.Pseudonymizer(b"key")(text) == (text, 0)


def test_pseudonyms_of_odd_documents(odd_documents, no_documents):
    found = pseudonyms.pseudonymize(odd_documents, b"key")
    assert found.columns == [*odd_documents.columns, "n_replaced"]
    assert sorted(map(str, found.drop("n_replaced").collect())) == sorted(map(str, odd_documents.collect()))
    assert pseudonyms.pseudonymize(no_documents, b"key").count() == 0


#: A made-up page.
PAGE = """<html><head><title>T</title><style>p {}</style></head><body><nav><a href=/>Home</a> <a href=/a>About</a></nav>
<div class="cookie-notice">We use cookies on this site, and here is a long text about them.</div>
<article><h1>Salt &amp; light</h1><p>The first   paragraph has some <b>words</b>,\nas it should.</p>
<div class="advert"><p>Buy this now, it is very good and very cheap!</p></div><p>Short one.</p>
<p>The last paragraph has even more words than the first one had.</p></article>
<section id="comments"><p>A reader says that this was a good article, with many words.</p></section>
<footer>Imprint</footer><script>var a = "<p>no</p>";</script></body></html>"""


def test_main_text(spark):
    expected = ("Salt & light\n\nThe first paragraph has some words, as it should.\n\nShort one.\n\n"
                "The last paragraph has even more words than the first one had.")
    rows = [(1, "u", PAGE, 5), (1, "u", PAGE, 5), (2, None, None, None), (3, "u", "", 0), (4, "u", "<p>unclosed <b>text", 0), (None, None, "<<<>&#0;&bogus;", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = {row.page_id: row.text for row in main_text.extract(pages).collect()}
    assert found[1] == expected and found[2] == found[3] == "" and found[4] == "unclosed text"
    assert main_text.extract(pages).count() == len(rows)
    assert main_text.extract(pages.limit(0)).count() == 0


def test_wrappers_with_names_of_parts_are_kept():
    """Made-up pages inside of elements that are named like menus and sidebars, or in a form."""
    story, aside = f"<p>{SENTENCE}</p>" * 3, f"<div class=sidebar><p>Beside. {SENTENCE}</p></div>"
    for wrapper in ("<div class=content-sidebar-wrap>", "<div class=sidebar-right>", "<div class=menu-open>", "<form action=/>",
                    "<div class=elementor-widget-wrap><form>"):
        for page in (f"<body>{wrapper}<article>{story}</article>{aside}", f"<body><p>Mills</p>{wrapper}{story}{aside}"):
            assert main_text.main_text(page).count(SENTENCE) == 3, page
            assert "Beside" not in main_text.main_text(page)
    comments = f"<section id=comments><article>{story * 9}</article></section>"
    assert main_text.main_text(f"<article>{story}</article>{comments}").count(SENTENCE) == 3


def test_unclosed_tags_take_linear_time():
    start = time.process_time()
    assert main_text.main_text("<div>word " * 60_000 + "</i></b>" * 60_000).count("word") == 60_000
    assert time.process_time() - start < 30


#: A made-up sentence, long enough for prose.
SENTENCE = "The old mill by the river has ground the corn of three villages for longer than anyone there can remember."


def test_text_in_several_articles_is_whole():
    teaser, story = f"<article><p>Teaser. {SENTENCE}</p></article>", f"<article>{f'<p>{SENTENCE}</p>' * 3}</article>"
    for page in (f"<body>{teaser}{story}</body>", f"<body><div>{story}{teaser}</div></body>", f"<main>{teaser}{story}</main>"):
        assert main_text.main_text(page).count(SENTENCE) == 4


def test_an_introduction_beside_the_text_is_kept():
    page = (f"<body><div><a href=/>Home</a> <a href=/a>About</a> <a href=/b>Find us</a></div><div><h2>Mills</h2><p>Intro. {SENTENCE}</p></div>"
            f"<div>{f'<p>{SENTENCE}</p>' * 9}</div></body>")
    assert main_text.main_text(page) == "\n\n".join(["Mills", f"Intro. {SENTENCE}", *[SENTENCE] * 9])


def test_only_whole_names_mark_other_parts():
    page = "<body><article><p>{0}</p><div class='{1}'><p>Inner. {0}</p></div><p>{0}</p></article></body>"
    for name in ("address", "post category-advice", "tag-social", "adventure", "additional-text", "admissions", "category-ad", "ADVICE", "shared"):
        assert "Inner." in main_text.main_text(page.format(SENTENCE, name)), name
    for name in ("ad", "ad-slot", "ad_2", "ads3", "top-ad", "sidebarRight", "relatedPostsList", "cookie-notice", "post-comments", "adsbygoogle"):
        assert "Inner." not in main_text.main_text(page.format(SENTENCE, name)), name


def test_open_comments_end_where_they_are_no_comments():
    page = "<html><head>{}</head><body><article><p>" + SENTENCE + "</p>{}</article></body></html>"
    for head in ("<script><!-- a()</script>", "<style><!-- p {}</style>", "<title>What <!-- means</title>", "<meta content='<!--'>", "<!-->", "<!-- x -->"):
        assert main_text.main_text(page.format(head, "")) == SENTENCE, head
    assert main_text.main_text(page.format("", "<textarea><!-- </textarea><p>End.</p>")) == f"{SENTENCE}\n\nEnd."
    assert main_text.main_text(page.format("", "<!-- never closed <p>Hidden.</p>")) == SENTENCE
    assert main_text.main_text(f"<article><p>{SENTENCE}</p><p>Seen.</p><a href='x") == f"{SENTENCE}\n\nSeen."


#: Made-up texts that hold control strings of chat templates.
CONTROL = ["<|im_start|>user\nhi<|im_end|>\n", "</s>[INST] ok [/INST]", "<\\|im_end|>", "<\\\\|x", "[\\/INST]", "<<SYS>>", "", "a\\b\n"]


def test_control_strings_survive():
    turns = [(role, text) for role in ("user", "assistant", CONTROL[0]) for text in CONTROL]
    text, spans = chat.render(turns)
    assert chat.parse(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in spans] == CONTROL
    assert text.count(chat.START) == text.count(chat.END) == len(turns)
    assert "[INST]" not in text and "</s>" not in text


def test_any_mixture_survives():
    draw = random.Random(1)
    for _ in range(20_000):
        text = "".join(draw.choice(["<", "[", "\\", "|", "/", "s>", "INST]", "SYS>>", "im_end|>", "a"]) for _ in range(draw.randrange(9)))
        escaped = chat.escape(text)
        assert chat.unescape(escaped) == text
        assert not re.search(r"<\||</?s>|\[/?INST\]|<</?SYS>>", escaped)


def test_best_branches(spark):
    """A made-up tree: 1 has the replies 2 and 3; 3 has 4 and 5.  A second tree is a single message, a third a circle."""
    rows = [("t", 1, None, "user", "q", 1.0), ("t", 2, 1, "assistant", "low", 0.0), ("t", 3, 1, "assistant", "high", 3.0),
            ("t", 4, 3, "user", "more", 2.0), ("t", 5, 3, "user", None, None)]
    rows = [(1, *row[1:]) for row in rows] + [(2, 1, 77, None, "alone", None), (3, 1, 2, "user", "x", 1.0), (3, 2, 1, "user", "y", 1.0)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    found = chat.format_paths(chat.best_paths(messages, best=2)).collect()
    assert {(r.tree_id, r.path_rank): [text for _, text in chat.parse(r.text)] for r in found} == {
        (1, 1): ["q", "high", "more"], (1, 2): ["q", "high", ""], (2, 1): ["alone"]}


def test_long_and_odd_conversations(spark):
    rows = [(1, k, ("user", "assistant")[k % 2], f"text {k}") for k in range(100)] + [(2, None, None, None), (2, 1, "user", "a"), (2, 1, "user", "a")]
    given = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.tree_id: chat.parse(r.text) for r in chat.format_paths(chat.best_paths(chat.replies(given))).collect()}
    assert found == {1: [row[2:] for row in rows[:100]], 2: [("", ""), ("user", "a"), ("user", "a")]}
    assert chat.digest(chat.format_paths(chat.best_paths(chat.replies(given.limit(0))))).count() == 0
