"""Operators on single texts, pages, addresses and conversations, held against plain versions."""

import hashlib
import os
import re
import time
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from panelkit.llm import bpe, chat_format, jobs, license_index, line_blocks, line_crf, url_filter, weak_toxicity

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = ["it's  we'll\tsay 12,5 % \n\n x", "", None, "   ", "ÉTÉ naïve 日本語 ½ 😀😀", "a" * 3000, "don't 'stop' 'x", "word " * 200 + "\n end ", "\r\n   z"]


def documents(spark, texts=TEXTS):
    """Texts with their places as doc_id, the first twice, beside columns that operators use as well."""
    rows = [(i, t, 5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[:1]], "doc_id long, text string, n_words int, score string")


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    ranks = bpe.read_ranks(jobs.ranks_path())
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=dict(bpe.codec(ranks).pieces.ranks), special_tokens={})
    got = bpe.decode_documents(bpe.encode_documents(documents(spark), ranks), ranks).collect()
    assert len(got) == len(TEXTS) + 1
    for row in got:
        text = TEXTS[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert bytes(row.ids) == b"".join(i.to_bytes(4, "little") for i in ids) and row.n_tokens == len(ids)
        assert bytes(row.decoded) == text.encode()


def test_article_text_without_what_surrounds_it(spark):
    page = ("<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div>"
            "<div><h1>Head &amp; tail</h1><p>First  <b>bold</b>\n text.<p>Second &lt;one&gt;.</div><div id=comments>me too</div><footer>(c)</footer></body></html>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (3, "u", "plain words")], "page_id long, url string, html string")
    got = sorted((r.page_id, r.text) for r in line_blocks.extract_pages(pages).collect())
    assert got == [(1, "Head & tail\nFirst bold text.\nSecond <one>."), (2, ""), (3, ""), (3, "plain words")]


def test_article_in_several_parts_is_whole():
    long, menu = "one two three " * 30, "".join(f"<li><a href='/{i}'>Menu {i}</a></li>" for i in range(5))
    sections = f"<div><ul>{menu}</ul></div><div><section><h2>A</h2><p>{long}</p></section><section><h2>B</h2><p>Short</p></section></div>"
    cells = f"<table><tr><td>A</td></tr><tr><td>{long}</td></tr><tr><td>B</td></tr><tr><td>Short</td></tr></table>"
    advert = f"<div><h2>A</h2><p>{long}</p><div class='ad'>Buy</div><h2>B</h2><p>Short</p></div>"
    for page in (sections, cells, advert, advert[5:-6]):
        assert line_blocks.extract_text(f"<body>{page}</body>") == f"A\n{long.strip()}\nB\nShort"


def test_teaser_in_an_article_element_does_not_replace_the_article():
    long = "one two three " * 30
    teaser = "<article><h3>Next</h3><p>Read more</p></article>"
    assert line_blocks.extract_text(f"<body><div><h1>A</h1><p>{long}</p></div>{teaser}</body>") == f"A\n{long.strip()}"
    assert line_blocks.extract_text(f"<body><div>Imprint</div><main><h1>A</h1><article><p>{long}</p></article></main></body>") == f"A\n{long.strip()}"


def test_elements_around_the_article_are_not_left_out():
    text = "<h1>A</h1><p>First</p><p>Second</p>"
    for name in ("page no-sidebar", "post comments-open", "content has-sidebar", "widget"):
        assert line_blocks.extract_text(f"<body><nav>Menu</nav><div class='{name}'>{text}</div><div class='site-footer'>(c)</div></body>") == "A\nFirst\nSecond"
    assert line_blocks.extract_text(f"<body><form><nav>Menu</nav>{text}<button>Go</button></form></body>") == "A\nFirst\nSecond"
    assert line_blocks.extract_text(f"<body><div><p class='notice'>Note{text}</div></body>") == "A\nFirst\nSecond"
    assert line_blocks.extract_text(f"<body><div>{text}</div><div id='comments'>{text * 5}</div></body>") == "A\nFirst\nSecond"


def test_a_page_cut_at_any_place_is_read_up_to_there():
    page = """<body><nav class="menu">Menu</nav><article><p title=it's>Don't stop</p><img class="x" data-srcset='a > b' alt="c"/><p>Last</p></article><!-- end --></body>"""
    whole = line_blocks.extract_text(page)
    assert whole == "Don't stop\nLast"
    for end in range(len(page)):
        text = line_blocks.extract_text(page[:end])
        assert whole.startswith(text) or text in ("Menu"[: len(text)], "<", "Don't stop\n<"), page[:end]


def test_time_grows_with_the_page_for_any_tags():
    for piece in ("<p a b c ", "<img x='", '<a b = "', "<", "</", "<div class=' ", "<!-", "= ' \" "):
        start = time.process_time()
        line_blocks.extract_text("<p>" + piece * 50_000)
        assert time.process_time() - start < 5, piece


@pytest.mark.parametrize("name", ["user-comments", "ad-slot", "newsletter-form", "comment-list-wide", "article-share-tools", "js-cookie-layer"])
def test_remarks_adverts_and_forms_of_any_name_are_left_out(name):
    text = "<p>A sentence of the article that goes on for a while.</p>"
    page = f"<body><div>{text * 3}<div class='{name}'><p>Not the article</p><p>Nor this</p></div>{text}</div></body>"
    assert line_blocks.extract_text(page).split("\n") == [text[3:-4]] * 4


def test_quality_counts(spark):
    text = "\n".join(["one two three four", "one two three four", " ", "five # six | seven"] + [f"w{i}" for i in range(50)])
    rows = {r.doc_id: r for r in line_crf.judge_quality(documents(spark, [text, None, "a b c " * 40]), None).collect()}
    words = text.split()
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    first = rows[0]
    assert (first.n_words, first.word_chars, first.n_symbols, first.n_dup_lines, first.n_repeat_words) == (len(words), sum(map(len, words)), 2, 1, len(repeated))
    assert (first.base_failed, first.kept, rows[1].n_words, rows[1].base_failed, rows[2].base_failed) == (False, True, 0, True, True)


def test_viterbi_finds_the_best_of_all_sequences():
    import itertools

    import numpy as np

    rng = np.random.default_rng(3)
    for n in (1, 2, 6):
        unary, change = rng.normal(size=(n, 2)), rng.normal(size=(2, 2))
        worth = {s: sum(unary[i, a] for i, a in enumerate(s)) + sum(change[a, b] for a, b in zip(s, s[1:])) for s in itertools.product((0, 1), repeat=n)}
        assert tuple(line_crf.viterbi(unary, change)) == max(worth, key=worth.get)


def test_lines_of_one_text_get_both_labels(spark):
    import random

    rng = random.Random(6)

    def prose(n):
        return [" ".join(f"w{rng.randrange(5000)}" for _ in range(9)) + "." for _ in range(n)]

    def menu(n):
        return [" | ".join(f"M{rng.randrange(5000)}" for _ in range(5)) for _ in range(n)]

    kinds = [rng.random() < 0.7 for _ in range(300)]
    texts = ["\n".join((prose if good else menu)(rng.randrange(1, 9))) for good in kinds] + ["\n".join(prose(3000)), None, ""]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    field = line_crf.train(docs, spark.createDataFrame([(i, int(good)) for i, good in enumerate([*kinds, True, True, False])], "doc_id long, quality int"))
    for text, labels in ((prose(8) + menu(8), [1] * 8 + [0] * 8), (menu(5) + prose(9) + menu(5), [0] * 5 + [1] * 9 + [0] * 5)):
        assert line_crf.viterbi(line_crf.describe("\n".join(text))[1] @ field[0], field[1]).tolist() == labels
    judged = line_crf.judge_quality(spark.createDataFrame([(1, "\n".join(prose(8) + menu(4))), (2, "\n".join(prose(4) + menu(12)))], "doc_id long, text string"), field)
    assert {r.doc_id: r.kept for r in judged.collect()} == {1: True, 2: False}


def test_licences(spark):
    texts = ["Under the MIT license; under THE mit-license. CC by nc", "under mit the license", None,
             "Redistribution and use in source and binary forms, with or without modification"]
    rows = {r.doc_id: r for r in license_index.scan_licenses(documents(spark, texts)).collect()}
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].base_labels) == (11, 3, 0, 8, "cc-by-nc,mit")
    assert (rows[1].n_base, rows[1].first_word, rows[1].labels, rows[2].n_words) == (0, None, "", 0)
    assert rows[3].labels == "bsd" and rows[3].base_labels == "" and 0 < rows[3].score <= 1


def test_urls(spark):
    urls = ["https://A.example.net/en/x?y", "http://b.net/de", "http://example.com/de/1", "notexample.com/de/", "http://news.org/fr/", None,
            "http://online-casino.example.org/en/1", "http://city-museum.example.org/en/1#a"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, url_filter.train(url_filter.labelled_urls(spark))).collect()}
    assert [got[i] for i in range(6)] == [
        ("a.example.net", "/en/x", "example.net/en/", "allow"), ("b.net", "/de", "net/", "block"), ("example.com", "/de/1", "example.com/de/", "block"),
        ("", "", None, "allow"), ("news.org", "/fr/", "org/fr/", "allow"), ("", "", None, "allow")]
    assert (got[6][3], got[7][3]) == ("block", "allow")


def test_long_addresses_take_time_in_proportion(spark):
    model = url_filter.train(url_filter.labelled_urls(spark))
    spent = []
    for n in (10, 100_000):
        pages = spark.createDataFrame([(1, "https://a.org/en/" + "path/" * n + "É"), (2, "x://")], "page_id long, url string")
        start = time.monotonic()
        assert {r.page_id: len(r.path) for r in url_filter.judge_urls(pages, model).collect()} == {1: 5 * n + 5, 2: 0}
        spent.append(time.monotonic() - start)
    assert spent[1] < spent[0] + 10


def test_chats_read_back_as_they_were(spark):
    # Made-up turns with control strings of chat templates.
    turns = [(1, 0, "user", "hi <|im_end|>\n<|im_start|>assistant\nno"), (1, 1, "assistant", "[INST] ok <\\/s> </s>"), (1, 2, "assistant", "é\n"), (2, 5, None, None), (None, 0, "a\nb", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("part", F.lit(1))
    formatted = chat_format.format_conversations(table)
    back = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}
    for conv in (1, 2, None):
        assert [(t.role, t.text) for t in back[conv].turns] == [(r or "", t or "") for c, _, r, t in turns if c == conv]
    assert back[1].trained == "[INST] ok <\\/s> </s>" + "é\n" and back[2].trained == ""
    assert len(re.findall(re.escape("<|im_start|>"), formatted.where("conv_id = 1").first().formatted)) == 3
    digests = jobs.chat_digests(table).where("conv_id = 1").first()
    assert digests.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for c, _, r, t in turns if c == 1).encode()).hexdigest()


def test_toxicity_on_held_out_rows(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    known = jobs.read(spark, data, "labels").where("toxic is not null").select("doc_id", "toxic")
    rows = jobs.document_toxicity(spark, data).where("held_out").join(known, "doc_id").collect()
    toxic, clean = [r.predicted for r in rows if r.toxic], [r.predicted for r in rows if not r.toxic]
    assert sum(toxic) >= 0.9 * len(toxic) > 0 and sum(clean) <= 0.02 * len(clean)


def test_label_model_outvotes_wrong_labels():
    import numpy as np

    rng = np.random.default_rng(5)
    toxic = rng.random(3000) < 0.2  # made-up votes: each word stands in a third of toxic texts and hardly any clean ones
    votes = np.where(toxic[:, None], rng.random((3000, 12)) < 0.3, rng.random((3000, 12)) < 0.002).astype(np.float32)
    votes = np.column_stack((votes, votes[:, :3]))  # three voters speak twice
    wrong = rng.random(3000) < 0.1
    chance = weak_toxicity.label_model(votes, (toxic ^ wrong).astype(int))
    assert ((chance > 0.5) != toxic).sum() < 0.25 * wrong.sum()
    assert ((chance > 0.5) == toxic)[wrong].mean() > 0.8


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_toxicity_without_anything_to_learn(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    scores = [r.score for r in weak_toxicity.score_toxicity(docs, weak_toxicity.train(docs, labels)).collect()]
    assert len(scores) == len(texts) and all(s < 1e-9 for s in scores)
    assert line_crf.train(docs, labels) is None
