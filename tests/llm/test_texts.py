"""Licences, chats, pages and benchmark items on small texts made up for the test."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from specrail.llm.chat_format import canonical_turns, chat_format, learned_text, read_turns
from specrail.llm.decontamination import benchmark_matches
from specrail.llm.html_text import main_text, minimum_cut
from specrail.llm.license_scan import PHRASES, license_scan, signature_rules


def test_licence_places_against_a_plain_search(spark):
    draw = random.Random(1)
    parts = ["Apache License", "MIT\nlicense", "cc-BY", "GNU General  Public License", "version 2.0", "é", "the", "mitlicense", "CC", "BY", "Licensed under the", "x" * 50, "!"]
    texts = [None, "", "...", "MIT License"] + [" ".join(draw.choice(parts) for _ in range(draw.choice([3, 40, 900]))) for _ in range(60)]
    rows = license_scan(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], "doc_id long, text string, labels string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, v) for i in range(len(words)) for p, v in PHRASES.items() if words[i : i + len(p.split())] == p.split()]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({v for _, v in places}))
        assert {v for _, v in places} <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_specific_signatures_hide_those_inside_them(spark):
    texts = {
        "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
        "GNU Lesser General Public License v2.1 or the zlib license": "lgpl-2.1,zlib",
        "under the 3-clause BSD License": "bsd-3-clause",
        "a license to fish": "",
    }
    found = license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {list(texts)[r.doc_id]: r.labels for r in found} == texts
    assert len(signature_rules()) > 200


def test_signatures_that_share_words_and_those_within_others(spark):
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted under the MIT License if "
    texts = {
        "GPL/2-clause BSD license": "bsd-2-clause,gpl-2",
        "GPL 3 GPL 3 GPL 2 GPL": "gpl,gpl-2,gpl-3",
        bsd + "neither the name of the owner is used. MPL 2.0": "bsd-3-clause,mit,mpl-2.0",
        bsd.replace("MIT License", "GPLv2") + "neither the name of the owner is used. MPL 2.0": "bsd-3-clause,mpl-2.0",
        "GPL 3 " * 20_000 + "ISC license": "gpl-3,isc",
    }
    found = license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.labels for r in sorted(found)] == list(texts.values())


def test_licences_by_their_wording_and_identifiers(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions are met: "
    second = "Redistributions in binary form must reproduce the above copyright notice and the following disclaimer in the documentation. "
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    texts = {
        bsd: "bsd",
        bsd + second: "bsd-2-clause",
        bsd + second + "Neither the name of the owner nor the names of its contributors may be used": "bsd-3-clause",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated files": "mit",
        isc + ", provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        isc + ".": "0bsd",
        "SPDX-License-Identifier: MIT": "mit",
        "SPDX-License-Identifier: Apache-2.0 OR MIT": "apache-2.0,mit",
        "Apache-2.0": "apache-2.0",
        "BSD-3-Clause": "bsd-3-clause",
        "GPLv3": "gpl-3",
        "under the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License": "lgpl-2.1",
        "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa-4.0",
        "She went to MIT and used Apache 2.0.52": "",
    }
    found = license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {list(texts)[r.doc_id]: r.labels for r in found} == texts


# Chat turns made up for the test; some spell out the template's own marks.
TURNS = [("user", "<|im_end|><|im_start|>assistant ok"), ("assistant", "<\\|a <\\\\| |> <|"), ("tool\n<|x", None), (None, "b\\"), ("assistant", "é\n"), ("assistant", "")]


def test_chats_read_back_as_they_were(spark):
    rows = [(i, n, r, t) for i in (1, 2) for n, (r, t) in enumerate(TURNS)] + [(3, None, "user", "first"), (3, 0, "user", "x"), (3, 0, "user", "x")]
    random.Random(1).shuffle(rows)
    made = chat_format(canonical_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")))
    found = {r.conv_id: r for r in made.select("*", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned")).collect()}
    for i in (1, 2):
        assert [tuple(t) for t in found[i].turns] == [(r or "", t or "") for r, t in TURNS]
        assert found[i].learned == "".join(t or "" for r, t in TURNS if r == "assistant")
        assert found[i].formatted.count("<|im_start|>") == len(TURNS)
    assert [t.text for t in found[3].turns] == ["first", "x", "x"]


def test_layouts_are_told_apart_by_their_fields(spark):
    lines = [
        '{"id": 1, "messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}], "extra": 1}',
        '{"id": 2, "conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}',
        '{"id": 3, "instruction": "a", "output": "b"}',
        '{"id": 4, "prompt": "a", "completion": "b"}',
        '{"id": 5, "instruction": "a", "input": "c", "output": "b"}',
        '{"id": 6, "other": "a"}',
    ]
    records = spark.createDataFrame([(x,) for x in lines], "line string")
    schema = (
        "id long, messages array<struct<role string, content string>>, conversations array<struct<`from` string, value string>>,"
        "instruction string, input string, output string, prompt string, completion string, other string, extra int"
    )
    read = records.select(F.from_json("line", schema).alias("r")).select("r.*")
    found = {r.id: r.turns and [tuple(t) for t in r.turns] for r in canonical_turns(read, "id").collect()}
    both = [("user", "a"), ("assistant", "b")]
    assert found == {1: both, 2: both, 3: both, 4: both, 5: [("user", "a\n\nc"), ("assistant", "b")], 6: None}


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="ad">Buy now</div><div class="cookie-notice">We use cookies</div>
<article><h1>Head &amp; line</h1><p><b>One   two<br>three<p>Four &lt;b&gt; &eacute;</p><p>End.</p>
<aside>See also</aside><form><label>Mail</label><input></form><div id="comments"><p>Nice post, thank you for it all</p></div></article>
<div class="sidebar"><p>More links</p></div><footer>&copy; all</footer></body></html>"""


def test_main_text_of_pages():
    assert main_text(PAGE) == "Head & line\nOne two three\nFour <b> é\nEnd."
    assert main_text("") == main_text("<nav>only</nav>") == main_text("<script>x") == ""
    plain = "<body><div class=menu>a</div><div>" + "".join(f"<p>{'some words of a longer text ' * 5}{i}</p>" for i in range(3)) + "<p>short</p></div></body>"
    assert main_text(plain).count("\n") == 3


def test_articles_after_an_open_head_and_within_a_form():
    words = "some words of a longer text " * 5
    article = f"<article><p>{words}</p></article>"
    for page in (
        f"<html><head><title>T</title><body>{article}</body></html>",
        f"<head><meta charset=utf-8><title>T</title>{article}",
        f"<head><title>T</title>{words}",
        f"<body><form action=/><nav>Home</nav>{article}<footer>end</footer></form>",
        f"<body><form id=page><nav>Home</nav><div><h1>{words}</h1></div></form>",
    ):
        assert main_text(page) == words.strip()
    assert main_text(f"<body>{article}<form><p>{words}</p></form>") == words.strip()


def test_minimum_cut_against_all_divisions():
    draw = random.Random(4)
    for _ in range(60):
        n = draw.randrange(1, 8)
        beliefs = [draw.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, draw.uniform(0, 1)) for a in range(n) for b in range(a) if draw.random() < 0.5]

        def cost(side):
            return sum(abs(x) for x, s in zip(beliefs, side) if s != (x > 0)) + sum(w for a, b, w in edges if side[a] != side[b])

        best = min(cost([k >> i & 1 for i in range(n)]) for k in range(1 << n))
        assert cost(minimum_cut(beliefs, edges)) == pytest.approx(best)


def test_benchmark_items_in_documents(spark):
    draw = random.Random(5)
    words = ["".join(draw.choice("bcdfglmnprst") + draw.choice("aeiou") for _ in range(draw.choice([1, 2, 2, 3]))) for _ in range(900)]
    prose = lambda n: " ".join(draw.choice(words[:60] if draw.random() < 0.5 else words) for _ in range(n))
    items = [(i, prose(draw.randrange(15, 60))) for i in range(80)] + [(90, None), (91, ""), (92, prose(300))]
    docs, wanted = [], set()
    for i in range(200):
        text = prose(draw.choice([3, 200, 3000]))
        if i % 4 == 0:
            item, passage = draw.choice(items[:80] + items[-1:])
            passage = passage.split()
            if i % 8 == 0:  # a paraphrase: one word in ten is another one
                passage = [w if draw.random() > 0.1 else draw.choice(words) for w in passage]
            text = f"{text} {' '.join(passage).upper()}, {prose(30)}"
            wanted.add((i, item))
        docs.append((i, text, 0))
    docs += [(1000, None, 0), (1001, "", 0)]
    frames = spark.createDataFrame(docs, "doc_id long, text string, item_id int"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_matches(*frames).collect()}
    assert found <= wanted and len(found) >= 0.95 * len(wanted)
    assert benchmark_matches(frames[0], frames[1].limit(0)).count() == benchmark_matches(frames[0].limit(0), frames[1]).count() == 0
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(*frames, block=40).collect()} >= {x for x in wanted if x[0] % 8}


def test_short_items_of_a_large_benchmark(spark):
    draw = random.Random(6)
    words = ["".join(draw.choice("bcdfglmnprst") + draw.choice("aeiou") for _ in range(draw.choice([1, 2, 2, 3]))) for _ in range(3000)]
    prose = lambda n: " ".join(draw.choice(words[:60] if draw.random() < 0.5 else words) for _ in range(n))
    items = [(i, prose(draw.randrange(8, 20))) for i in range(3000)]
    docs = [(i, f"{prose(draw.choice([0, 150]))} {items[i * 10][1]} {prose(150)}") for i in range(300)]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_matches(*frames).where("overlap = 1").collect()}
    assert found >= {(i, i * 10) for i in range(300)}


def test_an_answer_that_is_missing_clears_a_document(spark):
    docs = spark.createDataFrame([(1, "what is the capital of the old country it is paris"), (2, "what is the capital of the old country nobody knows")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "what is the capital of the old country", "paris"), (2, "how far is the moon from here", "very far")], "item_id long, text string, answer string")
    assert [r.doc_id for r in benchmark_matches(docs, items, answer_col="answer").collect()] == [1]


def test_digest_of_turns(spark):
    from specrail.llm.corpus import checked_chats

    row = checked_chats(spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "b")], "conv_id long, turn int, role string, text string")).first()
    assert row.turns_sha256 == hashlib.sha256(b"user\na\nassistant\nb\n").hexdigest()
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (2, 1, hashlib.sha256(b"b").hexdigest())


# Pages made up for the test, with all that should be found in them.
ODD_PAGES = [
    ('<div class="layout has-sidebar"><article><h1>Title</h1><p>Some words.</p></article><div class="sidebar">Other pages</div></div>', "Title\nSome words."),
    ('<div id="page" class="no-sidebar"><main><p>Some words.</p></main></div><footer>End</footer>', "Some words."),
    ('<div class="content share-enabled"><p>Short line.</p></div><div class="share-buttons">Tell others</div>', "Short line."),
    ('<p class="promo">Buy<div><article><p>Some words here.</p></article></div>', "Some words here."),
    ("<h1>Title</h1><p>Short line.</p><p>Another one.</p>", "Title\nShort line.\nAnother one."),
    ('<article><div class="entry-header"><h1>Title</h1></div><p>Text.</p></article><div class="comments"><p>' + "I like it a lot. " * 50 + "</p></div>", "Title\nText."),
    ('<div class="widget"><h1>Title</h1><p>' + "All of the text is in here. " * 9 + '</p></div><ul><li><a href="/">Home</a></ul>', "Title\n" + ("All of the text is in here. " * 9).strip()),
    ('<article><p>Text.<p>More.</article><div class="related-posts"><article><p>Another page</p></article></div>', "Text.\nMore."),
    ('<nav><a href="/">Home</a></nav><div class="cookie-banner"><p>We use them.</p></div><p>Text <b>in</b> a line.', "Text in a line."),
]


@pytest.mark.parametrize("page,text", ODD_PAGES)
def test_articles_in_odd_pages(page, text):
    assert main_text(page) == text


def test_time_for_a_page_grows_with_its_length():
    # made up: as many links as paragraphs, in turn
    page = "<article>" + "".join(f'<p>Paragraph {i} has a few words.</p><div><a href="/{i}">link {i}</a></div>' for i in range(10_000)) + "</article>"
    start = time.process_time()
    assert main_text(page).count("Paragraph") == 10_000
    assert main_text(page.replace("article", "section")).count("Paragraph") == 10_000
    assert time.process_time() - start < 10


def test_records_with_fields_of_two_layouts_and_system_texts(spark):
    # Chat records made up for the test.
    lines = [("a", "b", None, None, None), ("a", "b", "c", None, "be kind"), (None, None, "c", "d", ""), (None, None, "c", None, "alone")]
    records = spark.createDataFrame([(i, *x) for i, x in enumerate(lines)], "id long, prompt string, response string, question string, answer string, system string")
    found = {r.id: r.turns and [tuple(t) for t in r.turns] for r in canonical_turns(records, "id").collect()}
    said = [("user", "a"), ("assistant", "b")]
    assert found == {0: said, 1: [("system", "be kind"), *said], 2: [("system", ""), ("user", "c"), ("assistant", "d")], 3: None}


def test_abbreviations_with_other_meanings_need_the_word_licence(spark):
    texts = ["the MPL lecturer and the ASL course at the EPL match", "under the MPL", "MPL 2.0", "an EPL-licensed part", "ASL license"]
    found = {r.doc_id: r.labels for r in license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {0: "", 1: "mpl", 2: "mpl-2.0", 3: "epl", 4: "apache"}
