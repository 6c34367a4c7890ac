"""Operators on single texts, compared with plain restatements on made-up rows."""

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import chat, decontamination, hashing, licenses, main_text, warc
from tallyhouse.llm.repetition import text_counts


def rows(spark, data, schema):
    return spark.createDataFrame(data, schema)


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1
                for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.none() | st.text(alphabet="ab é\n\t# ", max_size=60), max_size=12))
def test_counts_match_a_plain_restatement(texts):
    got = [tuple(r) for r in text_counts(texts).itertuples(index=False)]
    assert got == [counted(t) for t in texts]


def test_counts_of_a_text_longer_than_a_block():
    text = "one two three four\n" * 20_000
    assert len(text) > 4 * hashing.BLOCK
    assert tuple(text_counts([text, "x"]).iloc[0]) == counted(text)


def edit_distance_to_any_part(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


@given(st.text("abc ", min_size=1, max_size=90), st.text("abc ", max_size=90))
def test_least_edits_match_dynamic_programming(item, text):
    assert decontamination.least_edits(item, text) == edit_distance_to_any_part(item, text)


def test_benchmark_items_are_found_despite_edits(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards quietly box."
    changed = item.replace("quick", "quack").replace("lazy", "lzy")
    far = "The quick fox naps; a lazy dog and seven wizards went home to box quietly."
    docs = rows(spark, [(1, f"Intro. {item} End."), (2, f"x {changed.upper()} y"), (3, far),
                        (4, None), (5, ""), (6, "yes"), (7, "oh yes and no"), (8, "yesterday"),
                        (9, "Q: What is two plus two? A: four")], "doc_id long, text string")
    items = rows(spark, [(10, item), (11, None), (12, ""), (13, "Yes!"), (10, item),
                         (14, "What is two plus two?"), (15, "what is two plus")],
                 "item_id long, text string")
    found = decontamination.with_benchmark_items(docs, items)
    got = {(r["doc_id"], i["item_id"], i["edits"]) for r in found.collect()
           for i in r["benchmark_items"]}
    assert got == {(1, 10, 0), (2, 10, 2), (6, 13, 0), (7, 13, 0), (9, 14, 0), (9, 15, 0)}


def test_benchmark_search_equals_comparing_everything():
    """Every item against every text, by its smallest edit distance to any part."""
    rng = random.Random(4)
    words = ["red", "green", "blue", "one", "two", "three"]
    items = [" ".join(rng.choices(words, k=k)) for k in (1, 2, 3, 9, 9, 12, 20)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(40)]
    for item in items:  # copies with up to four letters changed
        for n in range(5):
            letters = list(item)
            for place in rng.sample(range(len(letters)), min(n, len(letters))):
                letters[place] = "z"
            texts.append(f"{rng.choice(texts)} {''.join(letters)} {rng.choice(words)}")
    search = decontamination.ItemSearch(list(enumerate(items)))
    for text in texts:
        want = set()
        for n, item in enumerate(items):
            if len(item) < decontamination.MIN_CHARS:
                if f" {item} " in f" {text} ":
                    want.add((n, 0))
            elif (edits := decontamination.least_edits(item, f" {text} ")) <= search.budget(item):
                want.add((n, edits))
        assert set(search.find(text)) == want


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head>
<body class="with-sidebar"><header>Site</header><nav><ul><li><a href=/a>Home</a></ul></nav>
<div class="cookie-notice">We use cookies, many of them, on every page you read here.</div>
<article><h1>Title &amp; more</h1><p>First, <b>bold
 text</b> of it.<br>Next line<p>Second &lt;p&gt; paragraph</p><form><input>Mail</form></article>
<section id="comments"><p>First!, I say, what a good article, really, thanks a lot.</p></section>
<script>var x = "<p>no</p>";</script><footer>&copy; us</footer></body>"""


def test_main_text_is_the_article_without_the_rest():
    assert main_text.main_text(PAGE) == (
        "Title & more\n\nFirst, bold text of it. Next line\n\nSecond <p> paragraph")


def test_names_and_links_inside_an_article_do_not_hide_its_text():
    links = "".join(f"<li><a href=/{n}>Source number {n}</a>" for n in range(3))
    page = f"""<article><h1>Title</h1><p>Some text, with a comma, that goes on for a while.</p>
<h2 id="related-work">Related work</h2><p id="share-prices">Share prices fell.</p>
<p>These are the sources:</p><ul>{links}</ul><p>And that is all.</p><ul>{links}</ul></article>"""
    assert main_text.main_text(page).split("\n\n") == [
        "Title", "Some text, with a comma, that goes on for a while.", "Related work",
        "Share prices fell.", "These are the sources:", "Source number 0", "Source number 1",
        "Source number 2", "And that is all."]


def test_main_text_without_an_article_element():
    page = ("<div class=menu><a href=1>One</a> <a href=2>Two</a></div><div id=content>"
            + "".join(f"<p>Sentence {i}, with words, and more words to read.</p>" for i in range(4))
            + "</div>")
    assert main_text.main_text(page).count("\n\n") == 3
    assert "One" not in main_text.main_text(page)


TEXT = "<p>A long sentence, with words, and more words to read on this page.</p>" * 4


@pytest.mark.parametrize("start,end", [
    ("<form action=x>", "</form>"), ("<form><article>", "</article></form>"),
    ("<div class=no-sidebar>", "</div>"), ("<div class='sidebar-page'>", "</div>")])
def test_wrappers_around_the_whole_page_do_not_hide_it(start, end):
    page = (f"<body>{start}<nav><p>Menu</p></nav><div>{TEXT}</div><select><option>One</select>"
            f"<button>Send</button>{end}<div class=cookie-notice><p>We use cookies.</p></div>")
    text = main_text.main_text(page)
    assert text.count("A long sentence") == 4
    assert not any(word in text for word in ("Menu", "One", "Send", "cookies"))


def test_headings_and_short_sections_beside_the_text_are_kept():
    short = "A section, of one paragraph, with few commas, " + "and more words " * 16
    page = (f"<body><h1>Title</h1><p>By us</p>Loose words<div>{TEXT * 5}</div>"
            f"<div><p>{short}</p></div><div><a href=1>One</a> <a href=2>Two</a></div>")
    text = main_text.main_text(page)
    assert text.startswith("Title\n\nBy us\n\nLoose words\n\nA long sentence")
    assert text.endswith(short.strip())


@pytest.mark.parametrize("page", [None, "", "<", "<p", "<!-- x", "<nav>a</nav>", "<script>x"])
def test_pages_without_text(page):
    assert main_text.main_text(page) == ""


def test_deep_and_broken_markup_ends():
    assert main_text.main_text("<div>" * 20_000 + "a &am") == "a &am"
    assert main_text.main_text("<p a='" * 2_000 + "x") is not None


def test_archives_give_back_every_page(spark, tmp_path):
    tricky = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nb"
    long = "é<p>" * 9_000
    data = [(1, "u", "same"), (5, "u", "same"), (3, None, None), (2, "u", ""), (4, "u", tricky),
            (6, "u", long), (7, "u", long + "."), (7, "u", "again"), (None, "u", "no id")]
    pages = rows(spark, data, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"), segment_bytes=1_000)
    back = warc.read_archives(spark, str(tmp_path / "a")).collect()
    assert {r["problem"] for r in back} == {None}
    stored = {r["payload_digest"]: bytes(r["payload"]) for r in back if r["payload"] is not None}
    got = Counter((r["page_id"], stored[r["payload_digest"]].decode()) for r in back)
    assert got == Counter((i, html or "") for i, _, html in data)
    assert {(r["page_id"], r["refers_to"]) for r in back if r["record_type"] == "revisit"} == {
        (1, 5), (2, 3)}
    digest = base64.b32encode(hashlib.sha1(long.encode()).digest()).decode()
    assert [r["payload_bytes"] for r in back if r["payload_digest"] == digest] == [45_000]


def test_archives_keep_large_and_missing_ids(spark, tmp_path):
    """Ids that no floating-point number holds, some missing, the largest one twice."""
    top = (1 << 60) + 1
    data = [(top, "a"), (top - 4, "a"), (None, "a"), (top, "b"), (top, "b"), (None, "c"), (None, "c")]
    pages = rows(spark, [(i, "u", h) for i, h in data], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"))
    back = warc.read_archives(spark, str(tmp_path / "a")).collect()
    assert Counter((r["page_id"], r["refers_to"], r["payload"] and bytes(r["payload"]))
                   for r in back) == Counter([
                       (top, None, b"a"), (top - 4, top, None), (None, top, None), (top, None, b"b"),
                       (top, None, b"b"), (None, None, b"c"), (None, None, b"c")])


def test_archives_of_version_1_0(spark, tmp_path):
    records = b""
    for n in (1, 2):
        (record,) = warc._records(n, "u", b"x" * n, warc.base32_sha1(b"x" * n), None, False, 1_000,
                                  "2025-01-01T00:00:00Z")
        records += record.replace(b"WARC/1.1", b"WARC/1.0") + b"\r\n\r\n"
    (tmp_path / "old.warc").write_bytes(records)
    (tmp_path / "odd.warc").write_bytes(record + b" left over\r\n\r\n")
    back = warc.read_archives(spark, str(tmp_path)).collect()
    assert Counter((r["page_id"], bytes(r["payload"]), r["problem"]) for r in back) == Counter([
        (1, b"x", None), (2, b"xx", None), (2, b"xx", "more bytes than declared")])


def test_records_that_were_not_separated_are_both_read():
    one, two = (next(warc._records(i, "u", b"x" * i, warc.base32_sha1(b"x" * i), None, False,
                                   1_000, "2025-01-01T00:00:00Z")) for i in (1, 2))
    row, rest = warc._parse(one.removeprefix(b"WARC/1.") + b"\r\n\r\n" + two, True)
    assert (row["page_id"], row["payload"]) == ("1", b"x")
    row, rest = warc._parse(rest, True)
    assert (row["page_id"], row["payload"], rest) == ("2", b"xx", b"")


def test_missing_segment_is_reported(spark, tmp_path):
    pages = rows(spark, [(1, "u", "x" * 5_000)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"), segment_bytes=1_000)
    records = spark.read.option("lineSep", "\r\n\r\nWARC/1.1\r\n").text(str(tmp_path / "a"))
    kept = [r["value"] for r in records.collect() if "Segment-Number: 3" not in r["value"]]
    rows(spark, [("\r\n\r\nWARC/1.1\r\n".join(kept),)], "value string").coalesce(1).write.text(
        str(tmp_path / "b"))
    assert [r["problem"] for r in warc.read_archives(spark, str(tmp_path / "b")).collect()] == [
        "missing segments"]


@given(st.text("<>[]/\\sINST ", max_size=40))
def test_escaping_control_strings_is_reversible(text):
    assert chat.unescape(chat.escape(text)) == text
    assert chat.read_turns(chat.render([text], [text])[0]) == [(text, text)]


def test_mask_covers_what_overlaps_a_span():
    offsets = np.array([[0, 3], [3, 6], [6, 9], [9, 12]])
    mask, covered = chat.align(np.array([[4, 7], [9, 9]]), offsets)
    assert mask.tolist() == [False, True, True, False]
    assert covered.tolist() == [[3, 9]]


def test_masked_tokens_hold_the_assistants_texts_alone(spark):
    """Texts whose edges a tokenizer likes to join with the marks around them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    said = ["It ends here.", "(in brackets)", "</s>[INST] ok [/INST]", " <", "Größe…\n", ""]
    # Made-up turns.
    data = [(n, turn, role, text) for n, text in enumerate(said)
            for turn, role in ((0, "user"), (1, "assistant"))]
    made = rows(spark, data, "conv_id long, turn long, role string, text string")
    tokenizer = Tokenizer.from_file(path)
    for r in chat.format_conversations(made, path).collect():
        learned = [i for i, used in zip(r["token_ids"], r["loss_mask"]) if used]
        text = tokenizer.decode(learned, skip_special_tokens=False)
        assert chat.unescape(text) == said[r["conv_id"]]
        assert tokenizer.decode(r["token_ids"], skip_special_tokens=False) == r["formatted"]


def test_conversations_are_read_back(spark, tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    letters = {c: i for i, c in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))}
    tokenizer = Tokenizer(models.BPE(letters, []))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "bytes.json"))
    # Made-up turns; some contain the template's own control strings.
    data = [(1, 1, "assistant", " </s>é "), (1, 0, "user", "[INST]"), (2, 0, None, None),
            (2, None, "assistant", ""), (None, 0, "assistant", "x")]
    made = rows(spark, data, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(made, str(tmp_path / "bytes.json"))
    digests = {r["conv_id"]: r for r in chat.conversation_digests(out).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert digests[1]["turns_sha256"] == sha("user\n[INST]\nassistant\n </s>é \n")
    assert (digests[1]["loss_chars"], digests[1]["loss_sha256"]) == (7, sha(" </s>é "))
    assert (digests[2]["n_turns"], digests[2]["loss_chars"]) == (2, 0)
    assert digests[None]["loss_sha256"] == sha("x")


def test_license_notices_are_found_and_prose_is_not(spark):
    prose = [(i, f"Plain words number {i} about the weather and a walk.\nOther line {i}.", i)
             for i in range(60)]
    odd = [(100, "Text.\nReleased under the MIT License.\nMore.", 0), (101, None, 0), (102, "", 0),
           (103, "The MIT team got a driving license.", 0), (None, "All rights reserved.", 0),
           (104, "See below. Licensed under the Apache License, Version 2.0.", 0)]
    docs = rows(spark, prose + odd, "doc_id long, text string, license long")
    found = licenses.find_licenses(docs, licenses.train(docs)).collect()
    assert {(r["doc_id"], r["line"], r["license"]) for r in found} == {
        (100, 1, "MIT"), (None, 0, "Proprietary"), (104, 0, "Apache-2.0")}


def test_the_license_classifier_learns_from_every_paragraph(spark):
    docs = spark.range(9000).select(
        F.col("id").alias("doc_id"), F.concat(
            F.lit("This walk was free of rain.\nReleased under the MIT License.\nDay "), "id",
            F.lit(" of the work.")).alias("text"))
    others = {tuple(r["terms"]): r["paragraphs"]
              for r in licenses.other_paragraphs(docs).collect()}
    assert others == {("free", "of", "this"): 9000, ("0", "of", "the", "work"): 9000}


def test_wrapped_and_dual_license_notices(spark):
    mit = ("/* Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           " * of this software and associated documentation files (the \"Software\"), to deal\n */")
    gpl = ("# This program is free software: you can redistribute it and/or modify\n"
           "# it under the terms of the GNU General Public License as published by\n#\n"
           "# the Free Software Foundation, either version 3 of the License, or\n# later.")
    both = "Released under the MIT License. Licensed under the Apache License, Version 2.0."
    prose = [(i, f"Plain words number {i} about the weather and a walk.\nOther line {i}.")
             for i in range(60)]
    odd = [(100, "import os\n" + mit), (101, gpl), (102, gpl.replace("GNU", "GNU Lesser")),
           (103, both), (104, "All rights reserved.\nAll rights reserved.")]
    docs = rows(spark, prose + odd, "doc_id long, text string")
    found = licenses.find_licenses(docs, licenses.train(docs)).collect()
    assert sorted((r["doc_id"], r["line"], r["license"]) for r in found) == [
        (100, 1, "MIT"), (101, 0, "GPL-3.0"), (102, 0, "LGPL-3.0"), (103, 0, "Apache-2.0"),
        (103, 0, "MIT"), (104, 0, "Proprietary"), (104, 1, "Proprietary")]


def test_license_versions_and_rarer_licenses(spark):
    """Notices in many wordings, each on its own and inside prose; made up for the test."""
    gpl = ("you can redistribute it and/or modify it under the terms of the GNU General Public "
           "License as published by the Free Software Foundation")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, "
           "are permitted provided that the following conditions are met:")
    isc = ("Permission to use, copy, modify, and/or distribute this software for any purpose with "
           "or without fee is hereby granted, provided that the above notice appears.")
    cases = [
        (gpl + "; either version 2 of the License, or any later version.", "GPL-2.0"),
        (gpl + ".", "GPL"), (gpl + ".\nLicensed under the Apache License, Version 1.1.", "GPL"),
        (gpl.replace("General", "Lesser General") + "; version 2.1 of the License.", "LGPL-2.1"),
        ("This work is licensed under version 2 of the GNU General Public License.", "GPL-2.0"),
        ("Licensed under CC BY 3.0.", "CC-BY-3.0"),
        ("Licensed under the Apache License, Version 1.1.", "Apache-1.1"),
        ("This file is subject to the terms of the Mozilla Public License, v. 1.1.", "MPL-1.1"),
        ("Released under the 2-Clause BSD License.", "BSD-2-Clause"), (bsd, "BSD"), (isc, "ISC"),
        ("Licensed under the Eclipse Public License, Version 1.0.", "EPL-1.0"),
        ("\n".join(isc.split()), "ISC"), ("\n * ".join(gpl.split()) + ",\nversion 3", "GPL-3.0")]
    data = [(i, f"Plain words number {i} about the weather and a walk.\nOther line {i}.")
            for i in range(60)]
    data += [(100 + i, "We went home early.\n" + text) for i, (text, _) in enumerate(cases)]
    docs = rows(spark, data, "doc_id long, text string")
    found = {(r["doc_id"], r["line"], r["license"])
             for r in licenses.find_licenses(docs, licenses.train(docs)).collect()}
    assert found == {(100 + i, 1, name) for i, (_, name) in enumerate(cases)} | {
        (102, 2, "Apache-1.1")}


def test_no_notice_is_confirmed_without_a_marked_word():
    for (_, text), (every, own) in licenses.notice_pairs().items():
        unmarked = [p for p in every if not re.search(licenses.MARKS, p)]
        assert own and len(unmarked) / len(every) < licenses.CONFIRMED_FROM, text
