"""Fuzzy passages, quality, packing, archives, page text and the corpus pipeline.

All texts, pages and conversations are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import struct
import time
import zipfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

import corpus_pipeline
from lakegate.llm import archives, line_quality, main_text
from lakegate.llm.fuzzy_passages import best_chain, fuzzy_passages
from lakegate.llm.packing import Example, Limits, pack, pack_texts
from lakegate.llm.word_tokens import token_ids
from lakegate.session import work_folder
from tests.conftest import data_dir

DOCS = "doc_id long, text string, row string, id int, score int"


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_fuzzy_passages_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(9)

    def filler(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    passage = filler(70)
    docs, holders = [], set()
    for i in range(120):
        words = filler(rng.randrange(1, 250))
        if i % 6 == 0:
            own = list(passage)
            for _ in range(i % 4):
                own[rng.randrange(len(own))] = "édité"
            del own[30 : 30 + i % 5]
            words = words + own + filler(40)
            holders.add(i)
        docs.append((i, " ".join(words), "", 1, 1))
    docs += [(None, None, "", 1, 1), (500, "", "", 1, 1), (501, "short text", "", 1, 1), (502, "short text", "", 1, 1)]
    found = fuzzy_passages(spark.createDataFrame(docs, DOCS)).collect()
    assert {x for r in found for x in (r["doc_id"], r["other_doc_id"])} == holders
    for r in found:
        cut = docs[r["doc_id"]][1].encode()[r["start"] : r["end"]].decode().split()
        assert len(cut) == r["n_words"] and len(set(cut) & set(passage)) >= 45
    assert fuzzy_passages(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize(("size", "between"), [(60, 50), (300, 200)])
def test_passages_on_both_sides_of_other_text_are_both_found(spark, size, between):
    rng = random.Random(size)

    def filler(n):
        return [f"w{rng.randrange(30000)}" for _ in range(n)]

    one, two = filler(size), filler(size)
    docs = [(i, " ".join(filler(30) + one + filler(between + 7 * i) + two + filler(20)), "", 1, 1) for i in range(2)]
    found = fuzzy_passages(spark.createDataFrame(docs, DOCS)).collect()
    cuts = {docs[r["doc_id"]][1].encode()[r["start"] : r["end"]].decode() for r in found}
    assert cuts == {" ".join(one), " ".join(two)}


def test_passages_of_lines_that_others_hold_singly_are_found(spark):
    rng = random.Random(4)

    def filler(n):
        return [f"w{rng.randrange(30000)}" for _ in range(n)]

    lines = [filler(20) for _ in range(3)]
    docs = [(i, " ".join(filler(30) + lines[i % 3] + filler(30)), "", 1, 1) for i in range(300)]
    docs += [(i, " ".join(filler(40) + sum(lines, []) + filler(40)), "", 1, 1) for i in (1000, 1001)]
    found = fuzzy_passages(spark.createDataFrame(docs, DOCS)).collect()
    assert {frozenset((r["doc_id"], r["other_doc_id"])) for r in found} == {frozenset((1000, 1001))}


def test_passages_are_found_at_every_place(spark):
    rng = random.Random(8)

    def filler(n):
        return [f"w{rng.randrange(30000)}" for _ in range(n)]

    passage, alone = filler(70), filler(60)
    docs = [
        (1, " ".join(filler(30) + passage + filler(90) + passage + passage + filler(9)), "", 1, 1),
        (2, " ".join(passage + filler(50) + passage), "", 1, 1),
        (3, " ".join(alone + filler(50) + alone + filler(90) + alone), "", 1, 1),
    ]
    places = {(d[0], m.start()) for d in docs for p in (passage, alone) for m in re.finditer(" ".join(p), d[1])}
    rows = fuzzy_passages(spark.createDataFrame(docs, DOCS)).collect()
    found = {(r["doc_id"], r["start"]) for r in rows}
    anchors = {(r["other_doc_id"], r["other_start"]) for r in rows}
    # All but the first place of either passage are reported.
    assert len(places) == 8 and len(found) == 6 and found | anchors == places


def test_best_chain_matches_trying_all_chains():
    rng = np.random.default_rng(1)
    for _ in range(60):
        starts = np.sort(rng.integers(0, 60, 7))
        other, size = rng.integers(0, 60, 7), rng.integers(6, 12, 7)
        runs = np.column_stack([starts, starts + size, other, other + size, rng.integers(1, 4, 7)])

        def value(chain, runs=runs):
            total = float(runs[chain[0], 4])
            for a, b in zip(chain[:-1], chain[1:], strict=True):
                if runs[a, 1] > runs[b, 0] or runs[a, 3] > runs[b, 2]:
                    return -1.0
                total += runs[b, 4] - 0.02 * (runs[b, 0] - runs[a, 1] + runs[b, 2] - runs[a, 3])
            return total

        every = ([i for i in range(7) if m >> i & 1] for m in range(1, 128))
        assert value(best_chain(runs)) == pytest.approx(max(map(value, every)))


def test_quality_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    found = line_quality.documents_by_quality(spark, folder).collect()
    assert len(found) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in found)
    held = [r["predicted"] == labels[r["doc_id"]] for r in found if r["held_out"] and r["doc_id"] in labels]
    assert len(held) > 50 and sum(held) / len(held) >= 0.95


def test_marginals_match_summing_over_all_label_sequences():
    rng = np.random.default_rng(3)
    first = np.array([0, 4, 5, 8])
    scores, moves = rng.standard_normal(8), rng.standard_normal((2, 2))
    good, pairs = line_quality.marginals(scores, moves, first)
    for a, b in zip(first[:-1], first[1:], strict=True):
        labels = np.array(np.meshgrid(*[[0, 1]] * (b - a))).reshape(b - a, -1)
        weight = np.exp(scores[a:b] @ labels + moves[labels[:-1], labels[1:]].sum(0))
        assert good[a:b] == pytest.approx(labels @ weight / weight.sum())
    assert pairs.sum((1, 2)) == pytest.approx(np.ones(5))


def test_quality_of_odd_rows(spark):
    lines = "A plain line of words.\nAnother one follows here."
    labelled = [(lines, 1), ("@@ ## !! $$\n%% %% %%", 0)] * 5
    field = line_quality.learn(spark.createDataFrame(labelled, "text string, quality int"))
    docs = [(None, None, "", 1, 1), (1, "", "", 1, 1), (2, lines, "", 1, 1), (2, lines, "", 1, 1), (3, "## $$ %%\n" * 3000, "", 1, 1)]
    found = line_quality.with_score(spark.createDataFrame(docs, DOCS), field).collect()
    assert [tuple(r["row"]) for r in found] == docs and all(0 <= r["score"] <= 1 for r in found)
    assert found[0]["score"] == found[1]["score"] and found[2]["score"] > 0.9 > 0.1 > found[4]["score"]
    with pytest.raises(ValueError, match="both kinds"):
        line_quality.learn(spark.createDataFrame(labelled[:1], "text string, quality int"))


def test_token_ids_equal_the_tokenizers():
    texts = ["it's we'll 'tis don't. x.'s a'.b", "É̀ É É. İstanbul ΟΔΟΣ ẞ ×÷ a×b 12,5 a1b2 <|endoftext|> <b>", "", None]
    texts += [" nbsp em—dash… “q” \x1c \x85 e̸ ≮a", "日本語 text 한국어 🙂ok", "À.à,ÿ;÷ñ\n\n\tb", "IT'S 'S 'Re " * 50]
    whole = Tokenizer.from_file(tokenizer())
    want = [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in token_ids(pa.array(texts), tokenizer())] == want


def test_packing_holds_every_limit_and_every_token():
    rng = np.random.default_rng(6)
    sizes = [*rng.integers(1, 300, 400), 5000, 1, 1]
    examples = [Example(i, np.arange(n, dtype=np.uint32), int(rng.integers(0, n + 1))) for i, n in enumerate(sizes)]
    limits = Limits(tokens=512, segments=6, loss_tokens=300)
    sequences, seen = {}, {}
    for example, start, length, sequence, offset in pack(iter(examples), limits, waiting=50):
        loss = max(0, start + length - max(start, example.loss_from))
        used = sequences.setdefault(sequence, [0, 0, 0])
        assert offset == used[0] and start == seen.get(example.id, 0) and length > 0
        seen[example.id] = start + length
        sequences[sequence] = [used[0] + length, used[1] + 1, used[2] + loss]
    assert seen == dict(enumerate(sizes))
    assert all(t <= 512 and s <= 6 and n <= 300 for t, s, n in sequences.values())


def test_short_texts_fill_sequences():
    for size in (1, 5, 12, 100):
        pieces = list(pack((Example(i, np.zeros(size, np.uint32)) for i in range(20_000 // size + 3000)), Limits()))
        full, used = len({p[3] for p in pieces}), sum(p[2] for p in pieces)
        assert used == size * (20_000 // size + 3000) and full <= used // 4096 + 12
        assert all(n == 4096 or n & (n - 1) == 0 for n in np.bincount([p[3] for p in pieces], [p[2] for p in pieces]).astype(int))


def test_packed_texts_come_back_whole(spark):
    rng = random.Random(2)
    docs = [(i, " ".join(f"word{rng.randrange(99)}" for _ in range(rng.randrange(900))), "Prompt, bearing no loss.") for i in range(40)]
    docs += [(None, None, None), (7, "twice", ""), (7, "twice", "")]
    table = spark.createDataFrame(docs, "doc_id long, text string, prompt string")
    whole = Tokenizer.from_file(tokenizer())

    def ids(text):
        return whole.encode(text or "", add_special_tokens=False).ids

    want = sorted((str(d), ids(p) + ids(t) + [2], len(ids(t)) + 1) for d, t, p in docs)
    pieces = pack_texts(table.coalesce(1), tokenizer(), prompt_col="prompt").collect()
    got, sequences = [], {}
    for p in pieces:
        tokens = list(struct.unpack(f"<{p['length']}I", p["ids"]))
        sequences[p["sequence_id"]] = sequences.get(p["sequence_id"], 0) + len(tokens)
        if p["start"]:
            row = next(g for g in got if g[0] == str(p["doc_id"]) and len(g[1]) == p["start"])
            row[1].extend(tokens)
            row[2] += p["loss_tokens"]
        else:
            got.append([str(p["doc_id"]), tokens, p["loss_tokens"]])
    assert sorted(map(tuple, got)) == want
    assert all(n <= 4096 and (n == 4096 or n & (n - 1) == 0) for n in sequences.values())
    assert pack_texts(table.limit(0), tokenizer()).count() == 0


def test_archives_give_back_every_page(spark):
    pages = [(i, f"http://x/{i} ?\n", f"<p>é {i % 7}</p>" * (i % 5), "") for i in range(60)]
    pages += [(None, None, "<p>é 1</p>", ""), (None, None, "only here", ""), (3, "u", None, ""), (3, "u", None, "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, payload string")
    target = work_folder(spark, "test-archives")
    fs.LocalFileSystem().create_dir(fs.FileSystem.from_uri(target)[1])
    archives.write_packages(archives.with_first_copies(table), target, package_bytes=2000).write.parquet(f"{target}/list")
    listed = spark.read.parquet(f"{target}/list")
    assert listed.count() > 1
    found = archives.read_packages(listed, target).collect()
    first = {}
    for i, _, html, _ in pages:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    want = []
    for i, _, html, _ in pages:
        data, refers = (html or "").encode(), first.get(html or "")
        kind = "response" if refers in (None, i) else "revisit"
        want.append((str(i), kind, str(refers) if kind == "revisit" else "None", len(data), archives.payload_digest(data)))
        want[-1] += (data if kind == "response" else None,)
    got = [
        (str(r["id"]), r["record_type"], str(r["refers_to"]), r["payload_bytes"], r["payload_digest"],
         bytes(r["payload"]) if r["payload"] is not None else None)
        for r in found
    ]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_members_of_large_and_compressed_packages(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as package:
        package.writestr("first", b"x" * 50)
        package.writestr("sécond", b"0123456789abcdef")
        package.comment = b"PK\x05\x06 is not the end"
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "a.zip")) as file:
        start, size = archives.members(file)["sécond"]
        assert file.read_at(size, start) == b"0123456789abcdef"
    with zipfile.ZipFile(tmp_path / "b.zip", "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("first", b"x" * 50)
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "b.zip")) as file, pytest.raises(ValueError, match="compressed"):
        archives.members(file)


PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style></head><body class="page">
<header><a href="/">Site name</a></header><nav><ul><li><a href=1>Home</a><li><a href=2>News</a></ul></nav>
<div class="cookie-notice">We use cookies on this site to make it work better for all of our readers.</div>
<main><h1>A heading &amp; more</h1><p>The first   paragraph has a <a href=3>link</a> and several more words in it.
<p>Short.<br>Line two&nbsp;here<script>var t = "</p>";</script></p><div class="ad">Buy this wonderful thing today and save.</div>
<form><label>Your name</label><button>Send</button></form><p>The last paragraph &lt;ends&gt; the article.</main>
<aside>Other stories that readers liked</aside><section id="comments"><p>I really liked this article, thank you very much for it.</section>
<footer>&copy; 2025 Site</footer></body></html>"""


def test_main_text_of_a_page():
    assert main_text.main_text(PAGE).split("\n") == [
        "A heading & more",
        "The first paragraph has a link and several more words in it.",
        "Short. Line two here",
        "The last paragraph <ends> the article.",
    ]


@pytest.mark.parametrize(
    "part", ["<a ", "<div ", "<div>", "<a href=\"", "<p class='x", "<!x ", "</x ", "<p><b>", "<li><ul>", "a < b ", "<script ", "<span class=ad>"]
)
def test_broken_pages_are_read_in_one_pass(part):
    began = time.process_time()
    main_text.main_text(PAGE + part * (1_000_000 // len(part)))
    assert time.process_time() - began < 6


def test_attributes_with_stray_quotes():
    words = "A long made-up sentence that belongs to the article and has no links at all in it."
    assert main_text.main_text(f"<article><p class=\"a\"\">{words}</p><p title='1 > 0'>{words}</p></article>") == f"{words}\n{words}"


def test_main_text_survives_names_that_only_mention_boilerplate():
    words = "A long made-up sentence that belongs to the article and has no links at all in it. " * 2
    page = f"""<!doctype html><html><head><title>Site</title><body class="no-js search">
<div id=top class="siteHeader navBar">Home News About</div>
<div class="page has-sidebar overflow-hidden" style="overflow:hidden"><article class="post category-legal tag-share">
<h1>Title</h1><p>{words}</p><div hidden>Not shown</div><p style="color:red; display: none">Nor this</p>
<video>No video here</video><section class="commentList"><p>{words}</p></section></article></div>
<div class=cookieBanner><p>{words}</p></div>"""
    assert main_text.main_text(page) == f"Title\n{words.strip()}"


def test_main_text_without_article_elements():
    words = "A long made-up sentence that belongs to the article and has no links at all in it."
    page = f"""<body><div id="header"><a href=/>Home</a><div class=logo>My site</div></div>
<div id="content"><h1>Title</h1><p>{words}<span class="ad">Buy <span>this</span> now</span> More.</p><h2>Why</h2>
<ul><li>One point<li>Another</ul><pre>x <i class="comment"># kept</i></pre></div><ol class="commentlist"><li>{words}</ol>
<div id="sidebarleft"><p>{words}</p></div><div role=contentinfo>{words}</div>"""
    assert main_text.main_text(page).split("\n") == ["Title", f"{words} More.", "Why", "One point", "Another", "x # kept"]


def test_main_text_keeps_linked_paragraphs_but_no_lists_of_links():
    words = "A long made-up sentence that belongs to the article and has no links at all in it."
    links = "<li><a href=1>Another story</a><li><a href=2>One more story</a><li><a href=3>The last story</a>"
    page = f"<article><p>{words}</p><p><a href=0>See the whole report</a></p><p>{words}</p><ul>{links}</ul></article>"
    assert main_text.main_text(page).split("\n") == [words, "See the whole report", words]


def test_main_text_of_odd_pages(spark):
    plain = "<div>" + "Plain words without any article element around them, but many of them in a row. " * 3 + "</div>"
    pages = [(1, "u", None, ""), (1, "u", "", ""), (None, None, plain, ""), (2, "u", "<p>" + "open <b>words " * 9000, ""), (3, "u", "<!-- x", "")]
    found = main_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string, text string")).collect()
    texts = [r["text"] for r in found]
    assert texts[:2] == ["", ""] and texts[2].startswith("Plain") and len(texts[3].split()) == 18000 and texts[4] == ""


def test_pipeline_stages_keep_columns_and_clean_documents(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    rows = [(i, f"text {i} with its own words number{i} other{i}\nline{i}", "en", "s", 1) for i in range(20)]
    rows += [(100 + i, "five or six words in all here", "en", "s", 1) for i in range(3)] + [(None, None, None, None, None)]
    clean = spark.createDataFrame(rows, docs.schema)
    for name in ("line dedup", "near-copies", "decontamination"):
        out = stages[name](spark, clean, folder)
        assert out.columns == docs.columns
        want = {r[0] for r in rows} - ({101, 102} if name == "near-copies" else set())
        assert {r["doc_id"] for r in out.collect()} == want
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
