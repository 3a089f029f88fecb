"""Corpus operators against brute force on small texts with odd rows."""

from __future__ import annotations

import os
import random
import re
from base64 import b64decode
from hashlib import sha256

import numpy as np
import pytest
import tiktoken

from lotlens.llm import byte_pairs, fingerprints, jaccard_join, main_text, neighbours, packing, passages, personal_data, token_files, toxicity

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORD = re.compile("[^\x20\x09-\x0D]+")


def made_up_texts() -> list[tuple[int, str | None]]:
    """Random words, exact and near copies, shared passages, and empty, null and blank texts."""
    draw = random.Random(5)
    words = lambda n: [f"w{draw.randrange(400)}" for _ in range(n)]
    base, shared = words(120), words(70)
    texts = [base, base, [*base[:60], "new", *base[61:]], [*base[:110], *words(10)], [*words(40), *shared, *words(30)], [*words(9), *shared], words(3), ["One"], ["one"]]
    rows = [(9 * i % 31, " ".join(t)) for i, t in enumerate(texts)]
    return [*rows, (100, None), (101, ""), (102, " \t\n"), (103, "é 日本語 x y z"), rows[3]]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 7, "x") for i, t in made_up_texts()], "doc_id long, text string, part int, component string")


def test_similar_documents_match_all_pairs(docs):
    sets = {}
    for doc, text in made_up_texts():
        words = WORD.findall((text or "").lower())
        sets[doc] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = jaccard_join.jaccard_components(docs).collect()
    assert len(found) == len(made_up_texts())
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(d, len(s), group[d]) for d, s in sets.items()}


def test_repeated_passages_match_a_scan(docs):
    first, expected = {}, {}
    for doc, text in sorted(made_up_texts(), key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), doc) < doc:
                gone |= set(range(k, k + 50))
        expected[doc] = [w for k, w in enumerate(words) if k not in gone]
    found = passages.remove_repeated_passages(docs).collect()
    assert {r.doc_id: WORD.findall(r.text or "") for r in found} == expected
    assert all(r.n_kept == len(expected[r.doc_id]) for r in found)


def test_byte_pairs_match_tiktoken():
    ranks = {b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))}
    known = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(3)
    texts = ["", "a", "aaaaaaa" * 50, "abab" * 99, "don't  \n\n x", "\x00\x01", *("".join(draw.choices(letters, k=3000)) for letters in ("ab", "ainst", "aei ", "=-"))]
    encoder = byte_pairs.Encoder(byte_pairs.load_ranks(RANKS))
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == known.encode_ordinary(text)
        assert encoder.pairs.decode(ids) == text.encode()


def test_packing_places_every_token_once(docs):
    rows = packing.pack_documents(docs, RANKS, size=64).collect()
    sequences, documents = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, r.length))
    for pieces in sequences.values():
        assert all(a == sum(n for _, n in sorted(pieces)[:k]) for k, (a, _) in enumerate(sorted(pieces))) and sum(n for _, n in pieces) <= 64
    repeated = made_up_texts()[-1][0]
    assert all(sum(n for _, n in pieces) == total * (2 if doc == repeated else 1) for (doc, total), pieces in documents.items())


def test_token_files_across_blocks(spark, tmp_path):
    sizes = [5, 0, 40, 1, 17]
    rows = [(bytearray(np.arange(1, n + 1, dtype="<u4").tobytes()),) for n in sizes]
    token_files.write_token_files(spark.createDataFrame(rows, "ids binary").coalesce(1), str(tmp_path / "ids"), 0)
    found = token_files.count_tokens(spark, str(tmp_path / "ids"), 0, block=8).orderBy("file", "document").collect()
    assert [r.n_tokens for r in found] == sizes


def test_token_file_above_two_gigabytes(spark, tmp_path):
    with open(tmp_path / "ids", "wb") as file:  # a sparse file: the gap reads as zeros
        file.write(np.array([5, 5, 9], "<u4").tobytes())
        file.seek((1 << 31) + 4)
        file.write(np.array([9, 5, 5], "<u4").tobytes())
    rows = token_files.count_tokens(spark, str(tmp_path / "ids"), 9, block=1 << 24).orderBy("start").collect()
    assert [(r.start, r.n_tokens) for r in rows] == [(0, 2), (3, (1 << 29) - 2), ((1 << 29) + 2, 2)]


def test_personal_data_formats_and_learned_patterns(spark):
    # all addresses and numbers are made up for this test
    texts = [f"text {i} reach: user{i}@mail.example.org now" for i in range(30)]
    texts += ["so reach: ab-99812-x7 later", "1.2.3.4 and 4111 1111 1111 1111 or +1 (555) 010-2333", "1.2.3.999 4111 1111 1111 1112", None, "", "a@b @@ c@d.e"]
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: ([(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.base], [texts[r.doc_id][s.start : s.end] for s in r.learned]) for r in rows}
    assert found[0] == ([(0, "user0@mail.example.org")], [])
    assert found[30] == ([], ["ab-99812-x7"])
    assert found[31][0] == [(1, "1.2.3.4"), (2, "4111 1111 1111 1111"), (3, "+1 (555) 010-2333")]
    assert found[32][0] == found[33][0] == found[34][0] == [] and found[35][0] == [(0, "c@d.e")]


def test_contact_lists_do_not_spoil_a_pattern(spark):
    # all addresses and codes are made up for this test
    texts = [f"write mail: user{i}@mail.example.org now" for i in range(30)]
    texts += [" ".join(f"mail: person{i}@mail.example.org" for i in range(200)), "then mail: ab-99812-x7 later"]
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.learned] for r in rows if r.learned} == {31: ["ab-99812-x7"]}


def test_identifiers_in_other_spellings_after_a_learned_pattern(spark):
    # all addresses and numbers are made up for this test
    texts = [f"write email: user{i}@mail.example.org or phone: +1 555 010 {2000 + i} now" for i in range(30)]
    others = ["jane(at)example.org", "jane@localhost", "555 010 2333", "(743) 555-3824"]
    texts += [f"so {'phone' if '5' in other else 'email'}: {other}, thanks" for other in others] + ["and/or email: so-called, he's and/or they"]
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.learned] for r in rows if r.learned}
    assert found == {30 + i: [(3 if "5" in other else 0, other)] for i, other in enumerate(others)}


def test_neighbours_of_small_and_odd_vectors(spark):
    draw = np.random.default_rng(1)
    rows = [(i, draw.normal(size=8).tolist()) for i in range(60)]
    rows += [(60, None), (61, [0.0] * 8), (62, [float("nan")] * 8), (63, [1.0]), (64, rows[3][1]), (65, rows[3][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id in (3, 7, 61)"), k=10).orderBy("query_id", "rank").collect()
    good = {i: np.array(v) for i, v in rows if i not in (60, 61, 62, 63)}
    expected = [i for q in (3, 7) for _, i in sorted((float(np.sqrt(((v - good[q]) ** 2).sum())), i) for i, v in good.items() if i != q)[:10]]
    assert sum(r.vec_id == e for r, e in zip(found, expected)) >= 18 and len(found) == 20
    assert [r.vec_id for r in found[:2]] == [64, 65]


def test_toxicity_on_rows_that_no_example_comes_from(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    rows = [(i, " ".join([*(word() for _ in range(30)), *(["zzzbad", "yyyvile"] if i % 4 == 0 else [])]), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", 0)], "doc_id long, text string, toxic int")
    index = toxicity.fit_examples(table, table)
    scored = toxicity.toxicity_scores(table, index).withColumn("held_out", toxicity.held_out("doc_id")).where("held_out").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0 and r.doc_id < 900) for r in scored)


def test_copy_of_a_toxic_example_without_marking_words(spark):
    draw = random.Random(4)
    texts = [" ".join(f"w{draw.randrange(300)}" for _ in range(40)) for _ in range(200)]
    table = spark.createDataFrame([(i, t, int(i % 5 == 0)) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    index = toxicity.fit_examples(table, table)
    toxic, clean = (next(i for i in index.ids.tolist() if (i % 5 == 0) == t) for t in (True, False))
    copies = spark.createDataFrame([(1000, texts[toxic].upper()), (1001, texts[clean]), (1002, None)], "doc_id long, text string")
    scores = {r.doc_id: (r.score, r.evidence[:1]) for r in toxicity.toxicity_scores(copies, index).collect()}
    assert scores[1000][0] >= 0.5 and scores[1000][1] == [toxic]
    assert scores[1001][0] < 0.5 and scores[1001][1] == [clean]
    assert scores[1002] == (0.0, [])


def test_edited_texts_and_fingerprints(spark):
    texts = {5: "abcdefghi" * 40, 3: "xyz" * 50, 1: None}
    found = {r.doc_id: r for r in fingerprints.fingerprint_edits(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    edited = {5: texts[5][:240] + texts[3][:120], 3: texts[3][:100], 1: ""}
    assert {i: r.edited_sha256 for i, r in found.items()} == {i: sha256(t.encode()).hexdigest() for i, t in edited.items()}
    assert 0.55 < found[5].near_edited <= 0.67 and found[5].near_next == 0
    a, b = fingerprints.PrefixHashes("same start, one end"), fingerprints.PrefixHashes("same start, other")
    assert a.common_extension(b, 0, 0) == 13 and a.common_extension(a, 5, 5) == 14


def test_fingerprints_of_copies_with_edits_near_both_ends():
    draw = random.Random(6)
    mark = lambda words: fingerprints.PrefixHashes(" ".join(words)).fingerprint()
    for n in (60, 700, 5000):
        words = [f"w{draw.randrange(10**6)}" for _ in range(n)]
        copy = ["new", *words[1:-1], "end"]
        assert fingerprints.likeness(mark(words), mark(copy)) > 0.8
        assert fingerprints.likeness(mark(words), mark([f"w{draw.randrange(10**6)}" for _ in words])) < 0.1
    assert fingerprints.likeness(mark(["a" * 10**5]), mark(["b"])) == 0 == fingerprints.likeness(mark([]), mark(["b"]))


def test_main_text_leaves_out_what_is_not_article():
    page = "<html><body><nav><a href=x>Home</a></nav><div class='ad'>Buy</div><article><h1>Title &amp; more</h1><p>First   one.<p>Second<br>two.</article><div id=comments><p>Nice text indeed, thanks a lot</div><footer>me</footer>"
    assert main_text.main_text(page) == "Title & more\n\nFirst one.\n\nSecond two."
    plain = "<body><div class=top><a href=x>Home</a></div><div><p>A long first paragraph.</p><p>And a second one.</p></div><article class='comment'><p>What a long and winding comment this is, by a reader.</p></article>"
    assert main_text.main_text(plain) == "A long first paragraph.\n\nAnd a second one."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<script>x</script>") == ""


def test_main_text_in_several_plain_blocks():
    texts = [f"Paragraph {i} of a long article that goes on in the next block." for i in range(6)]
    first, second = ("".join(f"<p>{t}</p>" for t in part) for part in (texts[:3], texts[3:]))
    for block in ("div", "section"):
        links = "<ul><li><a href=x>More of the same</a><li><a href=y>And other things</a></ul>"
        page = f"<body><div><a href=x>Home</a></div><div><h1>Title</h1><{block}>{first}</{block}>{links}<{block}>{second}</{block}></div><div>Imprint</div></body>"
        assert main_text.main_text(page) == "\n\n".join(["Title", *texts])
        assert main_text.main_text(f"<{block}>{first}</{block}><{block}>{second}</{block}>") == "\n\n".join(texts)


def test_main_text_in_marked_wrappers():
    text = "<p>A long first paragraph of the article.</p><p>And a second one, as long as the first.</p>"
    wrappers = ["div class='content has-sidebar'", "div class='no-ads'", "div id='post-with-comments'", "form action=page.aspx", "div class='social'"]
    for wrapper in wrappers:
        page = f"<body><{wrapper}><div class='site-footer'>Imprint</div><div>{text}</div></{wrapper.split()[0]}><div class=comments>Nice.</div></body>"
        assert main_text.main_text(page) == "A long first paragraph of the article.\n\nAnd a second one, as long as the first."
