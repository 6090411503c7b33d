"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
import xxhash

from horaria.llm import (archives, decontamination, main_text, near_duplicates, packing, quality, repeated_passages,
                         suffix_tree, toxicity, url_lists)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc string, measured int, row int"


def sentence(seed, n=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, an empty text, copies, a repeated row, a long text, and columns with clashing names."""
    shared = sentence(99, 30)
    texts = [sentence(1), sentence(1), sentence(2) + " " + shared, "x " + shared + " y", None, "", " \n\t ", "one two",
             sentence(3, 9000), (sentence(4, 10) + "\n") * 12, "Wörter ÄÖ " * 3 + sentence(5), "*** $$$ " * 40]
    rows = [(i, text, "en" if i % 2 else None, "s", len(text or ""), "d", 1, 2) for i, text in enumerate(texts)]
    rows += [rows[0], (None, sentence(1), "en", None, 5, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def texts_of(docs):
    return [(row.doc_id, (row.text or "").encode().split()) for row in docs.collect()]


def test_quality_counts(docs):
    got = {row["doc"].doc_id: row["measured"] for row in quality.judge(quality.measure(docs)).collect()}
    for key, words in texts_of(docs):
        places = {}
        for at in range(len(words) - 7):
            places.setdefault(tuple(words[at:at + 8]), []).append(at)
        repeated = {at + k for found in places.values() if len(found) > 1 for at in found for k in range(8)}
        assert (got[key].n_words, got[key].n_repeat_words) == (len(words), len(repeated))
        assert got[key].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert got[9].n_dup_lines == 11 and got[11].n_symbols == 240
    assert quality.accepted(docs).columns == docs.columns


def test_quality_limits_follow_the_source(spark):
    """A source where every text has symbols keeps them; the same text stands out in a source of prose."""
    marked = lambda i: sentence(i).replace(" ", "# ")
    rows = [(i, marked(i) if i % 2 else sentence(i), "en", "code" if i % 2 else "prose") for i in range(400)]
    rows.append((1000, marked(1000), "en", "prose"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    judged = quality.judge(quality.measure(docs), least_docs=100)
    assert [row.doc_id for row in judged.where("not measured.kept").select("doc.doc_id").collect()] == [1000]


def brute_simhash(words, n=4):
    words = [word.lower() for word in words]
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, seed=42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs):
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    marks = {key: brute_simhash(words) for key, words in texts_of(docs)}
    for row in found:
        assert row.fingerprint % 2**64 == marks[row.doc_id]
    groups = {row.doc_id: row.component for row in found}
    assert groups[1] == groups[0] == groups[None] == 0 and groups[4] == groups[5] == groups[6] == 4
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(groups.values()))


def test_texts_stay_in_place_when_near_duplicates_leave(spark, workdir):
    """The rows that stay are too many to send to every task here; the notes on those that leave are not."""
    rows = [(i, sentence(i // 2 if i < 100 else i, 12), i % 3) for i in range(2000)] + [(None, sentence(5, 12), 0), (7, sentence(3, 12), 1)]
    spark.createDataFrame(rows, "doc_id long, text string, kind int").repartition(3).write.parquet(workdir + "/docs")
    docs = spark.read.parquet(workdir + "/docs")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "7k")
    try:
        kept = near_duplicates.one_of_each(docs, stored=True)
        found = sorted(map(tuple, kept.collect()))
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found == [row for row in rows[:2000] if row[0] >= 100 or row[0] % 2 == 0]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_links_reach_all_fingerprints_in_range(spark):
    rng = random.Random(7)
    values = {rng.getrandbits(64) for _ in range(150)}
    for value in list(values)[:60]:
        for flips in (1, 2, 4, 4, 5):
            values.add(value ^ sum(1 << bit for bit in rng.sample(range(64), flips)))
    dense = rng.getrandbits(64)
    values |= {dense ^ (1 << a) ^ (1 << b) for a in range(24) for b in range(a)}
    values = np.array(sorted(values), np.uint64)
    frame = spark.createDataFrame([(int(x),) for x in values.view(np.int64)], "fingerprint long")
    parent = {int(x): int(x) for x in values.view(np.int64)}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for row in near_duplicates.links(frame).collect():
        assert ((row.a ^ row.b) % 2**64).bit_count() <= 4
        parent[root(row.a)] = root(row.b)
    signed = values.view(np.int64).tolist()
    for at, value in enumerate(values):
        for other in np.flatnonzero(np.bitwise_count(values ^ value) <= 4):
            assert root(signed[at]) == root(signed[int(other)])


def test_repeated_passages(docs):
    got = {row.doc_id: row for row in repeated_passages.removal_counts(docs).collect()}
    rows = texts_of(docs)
    first = {}
    for key, words in rows:
        for at in range(len(words) - 12):
            if key is not None:
                window = tuple(words[at:at + 13])
                first[window] = min(first.get(window, key), key)
    for key, words in rows:
        drop = {at + k for at in range(len(words) - 12) for k in range(13)
                if key is not None and first[tuple(words[at:at + 13])] < key}
        kept = b" ".join(word for at, word in enumerate(words) if at not in drop)
        assert (got[key].n_words, got[key].n_removed) == (len(words), len(drop))
        assert got[key].kept_sha256 == hashlib.sha256(kept).hexdigest()
    cut = {row.doc_id: row for row in repeated_passages.without_repeats(docs).collect()}
    assert cut[3].text == "x y" and cut[3].n_chars == 3 and cut[1].text == "" and cut[4].text is None
    assert cut[9].text == (sentence(4, 10) + "\n") * 12 and cut[3].asDict().keys() == set(docs.columns)


def test_decontamination(spark, docs):
    items = [(i, sentence(200 + i, 20 + i)) for i in range(12)] + [(50, None), (51, "too short"), (52, sentence(200, 20))]
    words = items[7][1].split()
    changed = " ".join(words[:13] + ["other"] + words[14:])
    more = [(500, sentence(1) + " " + items[3][1].upper() + ". " + sentence(2)), (501, changed), (502, items[0][1]),
            (None, items[5][1]), (503, " ".join(items[9][1].split()[:12]) + " " + sentence(6))]
    all_docs = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(row.doc_id, row.item_id) for row in
             decontamination.find_items(all_docs, benchmark, similarity=0.6).collect()}
    assert found == {(500, 3), (501, 7), (502, 0), (502, 52), (None, 5)}
    clean = decontamination.without_items(all_docs, benchmark)
    assert clean.count() == all_docs.count() - 3  # one changed word in 27 leaves less than 0.8 of the shingles


def test_benchmark_items_that_share_an_id_or_have_none(spark):
    """Each of 40 texts with one id, and one without an id, is found."""
    items = [(0, sentence(300 + i, 30)) for i in range(40)] + [(None, sentence(400, 30))]
    docs = spark.createDataFrame([(i, f"{sentence(i)} {text}") for i, (_, text) in enumerate(items)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_items(docs, benchmark).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(i, key) for i, (key, _) in enumerate(items)]


def test_words_that_differ_in_case_or_marks_are_tokenized_once(monkeypatch):
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain = lambda text: np.array(encoder._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    # Made up for the test: marks at either end, letters that change in lower case or composed form, and added tokens.
    odd = ("Hello, 'some don't. DON'T! U.S. 3.14, É, e\u0301, İ, x…, \u0958, ΟΔΟΣ, ½, x²: 日本。, a≠, ... a' <|endoftext|> "
           "<|ENDOFTEXT|> x<|startoftext|>,")
    assert encoder([word.encode() for word in odd.split()]) == [plain(word) for word in odd.split()]
    assert encoder([odd.encode()]) == [b"".join(map(plain, odd.split()))]
    asked = []
    encoded = encoder._encoded
    monkeypatch.setattr(encoder, "_encoded", lambda words: asked.extend(words) or encoded(words))
    encoder([b"Lighthouse lighthouse, LIGHTHOUSE!? lighthouse"])
    assert sorted(asked) == ["!?", "lighthouse"]


def test_new_words_are_tokenized_together(monkeypatch):
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words = [sentence(i, 1) * 2 for i in range(250)] + ["\u0958a", "\u65e5\u672c"]  # the last but one is parted in composed form
    expected = encoder._encoded(words)
    asked = []
    encoded = encoder._encoded
    monkeypatch.setattr(encoder, "_encoded", lambda texts: asked.append(len(texts)) or encoded(texts))
    assert encoder([word.encode() for word in words]) == expected
    assert encoder([" ".join(words).encode()]) == [b"".join(expected)]
    assert max(asked) <= packing.JOINED_WORDS


def test_packing(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack(docs.dropDuplicates(["doc_id"])).collect()
    used = Counter()
    for piece in pieces:
        used[piece.sequence_id] += piece.length
    assert max(used.values()) <= 4096
    for key, text in {(row.doc_id, row.text) for row in docs.collect()}:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for piece in sorted((p for p in pieces if p.doc_id == key), key=lambda p: p.start):
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[at:at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)


def test_differencing_balances():
    rng = random.Random(3)
    sizes = [rng.randint(1, 4000) for _ in range(600)]
    sums = [sum(sizes[i] for i in group) for group in packing.balanced(sizes, 100)]
    assert sum(sums) == sum(sizes) and max(sums) - min(sums) < 200


@pytest.mark.parametrize("lengths", [[2500] * 400, [4097] * 30, [1], [4096, 4096], [], list(range(1, 9000, 97))])
def test_padding_is_less_than_a_window_or_two_percent(lengths):
    sequences = packing.packed(lengths, 4096)
    assert all(0 < sum(length for *_, length in pieces) <= 4096 for pieces in sequences)
    covered = {i: 0 for i in range(len(lengths))}
    for i, start, length in sorted(piece for pieces in sequences for piece in pieces):
        assert start == covered[i] and length > 0
        covered[i] += length
    assert list(covered.values()) == lengths
    assert len(sequences) * 4096 <= max(sum(lengths) / (1 - packing.PADDING), sum(lengths) + 4095)


def test_archives(spark):
    long = "<p>" + "a" * 1200
    rows = [(1, "http://a/1", long), (2, "http://a/2", long), (3, None, None), (4, "http://a/4", "short"),
            (5, "http://a/5", "short"), (None, "http://a/6", long + "ü"), (7, "http://a/\n7", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = archives.write(pages, archives.new_folder(pages))
    got = {row.key: row for row in archives.read(index).collect()}
    assert len(got) == len(rows)
    for key, _, html in rows:
        payload = (html or "").encode()
        row = got[None if key is None else str(key)]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", "2") if key == 1 else ("response", None))


def test_words_of_the_article_stay_whatever_their_elements():
    """Figures with listings and quotations, and inline elements or lines of code with the names of asides."""
    page = ('<article><p>Open <span class="menu">File</span> first.</p><figure><pre>x = 1 <span class="comment"># set x</span>'
            '<div class="comment"># more</div></pre><figcaption>A listing</figcaption></figure><div class="comment">Nice!</div></article>')
    assert main_text.main_text(page) == "Open File first.\nx = 1 # set x\n# more\nA listing"


def test_main_text():
    page = """<html><head><title>t</title><script>var a = "</p><article>no</article>";</script></head><body>
    <header>Site</header><nav><a>Menu</a></nav><div class="cookie-notice">We use cookies</div>
    <article><h1>A &amp; B</h1><p>First <b>bold</b>
    line<br>second<p>third <form>field</form><aside>more</aside></article>
    <section id="comments"><article>reader</article></section><footer>end</footer>"""
    assert main_text.main_text(page) == "A & B\nFirst bold line\nsecond\nthird"
    assert main_text.main_text("") == "" and main_text.main_text("plain & simple") == "plain & simple"


@pytest.mark.parametrize("page", [
    '<body class="home has-sidebar"><article>text</article><div class="sidebar">more</div>',
    '<body class="search"><div class="cookie-notice">We use cookies</div><p>text</p>',
    '<nav>menu</nav><article class="post comments-open share">text<article class="comment">reader</article></article>',
    '<form action="/"><nav>menu</nav><main>text</main></form>', "<a>Go</a><form><nav>menu</nav><p>text</p></form>",
    '<div class="widget"><div class="ad">advert</div><article>text</article></div>ad',
    '<div>text</div><div id="comments"><article>me</article></div>'])
def test_what_looks_like_an_aside_but_holds_the_article(page):
    assert main_text.main_text(page).removeprefix("Go\n") == "text"


def test_deeply_nested_pages():
    """End tags close the elements that they belong to at any depth."""
    deep = "<div>" * 250 + "inner<aside>advert</aside>" + "</div>" * 250
    assert main_text.main_text(f"<div><article><p>first</p>{deep}<p>last</p></article></div>after") == "first\ninner\nlast"


def test_template_text_is_dropped(spark):
    """Text that every page of a host has is part of its template; a passage that half of them share isn't."""
    rows = [(i, f"http://h.example/{i}", f"<body><article><p>Read in two minutes</p><p>{sentence(i % 5)}</p><p>{i}</p></article>")
            for i in range(20)] + [(100, None, None), (101, "http://other.example", "<p>Read in two minutes</p>")]
    found = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {row.page_id: row.text for row in found}
    assert texts[7] == sentence(2) + "\n7" and texts[100] == "" and texts[101] == "Read in two minutes"


def test_template_has_an_order_and_slots(spark):
    """A text is dropped only in its place in the template, not where a page says the same or where the order is free."""
    free = ["<h2>One</h2>", "<h3>Two</h3>", "<h4>Three</h4>"]
    rows = [(i, "http://h.example", f"<body><article><h1>News</h1><div>{sentence(i)}</div>{''.join(free[i % 3:] + free[:i % 3])}"
             "</article><footer>end</footer></body>") for i in range(12)]
    rows.append((12, "http://h.example", f"<body><article><div>{sentence(12)}</div><h1>News</h1></article></body>"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {row.page_id: row.text for row in main_text.extract(pages).collect()}
    assert texts[1] == f"{sentence(1)}\nTwo\nThree\nOne"
    assert texts[12] == f"{sentence(12)}\nNews"
    nested = main_text._layout([2, 4, 6, -6, 6, -6, 8, -4, -2], [[-2, 2, 8], [6, -6], [4, -4]])
    assert nested == [(0, (2, 8, -2)), (2, (6, -6))]
    template = main_text.Template([(0, [2, 3, 5, -2]), (3, [4, 7, -4])])
    assert template.slots([2, 3, 4, 7, -4, 7, 3, 5, 4, -2]) == [False] * 5 + [True, True, False, True, False]


def test_copies_of_an_article_are_no_template(spark):
    """Pages with one article and different menus, adverts and counters keep its text."""
    rows = [(i, f"http://h.example/{i}", f"<nav>{sentence(i, 3)}</nav><article><p>{sentence(1)}</p><p>{sentence(2)}</p>"
             f"<div class='ad'>{sentence(50 + i)}</div><p>{i} views</p></article>") for i in range(12)]
    found = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {row.page_id: row.text for row in found} == {i: f"{sentence(1)}\n{sentence(2)}\n{i} views" for i in range(12)}


def test_toxicity_on_held_out_texts():
    """Made-up insults in made-up prose; half of the texts are never seen in training."""
    rng = random.Random(5)
    insults = ["zorgface", "quibblehead", "snarkwit"]

    def text(seed, toxic):
        words = sentence(seed, rng.randint(30, 200)).split()
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        return " ".join(words).encode()

    toxic, ordinary = [text(i, True) for i in range(120)], [text(1000 + i, False) for i in range(240)]
    model = toxicity.train(toxic[:60], ordinary[:120])
    score = lambda body: 1 / (1 + np.exp(-np.dot(toxicity._features(model, body), model.weights)))
    assert np.mean([score(body) >= 0.7 for body in toxic[60:]]) > 0.95
    assert np.mean([score(body) >= 0.7 for body in ordinary[120:]]) < 0.05
    assert 0 <= score(b"") <= 0.7


def test_suffix_tree_scores(spark, docs):
    rng = random.Random(2)
    # Two made-up languages, and in each every word has few successors.
    words = [[sentence(i, 1) + end for i in range(k, k + 150)] for k, end in ((0, "ia"), (150, "um"))]

    def text(n):
        at, out = rng.randrange(150), []
        for _ in range(50):
            out.append(words[n % 2][at])
            at = (at * 7 + rng.randrange(5)) % 150
        return " ".join(out)

    both = spark.createDataFrame([(i, text(i)) for i in range(400)], "doc_id long, text string")
    train = both.where("doc_id < 300")
    counted = suffix_tree.counts(train).persist()
    tree = suffix_tree.learn(train, counted)
    size = len(tree.share)
    symbols = np.arange(size)
    for context in [*tree.levels[0].contexts[:-1], *tree.levels[1].contexts[:20]]:
        gains = tree.gains([np.full(size, context % size), np.full(size, context)], symbols)
        assert (tree.share * 10.0 ** gains).sum() == pytest.approx(1, abs=1e-3)
    seen = Counter(word for row in train.collect() for word in [*row.text.split(), None])
    n = sum(seen.values())
    scores = suffix_tree.score(docs, tree, counted).collect()
    assert len(scores) == docs.count()
    known = {key: body for key, body in texts_of(docs)}
    for row in scores:
        tokens = [*(word.decode().lower() for word in known[row.doc_id]), None]
        base = sum(np.log10((seen[token] + 0.5) / (n + 0.5 * (len(seen) + 1))) for token in tokens)
        assert row.n_tokens == len(tokens) and row.base_score == pytest.approx(base) and row.score < 0
    held_out = suffix_tree.score(both.where("doc_id >= 300"), tree, counted).collect()
    assert all(row.score > row.base_score + 0.5 * row.n_tokens for row in held_out)
    # Entries that are too rare for every task are joined from the table, with the same scores.
    split = suffix_tree.learn(train, counted, common=1e-3)
    assert len(split.levels[0].successors) < len(tree.levels[0].successors) and split.table.count() == tree.table.count()
    again = {row.doc_id: row.score for row in suffix_tree.score(both, split, counted, common=1e-3).collect()}
    assert again == pytest.approx({row.doc_id: row.score for row in suffix_tree.score(both, tree, counted).collect()}, abs=1e-3)
    # A successor is told by its count, however large the corpus: the same texts are learned among 50 times as many others.
    others = spark.range(1000, 16000).selectExpr("id as doc_id", "repeat('many other words ', 17) as text")
    larger = train.union(others)
    grown = suffix_tree.learn(larger, suffix_tree.counts(larger), symbol_count=20, common=1e-3)
    assert grown.table.count() > 0.8 * tree.table.count()
    # Without any text to learn from, only the end of a text is a symbol.
    none = train.limit(0)
    blank = suffix_tree.score(docs, suffix_tree.learn(none, suffix_tree.counts(none)), suffix_tree.counts(none)).collect()
    assert len(blank) == docs.count() and all(row.n_known == row.train_tokens == 0 for row in blank)


def test_url_lists(spark):
    day = lambda n: datetime(2024, 1, n)
    entries = [("Bad.example", day(5), True), ("bad.example", day(10), False), ("bad.example", day(20), True),
               ("bad.example", day(20), True), ("ok.example/ads", day(1), True), (None, day(1), True), ("x.example", None, True)]
    captures = [(1, "http://www.bad.example/a", day(4)), (2, "https://sub.bad.example:80/a?q", day(5)), (3, "bad.example", day(12)),
                (4, "http://bad.example/", day(25)), (5, "http://ok.example/ads/x", day(2)), (6, "http://ok.example/adsx", day(2)),
                (7, None, day(2)), (8, "http://bad.example", None), (2, "https://sub.bad.example:80/a?q", day(5))]
    found = url_lists.judge(spark.createDataFrame(captures, "rule long, url string, fetched_at timestamp"),
                            spark.createDataFrame(entries, "rule string, listed_at timestamp, listed boolean")).collect()
    assert sorted(row.capture.rule for row in found if row.blocked) == [2, 2, 4, 5] and len(found) == len(captures)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none).count() == repeated_passages.removal_counts(none).count() == 0
    assert packing.pack(none).count() == quality.accepted(none).count() == 0
    assert decontamination.find_items(docs, none, item="doc_id").count() == 0
