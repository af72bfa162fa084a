"""Text corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pitwall.llm import bpe, chunks, decontaminate, embeddings, extraction, hmm, jaccard, language, passages, revisits, samples, toxicity

R = random.Random(5)
VOCABULARY = ["".join(R.choice("abcdefghij") for _ in range(R.randint(2, 6))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(R.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    base, shared = [prose(R.randint(60, 200)) for _ in range(25)], prose(70)
    out = [*base, base[0], base[0], base[1].upper(), base[2] + " " + shared, shared + "\n" + base[3], shared]
    for _ in range(12):  # near copies
        words = base[4].split()
        for _ in range(R.randint(1, 6)):
            words[R.randrange(len(words))] = "zz"
        out.append("  ".join(words))
    out += [None, "", " \n\t", "one", "one two three", "é x " * 60, "same " * 3000, "x" * 30_000]
    rows = list(enumerate(out))
    return [*rows, rows[3], (None, base[5]), (7, prose(80))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id bigint, text string, node string, hashes int")


@pytest.fixture(params=["direct", "relays"])
def routes(request, monkeypatch):
    """Many small chunks that send to all ranges, or through relays."""
    monkeypatch.setattr(chunks, "CHUNK_BYTES", 12_000)
    monkeypatch.setattr(chunks, "FANOUT", 4096 if request.param == "direct" else 4)


def words(t):
    return (t or "").encode().split()


def test_tokens_equal_the_tokenizer_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    extra = ["It's ΟΔΟΣ <|endoftext|>x<|startoftext|> İ 12 !!? don'T", "a" * 999]
    codec = bpe.codec(open(path).read())
    for t, ids in zip(extra, codec.encode(extra)):
        assert ids == own.encode(t, add_special_tokens=False).ids
        assert codec.decode(ids) == own.decode(ids, skip_special_tokens=False)
    expected = Counter()
    for i, t in texts:
        ids = own.encode(t or "", add_special_tokens=False).ids
        expected[i, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()] += 1
    got = bpe.encode_documents(docs, path, with_ids=True).collect()
    assert Counter((r.doc_id, r.n_tokens, r.ids_sha256) for r in got) == expected
    assert all(len(r.ids) == r.n_tokens for r in got)


def test_removed_passages_equal_brute_force(docs, texts, routes):
    last, first = 2**63, {}
    for i, t in texts:
        w = words(t)
        for k in range(len(w) - 49):
            run = tuple(w[k:k + 50])
            first[run] = min(first.get(run, last), last if i is None else i)
    expected = Counter()
    for i, t in texts:
        w = words(t)
        gone = set()
        for k in range(len(w) - 49):
            if first[tuple(w[k:k + 50])] < (last if i is None else i):
                gone.update(range(k, k + 50))
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        expected[i, len(w), len(gone), hashlib.sha256(kept).hexdigest()] += 1
    rows = passages.remove_repeats(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in rows) == expected
    assert all(hashlib.sha256(b" ".join(words(r.text))).hexdigest() == r.kept_sha256 for r in rows)


@pytest.mark.parametrize("region_size", [3000, 4])
def test_near_duplicate_groups_equal_brute_force(docs, texts, region_size, routes):
    sets = []
    for _, t in texts:
        w = [x.lower() for x in words(t)]
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min([i for (i, _), h in zip(texts, group) if h == g and i is not None], default=None) for g in group}
    expected = Counter((i, len(s), least[g]) for (i, _), s, g in zip(texts, sets, group))
    got = jaccard.near_duplicate_groups(docs, region_size=region_size).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected


def test_rows_between_chunks_stay_far_below_the_square_of_the_text():
    sent = {}
    for n in (10_000, 160_000):
        routes, hashes = chunks.Routes.between(n), chunks.mix(np.arange(200_000, dtype=np.uint64))
        asked = routes.ask(n - 1, hashes)
        sent[n] = len(asked)
        assert sent[n] == routes.side == round(n**0.5)
        assert set(chunks.senders(asked)) == {n - 1} and sorted(chunks.unpack(asked, "hashes")) == sorted(hashes)
    assert sent[160_000] == 4 * sent[10_000]


def test_leaked_items_are_found(spark, docs, texts):
    inside = " ".join(texts[6][1].split()[10:40])
    items = spark.createDataFrame([(1, inside), (2, prose(30)), (3, None), (4, ""), (1, inside)], "item_id int, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_items(docs, items).collect()} == {(6, 1)}


def test_word_count_scores_are_exact_and_likelihoods_sum_to_one(docs, texts, routes):
    tokens = lambda t: [*(t or "").encode().lower().split(), b"\n"]
    trained = [t for i, t in texts if i is not None and i % 2 == 0]
    counts = Counter(w for t in trained for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    rows = hmm.score_texts(docs, docs["doc_id"] % 2 == 0).collect()
    expected = Counter((i, len(tokens(t)), round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens(t)), 4)) for i, t in texts)
    assert Counter((r.doc_id, r.n_tokens, round(r.base_score, 4)) for r in rows) == expected
    model = hmm.Model(np.array([0.3, 0.7]), np.array([[0.9, 0.1], [0.4, 0.6]]), np.array([[0.2, 0.5], [0.5, 0.1], [0.3, 0.4]]))
    every = np.array([(a, b, c) for a in range(3) for b in range(3) for c in range(3)])
    assert np.exp(model.forward(every.ravel(), np.full(27, 3))).sum() == pytest.approx(1)


def test_training_goes_on_until_the_likelihood_stops_rising(spark):
    turns = [" ".join(("ab", "cd", "ef")[(i + k) % 3] for i in range(40)) for k in range(30)]
    frame = spark.createDataFrame([(t,) for t in turns], "text string")
    common = np.unique(hmm.Tokens.read(turns).hashes)
    r = np.random.default_rng(1)
    share = lambda *size: (lambda x: x / x.sum(-1, keepdims=True))(r.uniform(0.5, 1.5, size))
    first = hmm.Model(share(hmm.STATES), share(hmm.STATES, hmm.STATES), share(hmm.STATES, hmm.ENDINGS + len(common)).T)
    trained = hmm.train(frame, common, first)
    once, start = hmm.baum_welch(frame, common, first)
    after_one, after_all = (hmm.baum_welch(frame, common, m)[1] for m in (once, trained))
    assert start < after_one < 0.5 * after_one < after_all


def test_languages_are_told_apart(spark):
    own = {name: ["".join(R.choice(letters) for _ in range(R.randint(2, 7))) for _ in range(150)]
           for name, letters in {"aa": "abcdefghij", "bb": "cdefghijkl"}.items()}
    rows = [(k, " ".join(R.choice(s) for _ in range(80)), name) for k, (name, s) in enumerate(list(own.items()) * 30)]
    frame = spark.createDataFrame([*rows, (90, None, "aa"), (91, "12 !", None)], "doc_id int, text string, lang string")
    got = language.identify(frame, language.fit_dictionaries(frame.where("doc_id < 30 OR doc_id > 80"))).collect()
    assert all(r.lang_pred == r.lang and not r.lang_rejected for r in got if r.doc_id < 60)
    assert {(r.lang_pred, r.lang_rejected) for r in got if r.doc_id >= 90} == {("und", True)}


def test_long_texts_are_judged_as_a_whole():
    own = {name: ["".join(R.choice(letters) for _ in range(R.randint(2, 7))) for _ in range(3000)]
           for name, letters in {"aa": "abcdefghij", "bb": "cdefghijkl"}.items()}
    by = language.encoders({name: " ".join(R.choices(s, k=30_000)).encode() for name, s in own.items()})
    start, rest = (" ".join(R.choices(own[name], k=k)) for name, k in (("aa", 150_000), ("bb", 600_000)))
    assert len(rest) > 3_000_000
    for text in (rest, start + " " + rest):
        name, _, rejected = language.judge(text, by)
        assert (name, rejected) == ("bb", False)


def test_offending_sentences_are_located():
    bad = [(f"{prose(12)}. you are a {w} today. {prose(12)}.", 1) for w in ("vile", "rotten") for _ in range(40)]
    good = [(f"{prose(12)}. you are a {R.choice(VOCABULARY)} today. {prose(12)}.", 0) for _ in range(80)]
    tool = toxicity.Scorer(toxicity.fit_weights(bad + good))
    text = "All is well today. What a vile thing. Good bye."
    assert tool.score(text) > 0.7 > tool.score("All is well today. Good bye.") and tool.score(None) == 0
    assert [s.strip() for s, p in tool.sentence_scores(text) if p > 0.5] == ["What a vile thing"]


@pytest.mark.parametrize("everywhere", [False, True])
def test_embedding_links(spark, monkeypatch, everywhere):
    """Nearly all links are found; when searches visit every cell, links and components equal brute force."""
    if everywhere:
        monkeypatch.setattr(embeddings, "search_reach", lambda index, vectors: float("inf"))
        monkeypatch.setattr(embeddings, "BLOCK", 20)
    base = np.random.default_rng(0).normal(size=(150, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(np.concatenate([base, base[:60] + 0.05, base[:40] - 0.2]))]
    rows += [(800, [1.0, 2.0], 1), (801, [1.0, 2.1], 1), (802, [3.0], 1), (803, [3.0, 6.0], 1), (804, [-1.0, 2.0], 1)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [1.0, None], 1), (904, base[0].tolist(), None)]
    frame = spark.createDataFrame([*rows, rows[0], *odd], "vec_id int, embedding array<double>, label int")
    got = embeddings.link_embeddings(frame).collect()
    every = [*rows, rows[0]]
    unit = [np.array(v) / np.linalg.norm(v) for _, v, _ in every]
    near = [[j for j, w in enumerate(unit) if j != i and len(w) == len(v) and every[i][2] == every[j][2] and v @ w >= 0.93]
            for i, v in enumerate(unit)]
    component = [r[0] for r in every]
    for _ in every:
        component = [min([component[i], *(component[j] for j in found)]) for i, found in enumerate(near)]
    links = sum(map(len, near))
    assert links > 100 and 0.9 * links <= sum(r.n_links for r in got) <= links
    if everywhere:
        expected = Counter((r[0], len(found), c) for r, found, c in zip(every, near, component))
        assert Counter((r.vec_id, r.n_links, r.component_id) for r in got if r.vec_id < 900) == expected
    assert all(r.n_links == 0 and r.kept for r in got if r.vec_id >= 900) and len(got) == len(every) + 5
    assert embeddings.link_embeddings(frame.limit(0)).count() == 0


def test_article_without_its_surroundings(spark):
    def page(k):
        return (f"<html><body><nav><a>{prose(2)}</a></nav><article><h1>{prose(5)}</h1><p>{prose(30)} &amp; {k}</p></article>"
                f"<div class='comments'><p>{prose(9)}</p></div><footer>{prose(4)}</footer></body></html>")

    frame = spark.createDataFrame([(k, page(k)) for k in range(12)] + [(50, None), (51, ""), (52, "<")], "page_id int, html string")
    got = {r.page_id: r.text for r in extraction.extract_text(frame, extraction.fit_labeller(frame)).collect()}
    assert all(got[k].count("\n\n") == 1 and got[k].endswith(f"& {k}") for k in range(12)) and got[50] == got[51] == ""


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [(1, "http://www.a.org/x/", 1, 200, {"ETag": '"1"', "Age": "0"}, "old"),
            (2, "https://a.org/x?utm_source=f", 5000, 200, {"ETag": '"2"', "Content-Type": "t"}, "new"),
            (3, "http://A.org/x#top", 9000, 304, {"etag": 'W/"2"', "content-type": "no", "Age": "7"}, None),
            (4, "http://a.org/x", 9001, 304, {"etag": '"9"'}, None), (5, "http://a.org/x", 1, 304, {}, None), (6, None, 9, 304, None, None)]
    frame = spark.createDataFrame(rows, "record_id int, url string, at int, status int, headers map<string,string>, payload string")
    got = {r.record_id: r for r in revisits.resolve_revisits(frame.selectExpr("*", "timestamp_seconds(at) captured_at")).collect()}
    assert {k: (r.refers_to, r.outcome, r.payload) for k, r in got.items()} == {
        3: (2, "resolved", "new"), 4: (2, "changed", None), 5: (None, "missing", None), 6: (None, "missing", None)}
    assert got[3].headers == {"etag": 'W/"2"', "content-type": "t", "age": "7"}


def test_revisits_equal_brute_force(spark):
    """Many captures of a few pages, over several hours, with equal times and many spellings."""
    ways = ("http://a.org/{}", "https://www.A.org/{}/", "http://a.org:80/{}#x", "a.org/{}?utm_medium=m")
    rng = random.Random(1)
    rows = [(i, rng.randrange(5), rng.randrange(0, 30_000, 300), rng.choice([200, 200, 304, 304, 404])) for i in range(400)]
    frame = spark.createDataFrame([(i, rng.choice(ways).format(p), at, status, {"ETag": "1"}, f"text {i}" if status == 200 else None)
                                   for i, p, at, status in rows],
                                  "record_id int, url string, at int, status int, headers map<string,string>, payload string")
    expected = {}
    for i, page, at, status in rows:
        if status == 304:
            earlier = [(t, j) for j, p, t, s in rows if s == 200 and p == page and t < at]
            expected[i] = max(earlier)[1] if earlier else None
    got = revisits.resolve_revisits(frame.selectExpr("*", "timestamp_seconds(at) captured_at")).collect()
    assert {r.record_id: r.refers_to for r in got} == expected and len(got) == len(expected)
    assert all(r.payload == (None if r.refers_to is None else f"text {r.refers_to}") for r in got)


def test_operators_take_empty_tables(docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for made in (bpe.encode_documents(none, path), passages.remove_repeats(none), jaccard.near_duplicate_groups(none),
                 hmm.score_texts(none, none["doc_id"] > 0), language.identify(none, {}), toxicity.score_toxicity(none, {})):
        assert made.count() == 0


def test_documents_without_an_id_of_their_own_are_judged_apart(spark, tmp_path):
    item, same = prose(30), prose(200)
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(None, prose(60)), (1, prose(60)), (1, prose(60))]
    frame = lambda rows: spark.createDataFrame(rows, "doc_id bigint, text string")
    leaking = [(None, f"{prose(20)} {item}"), (1, f"{item} {prose(20)}")]
    left = corpus_pipeline.without_benchmarks(spark, frame(clean + leaking), str(tmp_path)).collect()
    assert Counter(map(tuple, left)) == Counter(clean)
    own = frame(clean + leaking).selectExpr("*", "5 AS row_key")
    assert {r.row_key for r in corpus_pipeline.without_benchmarks(spark, own, str(tmp_path)).collect()} == {5}
    near = [(k, f"{same} {w}") for k, w in ((None, "x"), (None, "y"), (None, "z"))]
    left = {tuple(r) for r in corpus_pipeline.one_of_each_group(spark, frame(clean + near), str(tmp_path)).collect()}
    assert len(left) == 4 and set(clean) < left


def test_samples_are_thinned_where_keys_are_missing(spark):
    frame = spark.createDataFrame([(None, f"n{k}", "a") for k in range(3000)] + [(k, f"k{k}", "a") for k in range(6000)],
                                  "key int, text string, lang string")
    drawn = samples.sample_per_class(frame, "lang", ["key", "text"], 300).collect()
    assert len(set(drawn)) == len(drawn) == 300 and 60 < sum(r.key is None for r in drawn) < 140


def test_short_items_are_found_inside_documents(spark):
    docs = spark.createDataFrame([(1, "So it was: blue Whale song, again and again."), (2, "blue whale and song"), (3, "whale"),
                                  (4, "我们昨天在北京大学见面了")], "doc_id int, text string")
    items = spark.createDataFrame([(1, "Blue whale song"), (2, "whale"), (3, "在北京大学见面"), (4, "song blue")], "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_items(docs, items).collect()}
    assert found == {(1, 1), (1, 2), (2, 2), (3, 2), (4, 3)}


def test_every_name_above_a_block_is_kept():
    deep = "<div class='sidebar'>" + "<div class='a b'><section>" * 60 + "<p class='c d e f g h i j k comments'>text"
    path = extraction.page_blocks(deep)[0].path
    assert {".sidebar", ".comments"} <= set(path) and path[-1] == ".comments" and len(path) < 20


@pytest.mark.parametrize("page, blocks", [
    ("<p>if a < b</p>", ["if a < b"]), ("2 <3 and <b>bold</b>", ["2 <3 and bold"]), ("<p it's>Hello there</p><p>we don't mind</p>", ["Hello there", "we don't mind"]),
    ("<p>some<wbr>thing <img src='>'> <button>b</button> <svg><g>x</g></svg>here<p>next", ["something b here", "next"]),
    ("a<!-- > b -->c<script>'</p>'</script>d</ >e</p", ["acde"]), ("<ruby>字<rt>ji</rt></ruby>", ["字ji"]), ("", []), ("<", ["<"])])
def test_blocks_of_ordinary_markup(page, blocks):
    assert [b.text for b in extraction.page_blocks(page)] == blocks


def test_unclosed_lists_end_with_their_sidebar():
    page = "<div class=sidebar><dl>" + "<dt>a<dd>b" * 300 + "</dl></div><article><p>text" + "<table><tr><td>c<tr><td>d</table>"
    blocks = extraction.page_blocks(page)
    assert all(("article" in b.path) != (".sidebar" in b.path) for b in blocks) and len({b.path for b in blocks[:600]}) == 2


def test_broken_pages_take_linear_time():
    start = time.process_time()
    for piece in ("<a ", "<p x='", "</p>", "<div>", "<svg></sv", "<!--", "<!x"):
        extraction.page_blocks(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 10


def test_article_is_found_without_telling_names(spark):
    def page(k):
        return (f"<body><div class='css-1a'><ul><li><a>{prose(1)}</a><li><a>{prose(2)}</a></ul></div><div class=gdpr><p>{prose(12)}.</p></div>"
                f"<div class='x{k}'><h1>{prose(5)}</h1>" + "".join(f"<p>{prose(60)}.</p>" for _ in range(4)) + "</div>"
                f"<div class=reactions><p>{prose(6)}.</p><p>{prose(9)}.</p></div></body>")

    frame = spark.createDataFrame([(k, page(k)) for k in range(20)], "page_id int, html string")
    texts = [r.text for r in extraction.extract_text(frame, extraction.fit_labeller(frame)).collect()]
    assert sum(t.count("\n\n") == 4 and len(t.split()) == 245 for t in texts) >= 15
    none = frame.limit(0)
    assert extraction.extract_text(none, extraction.fit_labeller(none)).count() == 0


def test_texts_are_read_whatever_other_columns_are_called(spark):
    frame = spark.createDataFrame([(1, "good words", 5, "x")], "doc_id int, text string, _text int, node string")
    assert language.identify(frame, {"aa": b"good words", "bb": b"other terms"}).first()["_text"] == 5
    assert toxicity.score_toxicity(frame, {}).first()["_text"] == 5


def test_short_texts_are_rejected_as_long_ones_are():
    by = language.encoders({"aa": b"plenty of common words", "bb": b"viele andere worte hier"})
    assert language.judge("zq", by)[2] and not language.judge("plenty of common words", by)[2]


def test_pipeline_keeps_clean_documents(spark, tiny):
    got = corpus_pipeline.run(spark, tiny)
    kept = got.count()
    assert 0.5 * spark.read.parquet(f"{tiny}/documents.parquet").count() < kept == got.select("doc_id").distinct().count()
