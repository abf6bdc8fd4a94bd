"""Corpus operators against brute force, exact round trips and held-out accuracy.  All texts are made up here."""

import collections
import itertools
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirelens.llm import (
    components, fingerprints, language_id, mixing, near_duplicates, packing, page_text, quality_classifier, quality_rules,
    site_trust, toxicity,
)
from hirelens.llm.measures import measure
from hirelens.llm.queries import default_tokenizer
from hirelens.llm.text_arrays import text_blocks

WORD = r"[^\x20\x09-\x0D]+"
ODD = [None, "", " \n\t", "one", "two words", "Ä É ü ß", "a\na\n a\nb", "x y z x y z x y z", "日本語 テスト", "w" * 5000, "a|b #1 <c>"]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n, size=400):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


def frame(spark, texts, lang="en", source="s"):
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in enumerate(texts)], DOCS)


def test_measures_match_plain_counting():
    rng = random.Random(1)
    texts = [t or "" for t in ODD] + ["\n".join(words(rng, rng.randrange(9), 6) for _ in range(8)) for _ in range(200)]
    found = {k: np.concatenate(v) for k, v in pd.DataFrame(
        [measure(b) for b in text_blocks(pa.array(texts), 300)]).to_dict("list").items()}
    for i, t in enumerate(texts):
        w = re.findall(WORD, t)
        windows = collections.Counter(zip(w, w[1:], w[2:]))
        repeated = {k for j, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for k in (j, j + 1, j + 2)}
        lines = [x for x in t.split("\n") if re.search(WORD, x)]
        expected = {
            "n_words": len(w), "word_chars": sum(map(len, w)), "n_symbols": len(re.findall(r"[#*$%&|<>]", t)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated), "n_distinct_words": len(set(w)),
        }
        assert {k: found[k][i] for k in expected} == expected, t[:50]


def test_rule_ledger_and_ablation(spark):
    rng = random.Random(2)
    letters = str.maketrans("0123456789", "abcdefghij")
    good, short, loop = words(rng, 80).translate(letters), "too short", "again and " * 60
    docs = frame(spark, [good, short, loop, None, words(rng, 60).translate(letters).replace("w", "#")]).withColumn("n_words", F.lit("clash"))
    rows = quality_rules.ledger(docs)
    assert [r.doc_id for r in rows.where(quality_rules.passes()).collect()] == [0]
    assert quality_rules.keep_passing(docs).columns == docs.columns
    kept = quality_rules.keep_passing(docs).collect()
    assert [(r.doc_id, r.n_words) for r in kept] == [(0, "clash")]
    failed = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.ablation(rows).collect()}
    assert failed["too_few_words"] == (2, 2) and failed["repeated_windows"] == (1, 1)
    assert quality_rules.ledger(docs.limit(0)).count() == 0


def test_quality_and_toxicity_are_learned(spark):
    rng = random.Random(3)
    texts = [words(rng, 100) for _ in range(120)] + [words(rng, 100).upper().replace(" ", "!! ") for _ in range(60)]
    texts += [words(rng, 50) + f" vile{rng.choice('abcdef')} vile{rng.choice('ghijkl')} " + words(rng, 50) for _ in range(60)]
    docs = frame(spark, texts + ["vilezz vileyy vilexx", None, ""])
    labels = spark.createDataFrame([(i, int(not 120 <= i < 180), int(i >= 180)) for i in range(240)],
                                   "doc_id long, quality int, toxic int")
    half = labels.where("doc_id % 2 = 0")
    truth = labels.toPandas().set_index("doc_id")
    quality = quality_classifier.score(docs, quality_classifier.fit(docs, half)).toPandas().set_index("doc_id")["score"]
    assert ((quality[:240] > 0.5) == (truth.quality == 1)).mean() > 0.97 and quality.between(0, 1).all()
    toxic = toxicity.score(docs, toxicity.fit(docs, half)).toPandas().set_index("doc_id")
    assert ((toxic.score[:240] > 0.5) == (truth.toxic == 1)).mean() > 0.97
    assert toxic.score[240] > 0.5 and toxic.score[241] < 0.5 and toxic.score[242] < 0.5  # unseen forms of a known stem
    spot = toxic.toxic_passages[200][0]
    assert "vile" in texts[200][spot["start"]: spot["start"] + spot["length"]]
    nothing = labels.limit(0)
    assert quality_classifier.score(docs, quality_classifier.fit(docs, nothing)).agg(F.max("score")).first()[0] == 0.5
    assert toxicity.score(docs, toxicity.fit(docs, nothing)).agg(F.max("score")).first()[0] < 0.5


def test_maximal_segments_match_their_definition():
    rng = random.Random(4)
    for _ in range(300):
        scores = [rng.choice([-3, -2, -1, 1, 2, 4]) for _ in range(rng.randrange(1, 14))]
        total = np.concatenate([[0], np.cumsum(scores)])

        def segments(a, b):
            """The best segment, the shortest on ties, then those left and right of it."""
            best = max(((total[j] - total[i], i - j, -i) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
            if best[0] <= 0:
                return []
            i, j = -best[2], -best[2] - best[1]
            return segments(a, i) + [(i, j, best[0])] + segments(j, b)

        own = [i for i, s in enumerate(scores) if s > 0]
        found = toxicity.maximal_segments(total[own].astype(float), total[[i + 1 for i in own]].astype(float))
        assert sum(s for *_, s in found) == sum(s for *_, s in segments(0, len(scores)))


def test_packing_round_trip(spark):
    rng = random.Random(5)
    texts = ODD + ["It's 3  spaces\n\n and <|endoftext|> too", "lone\xa0 \x1c space"] + [words(rng, rng.randrange(900)) for _ in range(60)]
    pieces = packing.pack(frame(spark, texts).repartition(5), default_tokenizer(), length=256).toPandas()
    pieces = pieces.sort_values(["sequence_id", "offset"])
    place = (pieces.sequence_id * 256 + pieces.offset).to_numpy()
    assert place[0] == 0 and (place[1:] == (place + pieces.length)[:-1]).all() and pieces.length.max() <= 256
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for i, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.ids), dtype="<u4").tolist()
        assert ids == tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [1]
    assert packing.pack(frame(spark, texts).limit(0), default_tokenizer()).count() == 0


def shingles(text, n):
    w = re.findall(WORD, (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(w[i: i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


@pytest.mark.parametrize(("n", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, n, percent):
    monkeypatch.setattr(near_duplicates, "BLOCK", 10)
    monkeypatch.setattr(near_duplicates, "FEW", 4)
    rng = random.Random(n)
    texts = list(ODD)
    for _ in range(6):
        base = words(rng, 150, 5000).split()
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(9)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    texts += texts[20:24] + [texts[30].upper()]
    found = near_duplicates.near_duplicates(frame(spark, texts), near_duplicates.Similarity(n, percent)).toPandas()
    sets, group = [shingles(t, n) for t in texts], list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    found = found.set_index("doc_id").sort_index()
    assert found.component_id.tolist() == group and found.n_shingles.tolist() == [len(s) for s in sets]
    assert found.kept.tolist() == [i == g for i, g in enumerate(group)]


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 99), (99, 98), (98, 100), (7, 7)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).toPandas()
    assert dict(zip(found.node, found.component)) == {**{i: 0 for i in range(41)}, 98: 98, 99: 98, 100: 98}


def test_mix_meets_targets(spark):
    rng = random.Random(6)
    docs = spark.createDataFrame(
        [(i, words(rng, 60), rng.choice(["en", "en", "en", "de", None]), rng.choice("aaaabc"), 0, "x") for i in range(3000)],
        DOCS + ", mix string")
    targets = {"source": {"a": 1, "b": 1, "c": 1}, "lang": {"en": 2, "de": 1, "(none)": 1}}
    mixed = mixing.mix(docs, topic=F.lit("t"), budget_share=0.3, targets=targets).select("mix.*").toPandas()
    expected = mixed.tokens * mixed.probability
    assert np.allclose(expected.groupby(mixed.source).sum() / expected.sum(), 1 / 3, atol=0.01)
    assert abs(expected[mixed.lang == "en"].sum() / expected.sum() - 0.5) < 0.01
    assert abs(mixed.selected.mean() - 0.3) < 0.03 and mixing.draw(docs).columns == docs.columns
    assert mixing.mix(docs.limit(0)).count() == 0


def test_draw_keeps_a_column_named_mix(spark):
    docs = spark.createDataFrame([(i, "a b", "en", "s", 3, f"own {i}") for i in range(200)], DOCS + ", mix string")
    rows = mixing.draw(docs).collect()
    assert rows and all(r.mix == f"own {r.doc_id}" for r in rows)


def test_raking_settles_and_tells_what_cannot_be_met(spark):
    rng = random.Random(13)
    cells = [(a, b, 10 ** rng.randrange(1, 6)) for a in "abcdef" for b in "vwxyz"] + [("rare", "v", 5)]
    table = spark.createDataFrame(cells, "source string, lang string, tokens long")
    found = mixing.met_targets(mixing.rake(table, ["source", "lang"], 0.2), ["source", "lang"]).toPandas()
    assert len(found) == 12 and np.allclose(found.groupby("attribute").target.sum(), 0.2 * sum(c[2] for c in cells))
    budget = 0.2 * sum(c[2] for c in cells)
    assert found[found.value == "rare"].drawn.item() <= 5 < found[found.value == "rare"].target.item()
    assert (found[found.attribute == "lang"].drawn <= found[found.attribute == "lang"].target + 1e-3 * budget).all()


def test_fingerprints_match_plain_winnowing(spark):
    rng = random.Random(7)
    texts = ODD + [words(rng, n, 50) for n in range(1, 60)]
    shared = words(rng, 11, 9000)  # GRAM + WINDOW - 1 tokens
    texts += [words(rng, 40) + " " + shared + " " + words(rng, 40), words(rng, 33) + " " + shared + " " + words(rng, 21)]
    places = F.transform("kept", lambda e: F.lit((1 << 31) - 1) - e.bitwiseAND(F.lit((1 << 31) - 1)))
    token = lambda i: f"get(t, {i})"
    half = lambda i: f"xxhash64({token(f'i + {i}')}, {token(f'i + {i + 1}')})"
    plain = f"transform(sequence(0, size(t) - 1), i -> shiftrightunsigned(xxhash64({half(0)}, if(i + 2 < size(t), {half(2)}, null)), 32))"
    rows = frame(spark, texts).withColumn("kept", fingerprints.winnow(F.col("text"))).withColumn(
        "t", F.expr(f"regexp_extract_all(coalesce(text, ''), '{fingerprints.TOKEN.replace(chr(92), chr(92) * 2)}', 1)")).withColumn(
        "all", F.when(F.size("t") > 0, F.expr(plain))).select("doc_id", "all", places.alias("places"), "kept").toPandas()
    for r in rows.itertuples():
        if r.all is None:
            assert len(r.places) == 0
            continue
        h = list(r.all)[: max(1, len(r.all) - 3)]
        windows = [range(i, min(i + 8, len(h))) for i in range(max(1, len(h) - 7))]
        assert list(r.places) == list(dict.fromkeys(min(w, key=lambda i: (h[i], -i)) for w in windows))
    a, b = ({e >> 31 for e in k} for k in rows.kept.tolist()[-2:])
    assert a & b


@pytest.mark.parametrize("first, last, size", [("一", "鿋", 18), ("ก", "ฮ", 18), ("ぁ", "ん", 18), ("a", "z", 80)])
def test_fingerprints_find_passages_in_unspaced_text(spark, first, last, size):
    rng = random.Random(11)
    make = lambda n: "".join(chr(rng.randint(ord(first), ord(last))) for _ in range(n))
    shared = make(size)
    texts = [make(100 + i) + shared + make(90) for i in range(9)]
    kept = frame(spark, texts).select(fingerprints.hashes_of(fingerprints.winnow(F.col("text"))).alias("h")).toPandas().h
    assert all(set(a) & set(b) for a, b in itertools.combinations(kept, 2))


def test_url_rules_and_trust(spark):
    urls = ["http://Shop.EXAMPLE.org/es/1?x", "https://a.org", "http://a.org/x#y", "http://b.com/fr/1", "http://b.com/de/1",
            "http://bad.com/de/2", "http://friend.net/", "http://bad.com/en/", None, "no address", "http://lone.net/a"]
    pages = spark.createDataFrame([(i, u, '<a href="//bad.com/x">' if i == 6 else "") for i, u in enumerate(urls)],
                                  "page_id long, url string, html string")
    rules = site_trust.rule_table(spark, ["org/", "com/fr/"], ["example.org/es/", "com/de/"])
    found = site_trust.judge(pages, rules).toPandas().sort_values("page_id")
    assert found.host.tolist()[:3] == ["shop.example.org", "a.org", "a.org"] and found.path.tolist()[2] == "/x"
    assert found.rule.fillna("").tolist() == ["example.org/es/", "", "org/", "com/fr/", "com/de/", "com/de/"] + [""] * 5
    assert found.verdict.tolist() == ["block", "allow", "allow", "allow", "block", "block", "block", "block"] + ["allow"] * 3


def test_distrust_reaches_the_end_of_a_chain(spark):
    link = '<a href="//h{}.com/">'
    rows = [(i, f"http://h{i}.com/", link.format(i + 1)) for i in range(30)] + [(30, "http://h30.com/", ""), (31, "http://lone.com/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = site_trust.judge(pages, site_trust.rule_table(spark, [], ["h30.com/"])).toPandas().set_index("page_id").verdict.sort_index()
    assert (found[:31] == "block").all() and found[31] == "allow"
    assert site_trust.judge(pages.limit(0), site_trust.rule_table(spark, ["a/"], ["b/"])).count() == 0


def test_site_ranks_match_a_dense_solution(spark):
    rng = random.Random(12)
    links = {(rng.randrange(20), rng.randrange(20)): float(rng.randrange(1, 5)) for _ in range(60)}
    seeds = [(str(i), rng.random(), rng.random()) for i in range(5)]
    found = site_trust.spread(
        spark.createDataFrame([(str(a), str(b), w) for (a, b), w in links.items()], "from_host string, to_host string, weight double"),
        spark.createDataFrame(seeds, "host string, trust double, distrust double"), tolerance=1e-5).toPandas().set_index("host")
    weight = np.zeros((20, 20))
    for (a, b), w in links.items():
        weight[a, b] = w
    for column, flow in ((1, weight), (2, weight.T)):
        start = np.zeros(20)
        start[:5] = [0.15 * s[column] for s in seeds]
        share = flow / np.maximum(flow.sum(axis=1, keepdims=True), 1e-12)
        ranks = np.linalg.solve(np.eye(20) - 0.85 * share.T, start)
        own = found.iloc[:, column - 1].reindex([str(i) for i in range(20)]).fillna(0)
        assert np.allclose(own, ranks, rtol=1e-3)


def test_page_text(spark):
    page = """<html><head><title>T</title></head><body><header>Site</header><nav><a href=x>Menu</a></nav>
      <div class="cookie-notice">We use cookies</div><article><h1>Head&amp;line</h1><p>First <b>bo</b>ld &lt;x&gt;<br>next
      <p>Second<script>var x = "</p>";</script> part</p><div id=comments>Nice!</div></article>
      <div>Same everywhere</div><footer>End</footer>"""
    plain = "<body><div>Own text {0}</div><div class=box>Same everywhere</div>"
    rows = [(0, "http://a.com/", page), (1, None, None), (2, "x", "broken <p>text &am"), (3, "x", "")]
    rows += [(i, "http://b.com/", plain.format(i)) for i in range(10, 30)]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).toPandas()
    text = dict(zip(found.page_id, found.text))
    assert text[0] == "Head&line First bold <x> next Second part" and text[1] == "" and text[2] == "broken text &am"
    assert text[3] == "" and text[12] == "Own text 12"


def test_copies_of_an_article_are_no_boilerplate(spark):
    page = "<body id=p><div>Site name</div><{0}><p>First of {1}</p><p>Second of {1}</p></{0}><script>{2}</script>"
    rows = [(i, f"http://one.com/{i}", page.format("article", "one", i)) for i in range(12)]
    rows += [(i, f"http://two.com/{i}", page.format("section", "ab"[i % 2], i)) for i in range(100, 200)]
    rows += [(i, f"http://many.com/{i}", page.format("section", i // 2, i)) for i in range(200, 240)]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).toPandas()
    text = dict(zip(found.page_id, found.text))
    assert {text[i] for i in range(12)} == {"First of one Second of one"}
    assert all(text[i].endswith("First of {0} Second of {0}".format("ab"[i % 2])) for i in range(100, 200))
    assert all(text[i] == "First of {0} Second of {0}".format(i // 2) for i in range(200, 240))


def test_small_sites_lose_what_they_repeat(spark):
    page = "<body><div>Own text {0}</div><div class=box>Same everywhere</div>"
    rows = [(i, f"http://small.com/{i}", page.format(i)) for i in range(4)]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).toPandas()
    assert sorted(found.text) == [f"Own text {i}" for i in range(4)]


def test_pages_with_a_class_or_number_of_their_own_share_a_tree(spark):
    page = "<body class='postid-{0} about-{1}'><div id=entry-{0}>Own text {0}</div><div class=box>Same everywhere</div>"
    rows = [(i, f"http://blog.com/{i}", page.format(i, chr(97 + i))) for i in range(20)]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).toPandas()
    assert sorted(found.text) == sorted(f"Own text {i}" for i in range(20))


def test_long_paths_stay_apart():
    deep = "<div>" * 300
    found = {b.text: b.path for b in page_text.blocks(f"<div class=x>{deep}one</div></div>" + "</div>" * 299 + f"<div class=y>{deep}two")
             if b.text}
    assert found["one"] != found["two"]


@pytest.mark.parametrize("page, text", [
    ("<html class=no-ads><body class='has-sidebar'><p>Own</p><div class=sidebar>Other</div>", "Own"),
    ("<div>Name</div><div class='content no-sidebar'><article>Own</article></div>", "Own"),
    ("<div class='sidebar-left'><div class=widget><main>Own<div class=share>Other</div></main></div></div>", "Own"),
    ("<div class='sidebar-left'><article>Own</article><div class=ads>Other</div></div>", "Own"),
    ("<article class='tag-social'>Own</article>", "Own"),
    ("<article>Own</article><div id=comments><article class=comment>Other</article></div>", "Own"),
    ("<main><p>Own</p><div class=related><article>Other</article></div></main>", "Own"),
    ("<div>Own</div><div class=related><article>more</article></div>", "Own more"),
    ("<p>Own <span class=ad>Other <span>one</span> more</span> text</p><aside><article>Other</article></aside>", "Own text"),
])
def test_noise_words_spare_what_holds_the_main_text(page, text):
    left = [b for b in page_text.blocks(page) if not b.noise and b.text]
    assert " ".join(b.text for b in [b for b in left if b.main] or left) == text


def test_languages(spark):
    rng = random.Random(8)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "keit"], "cc": ["ción", "que", "ñar", "os"]}
    make = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    texts = [(i, make(lang, 30), lang) for i, lang in enumerate(sorted(syllables) * 60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id % 2 = 0"), steps=150)
    odd = spark.createDataFrame([(900, None, "aa"), (901, "123 !?", "aa"), (902, "", None)], docs.schema)
    found = language_id.identify(docs.where("doc_id % 2 = 1").union(odd), model).toPandas()
    assert (found.lang_pred == found.lang)[:-3].mean() > 0.95 and found.score.between(0, 1).all()
    assert found.lang_pred.tolist()[-3:] == ["und"] * 3
    assert language_id.fit(docs.limit(0)) is None


def test_language_network_gradients():
    rng = np.random.default_rng(9)
    model = language_id.LanguageModel(["a", "b", "c"], language_id.Direction.draw(rng, 4), language_id.Direction.draw(rng, 4),
                                      rng.normal(0, 0.3, (3, 8)), np.zeros((3, 1)))
    codes, truth = rng.integers(0, 256, (6, 5)), rng.integers(0, 3, 5)
    _, gradients = model.loss_and_gradients(codes, truth)
    for w, g in zip(model.weights, gradients):
        at, losses = np.unravel_index(np.abs(g).argmax(), g.shape), []
        for step in (0.01, -0.02):
            w[at] += step
            losses.append(model.loss_and_gradients(codes, truth)[0])
        w[at] += 0.01
        assert abs((losses[0] - losses[1]) / 0.02 - g[at]) < 1e-3


