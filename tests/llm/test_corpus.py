"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, pages and vectors are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamelake.llm import decontaminate, jaccard, language, lines, maintext, mixing, quality, queries, toxicity, vectors, warc
from gamelake.llm.components import connected, local_components
from gamelake.llm.linear import score

DOCS = "doc_id long, text string, lang string, source string, row string"
#: Null, empty, blank, very long and repeated texts; the extra column has a name that operators use themselves.
ODD = [
    (1, None, "en", None, "x"),
    (2, "", None, "a", None),
    (3, " \n\t ", "en", "a", "x"),
    (4, "word " * 60_000, "en", "b", "x"),
    (5, "same text twice", "en", "b", "x"),
    (5, "same text twice", "en", "b", "x"),
    (None, "no id here", "en", "b", "x"),
    (6, "12 !? 34", None, None, "x"),
]


def _docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def _text(random_, n, words="abcdefghijklmnopqrstuvwxyz"):
    return " ".join("".join(random_.choices(words, k=3)) for _ in range(n))


def _words(text, pattern):
    return re.findall(pattern, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_local_and_table_components_agree(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(7, 7)] + [(i, i + 1) for i in range(400, 440)]
    low = local_components(441, *np.array(links).T)
    got = {r["node"]: r["component"] for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: low[n] for a, b in links if a != b for n in (a, b)}
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


def test_matches_equal_brute_force(spark):
    rng = random.Random(2)
    items = [(i, _text(rng, n)) for i, n in enumerate([30, 12, 10, 4, 1])] + [(5, None), (6, "..."), (None, _text(rng, 11))]
    rows = [(i, _text(rng, 40) + ", " + " ".join((items[i % 5][1]).split()[i % 7 :]).upper() + ". " + _text(rng, 5), "en", "a", "x") for i in range(60)]
    rows += [(i + 100, *r[1:]) if r[0] else r for i, r in enumerate(ODD)]
    wanted = {}
    for name, text in items:
        words = _words(text, "[0-9a-z]+")
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if words else 0):
            wanted.setdefault(tuple(words[i : i + n]), set()).add(name)
    want = []
    for row in rows:
        words, hit, names = _words(row[1], "[0-9a-z]+"), set(), set()
        for n in {len(w) for w in wanted}:
            for i in range(len(words) - n + 1):
                if found := wanted.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    names |= found
        want.append((row[0], len(words), len(hit), sorted(str(x) for x in names if x is not None)))
    table = spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 50):  # in one block, and in several
        found = decontaminate.find_matches(_docs(spark, rows), table, block_bytes=size)
        got = found.select("row.doc_id", "n_words", decontaminate.matched_words(F.col("matches")), "matches.item").collect()
        assert sorted(((a, b, c, sorted({x for x in d if x})) for a, b, c, d in got), key=str) == sorted(want, key=str)
    kept = decontaminate.drop_contaminated(_docs(spark, rows), table)
    assert kept.columns == _docs(spark, rows).columns and kept.count() == sum(not w[2] for w in want)


def test_similar_texts_equal_brute_force(spark):
    rng = random.Random(3)
    base = [_text(rng, n).split() for n in (80, 40, 12, 6, 3)]
    passage = _text(rng, 60)
    rows = []
    for i in range(150):
        words = list(base[i % 5])
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = _text(rng, 1)
        rows.append((i + 10, " ".join(words), "en", "a", "x"))
    rows += [(200 + i, passage + " " + _text(rng, 30), "en", "a", "x") for i in range(20)] + ODD
    sets = []
    for row in rows:
        words = _words(row[1], r"[^\x20\x09-\x0D]+")
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 75 * len(a | b)]
    low = local_components(len(rows), *np.array(links).T)
    names = {}
    for i, c in enumerate(low):
        if rows[i][0] is not None:
            names[c] = min(rows[i][0], names.get(c, rows[i][0]))
    want = [(r[0], len(s), names.get(c)) for r, s, c in zip(rows, sets, low, strict=True)]
    got = [tuple(r) for r in jaccard.similar_texts(_docs(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    kept = jaccard.one_of_each(_docs(spark, rows))
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(str(names.get(c)) for c in set(low))


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    first, second, third = (_text(random.Random(i), 40) for i in range(3))
    texts = [(1, first), (2, first), (2, second), (2, second), (None, third), (None, third + " end"), (None, None), (None, None)]
    kept = jaccard.one_of_each(_docs(spark, [(*r, "en", "a", "x") for r in texts])).collect()
    ids = sorted(((r["doc_id"], (r["text"] or "")[:20]) for r in kept), key=str)
    assert ids == sorted([(1, first[:20]), (2, second[:20]), (None, third[:20]), (None, ""), (None, "")], key=str)


def test_common_lines_equal_reference_sql(spark):
    import duckdb

    rng = random.Random(4)
    rows = [(i, "\n".join(rng.choice(["  Shared É line ", "shared É LINE", "", "Rare", f"own {i}", "\x0bTab\t"]) for _ in range(i % 90)), "en", "a", "x") for i in range(40)]
    rows += [(100 + i, *r[1:]) for i, r in enumerate(ODD)]
    found = lines.common_lines(_docs(spark, rows))
    text = F.coalesce("row.text", F.lit(""))
    got = found.select("row.doc_id", F.size(lines.split_lines(text)), lines.dropped_lines(F.col("drops")), F.sha2(lines.kept_text(text, F.col("drops")), 256))
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", [r[:2] for r in rows])
    assert sorted(map(tuple, got.collect())) == sorted(con.execute(lines.COMMON_LINES_SQL).fetchall())


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(5)
    rows = [(i, _text(rng, rng.randrange(1, 200)), "en", rng.choice(["a", "b", "b", "b", "ä", None]), "x") for i in range(300)] + ODD
    got = mixing.mix(_docs(spark, rows), block_words=60).collect()
    assert len(got) == len(rows) and all(r["taken"] <= 2 * r["size"] for r in got)
    by = {}
    for r in got:
        by.setdefault(r["row"]["source"], []).append(r)
        assert sum(p["words"] for p in r["pieces"] or []) == r["taken"]
    for found in by.values():
        assert sum(r["size"] for r in found) == found[0]["source_size"]
        assert abs(sum(r["taken"] for r in found) - found[0]["target"]) <= 1
    total = sum(r["size"] for r in got)
    assert sum(f[0]["target"] for f in by.values()) == pytest.approx(1.5 * total)
    again = mixing.mix(_docs(spark, rows), block_words=60).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_mixed_texts_are_the_planned_words(spark):
    rng = random.Random(10)
    rows = [(i + 10, f" {_text(rng, rng.randrange(1, 200))}\n é ", "en", rng.choice("abb"), "x") for i in range(200)] + ODD
    docs = _docs(spark, rows)
    got = mixing.mixed_texts(docs, block_words=60).collect()
    assert [(r["slot"], r["start"]) for r in got] == sorted({(r["slot"], r["start"]) for r in got})
    count = lambda text: len(_words(text, mixing.WORD))
    taken, slots = {}, {}
    for r in got:
        key = (r["row"]["doc_id"], r["row"]["source"])
        taken[key] = taken.get(key, 0) + count(r["row"]["text"])
        # The pieces of a slot follow each other without gaps and come from one source.
        source, words = slots.get(r["slot"], (r["row"]["source"], 0))
        assert (source, words) == (r["row"]["source"], r["start"])
        slots[r["slot"]] = source, words + count(r["row"]["text"])
    plan = {}
    for r in mixing.mix(docs, block_words=60).where("taken > 0").collect():
        key = (r["row"]["doc_id"], r["row"]["source"])
        plan[key] = plan.get(key, 0) + r["taken"]
    assert taken == plan
    # All blocks have one length, but for the last of each source.
    assert sorted(n for _, n in slots.values())[3:] == [60] * (len(slots) - 3) and len({s for s, _ in slots.values()}) == 3
    texts = {r[0]: r[1] for r in rows}
    assert all(r["row"]["text"] in texts[r["row"]["doc_id"]] and r["row"]["row"] == "x" for r in got if r["row"]["doc_id"])


@pytest.mark.parametrize("fit, label", [(quality.fit_quality, "quality"), (toxicity.fit_toxicity, "toxic")])
def test_classifier_is_right_on_held_out_texts(spark, fit, label):
    rng = random.Random(6)
    rows = [(i, _text(rng, 60) + (" badword " if i % 3 else " fine ") + _text(rng, 9), "en", "a", "x") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (3, None)], f"doc_id long, {label} int")
    model = fit(_docs(spark, rows), labels)
    got = _docs(spark, rows[400:] + ODD).select("doc_id", score(model, "text")).collect()
    assert sum((s > 0.5) == (i % 3 > 0) for i, s in got[:200]) >= 190
    assert all(0 <= s <= 1 for _, s in got)
    assert score_of_nothing(spark, fit, label) == 0.5


def score_of_nothing(spark, fit, label):
    model = fit(_docs(spark, []), spark.createDataFrame([], f"doc_id long, {label} int"))
    return _docs(spark, ODD[:1]).select(score(model, "text")).first()[0]


def test_word_chances_sum_over_all_segmentations():
    import pyarrow as pa

    from gamelake.llm.words import LETTERS, split_words

    pieces = ["a", "b", "ab", "ba", "aba"]
    hashes = split_words(pa.array(pieces), LETTERS).hash
    order = np.argsort(hashes)
    chances = np.array([0.3, 0.2, 0.25, 0.15, 0.1])

    def brute(word):
        return sum(c * brute(word[len(p) :]) for p, c in zip(pieces, chances, strict=True) if word.startswith(p)) if word else 1.0

    model = language.LanguageModel(["x"], hashes[order], chances[order][:, None])
    words = split_words(pa.array(["abab", "b", "babaab"]), LETTERS)
    start, length, which, _ = language.distinct_words(words)
    got = language.log_chances(words, start, length, model)[which, 0]
    assert np.exp(got) == pytest.approx([brute("abab"), brute("b"), brute("babaab")])


def test_languages_of_held_out_texts(spark):
    rng = random.Random(7)
    sounds = {"one": "abcdeé", "two": "vwxyzß"}
    rows = [(i, _text(rng, 30, sounds[k]), k, "a", "x") for i in range(200) for k in sounds]
    model = language.fit_languages(_docs(spark, rows[:200]))
    got = _docs(spark, rows[200:] + ODD).select("lang", "text", language.identify(model, "text").alias("found")).collect()
    assert all(r["found"]["lang"] == r["lang"] for r in got[:200])
    assert all((r["found"]["lang"] == "und") == (not re.search("[^\\W\\d_]", r["text"] or "")) for r in got)
    nothing = language.fit_languages(_docs(spark, []))
    assert _docs(spark, ODD).select(language.identify(nothing, "text")["lang"].alias("l")).distinct().collect() == [("und",)]


def test_links_between_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 16))
    x = centres[rng.integers(0, 40, 1500)] + rng.normal(size=(1500, 16)) * rng.choice([0.02, 0.1, 1.0], (1500, 1))
    x[1400:] = x[0]
    label = rng.integers(0, 3, 1500)
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, label, strict=True))]
    bad = [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, [None] * 16, 1), (2004, x[0].tolist(), None), (2005, [], 1)]
    got = vectors.link_vectors(spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, label int")).collect()
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    link = (units @ units.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(link, False)
    low = local_components(1500, *np.nonzero(link))
    found = {r["row"]["vec_id"]: (r["n_links"], r["component_id"]) for r in got}
    assert all(found[i] == (0, i) for i in range(2000, 2006))
    right = [found[i] == (link[i].sum(), low[i]) for i in range(1500)]
    assert np.mean(right) >= 0.98


def test_main_text_leaves_out_everything_around_it():
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body class="has-sidebar">
    <header>Site</header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies on this page.</div>
    <article><header><h1>A &amp; B</h1></header><p>First   paragraph with <b>bold
    text</b> in it, long enough to count.<p>Short.</p><form><input>Sign up</form><div class="ad">Buy this now.</div>
    <p>Last &eacute;.</article><aside>Other stories</aside><section id="comments"><p>A reader wrote a long comment here.</section>
    <footer>&copy; us</footer></body>"""
    assert maintext.main_text(page) == "A & B\nFirst paragraph with bold text in it, long enough to count.\nShort.\nLast é."
    assert maintext.main_text(None) == maintext.main_text("") == maintext.main_text("<nav>x</nav>") == ""
    assert maintext.main_text("just text") == "just text"


def test_main_text_keeps_short_and_uneven_parts_of_an_article():
    items = "<ul><li>One</li><li>Two</li><li>Three</li></ul>"
    table = "<table><tr><td>Size</td></tr><tr><td>Weight</td></tr></table>"
    prose = "".join(f"<p>{'word ' * 80}{i}</p>" for i in range(8))
    sections = "".join(f"<section><h2>Part {n}</h2><p>{'some ' * n}</p></section>" for n in (20, 30, 4000))
    for body in (f"<h1>Title</h1>{table}{prose}{items}", sections):
        want = [re.sub("<[^>]*>", "", x).strip() for x in re.split("</(?:h1|h2|p|li|td)>", body)]
        want = "\n".join(x for x in want if x)
        menu = "<div><a href=/>Home</a></div><div><a href=/>About</a></div>"
        for start, end in (("<article>", "</article>"), ("<main>", "</main>"), ("<div>", "</div>")):
            assert maintext.main_text(f"<body>{menu}{start}{body}{end}{menu}</body>") == want


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>T</title><meta charset=utf-8><body>{}</body></html>",
        "<head><title>T</title>{}",
        "<body><form id=aspnetForm><input type=hidden><label>Search</label><select><option>All</select>{}<button>Send</button></form></body>",
        "<body><a href=#text>Skip to content</a><div class='layout has-sidebar'>{}<div class=sidebar>Links</div></div></body>",
        "<body><div class=page>{}</div><div class=comments><article>A reader's view.</article><article>Another one.</article></div></body>",
    ],
)
@pytest.mark.parametrize("element", ["article", "main", "div"])
def test_main_text_finds_articles_inside_other_elements(page, element):
    text = ["Title", "A paragraph of the article. " * 9 + "End.", "Short."]
    article = f"<{element}><h1>{text[0]}</h1><p>{text[1]}</p><p>{text[2]}</p></{element}>"
    assert maintext.main_text(page.format(article)) == "\n".join(text)


def test_main_text_tells_marked_layout_from_marked_parts():
    page = """<body><a href=#text>Skip to content</a><div class="sidebar layout"><article><p>The article itself, with some words.
    <div class=ad>Buy this.</div></article><div class=comments><article>A reader's view.</article></div></div></body>"""
    assert maintext.main_text(page) == "The article itself, with some words."


def test_archives_return_what_was_written_and_survive_damage(spark, scratch_dir):
    rng = random.Random(9)
    pages = [(i, f"http://a/{i} x\n", _text(rng, 400)) for i in range(30)] + [(40, None, None), (41, "u", ""), (None, "u", "no id")]
    pages += [(50 + i, "u", pages[3][2]) for i in range(3)] + [(60, "u", "short é"), (61, "u", "short é")]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{scratch_dir}/arc")
    rows = warc.read_archives(files).orderBy("offset").collect()
    assert len(rows) == len(pages) and all(r["record_type"] != "gap" for r in rows)
    texts = {r["record_id"]: r["payload"] for r in rows if r["record_type"] == "response"}
    assert all(texts[str(i)].decode() == (h or "") for i, _, h in pages if i is not None and not 50 <= i < 60)
    assert {(r["record_id"], r["refers_to"], r["payload_bytes"]) for r in rows if r["record_type"] == "revisit"} == {(str(i), "3", len(pages[3][2])) for i in (50, 51, 52)}
    # Deliberate damage: one record overwritten in the middle, the last one cut, a plain record appended.
    path = files.first()["path"]
    data = bytearray(open(path, "rb").read())
    hurt = rows[5]
    data[hurt["offset"] + 60 : hurt["offset"] + 90] = bytes(30)
    plain = warc.record_bytes("99", "u", "plain text", None)
    cut = data[: rows[-1]["offset"] + 40] + plain
    with open(f"{scratch_dir}/hurt.warc.gz", "wb") as out:
        out.write(cut)
    again = warc.read_archives(spark.createDataFrame([(f"{scratch_dir}/hurt.warc.gz",)], "path string")).orderBy("offset").collect()
    gaps = [(r["offset"], r["length"]) for r in again if r["record_type"] == "gap"]
    assert gaps == [(hurt["offset"], hurt["length"]), (rows[-1]["offset"], 40)]
    assert [r["record_id"] for r in again if r["record_type"] != "gap"] == [r["record_id"] for r in rows[:-1] if r is not hurt] + ["99"]


@pytest.mark.parametrize("job", ["quality_scores", "toxicity_scores", "languages", "line_dedup", "benchmark_matches", "source_mix", "text_groups", "similar_vectors", "page_texts", "archive_roundtrip"])
def test_jobs_return_a_row_for_each_row_of_odd_and_empty_tables(spark, odd, scratch_dir, job):
    table = {"similar_vectors": "embeddings", "page_texts": "pages", "archive_roundtrip": "pages"}.get(job, "documents")
    assert getattr(queries, job)(spark, odd).count() == queries.read(spark, odd, table).count()
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        queries.read(spark, odd, name).limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert getattr(queries, job)(spark, scratch_dir).count() == 0


def test_archives_are_read_by_many_tasks(spark, scratch_dir):
    page = warc.record_bytes("1", "u", "text", None)
    paths = []
    for i in range(40):
        paths.append((f"{scratch_dir}/{i}.warc",))
        with open(paths[-1][0], "wb") as out:
            out.write(page)
    read = warc.read_archives(spark.createDataFrame(paths, "path string"))
    tasks = read.select(F.spark_partition_id().alias("task")).distinct().count()
    assert read.count() == 40 and tasks >= 20


def test_archive_in_one_member_keeps_its_records(spark, scratch_dir):
    import gzip

    records = [warc.record_bytes(str(i), "u", f"page {i}", None) for i in range(4)]
    # Deliberate damage inside the third record.
    records[2] = records[2].replace(b"page", b"gape")
    with open(f"{scratch_dir}/whole.warc.gz", "wb") as out:
        out.write(gzip.compress(b"".join(records)))
    found = warc.read_archives(spark.createDataFrame([(f"{scratch_dir}/whole.warc.gz",)], "path string")).collect()
    assert [r["record_id"] or r["record_type"] for r in found] == ["0", "1", "gap", "3"]


def test_pages_may_have_columns_with_any_name(spark, scratch_dir):
    pages = spark.createDataFrame([(i, "u", "x" * 200, 7, "d", 1) for i in range(3)], "page_id long, url string, html string, first int, digest string, n int")
    found = warc.read_archives(warc.write_archives(pages, f"{scratch_dir}/arc"))
    assert sorted((r["record_type"], r["refers_to"]) for r in found.collect())[1:] == [("revisit", "0")] * 2


def test_quoting_texts_of_all_sizes_link_as_brute_force_says(spark):
    # Texts that begin alike and grow step by step: only near sizes are similar.
    words = [f"w{i}" for i in range(3000)]
    sizes = [int(20 * 1.1**i) for i in range(50)] + [400, 401, 2900]
    rows = [(i, " ".join(words[:n]), "en", "a", "x") for i, n in enumerate(sizes)]
    got = {r["id"]: r["component"] for r in jaccard.similar_texts(_docs(spark, rows)).collect()}
    sets = [set(range(n - 4)) for n in sizes]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 75 * len(a | b)]
    low = local_components(len(rows), *np.array(links).T)
    assert got == dict(enumerate(low))
    apart = [r for r in rows if r[0] % 7 == 0]
    assert {r["component"] for r in jaccard.similar_texts(_docs(spark, apart)).collect()} == {r[0] for r in apart}


def test_chain_of_unlike_sets_meets_only_its_neighbours(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 64)
    n, many = 300, 40
    # Each set shares a member with the next one; forty others share one member among them and one with the chain.
    rows = [(i, 100, [i, i + 1]) for i in range(n)] + [(n + i, 100, [-1, i]) for i in range(many)]
    # Sizes too far apart for a link.
    rows += [(n + many, 1000, [n])]
    placed = jaccard.gathered(spark.createDataFrame(rows, "node long, size long, prefix array<long>")).collect()
    clusters = {}
    for node, cluster in placed:
        clusters.setdefault(cluster, set()).add(node)
    together = {(a, b) for c in clusters.values() for a in c for b in c if a < b}
    assert {(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and a[1] == b[1] and set(a[2]) & set(b[2])} == together


@pytest.mark.parametrize("few", [1, 8])
def test_large_clusters_of_similar_texts_lose_no_link(spark, monkeypatch, few):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 8)
    monkeypatch.setattr(jaccard, "FEW", few)
    rng = random.Random(few)
    words = _text(rng, 1500).split()
    # Windows over one long text: neighbours are similar, if they are near enough.
    starts = np.cumsum([rng.choice([0, 3, 9, 16, 30]) for _ in range(80)])
    rows = [(i + 1, " ".join(words[s : s + 60 + i % 7]), "en", "a", "x") for i, s in enumerate(starts)]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (r[1].split() for r in rows)]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 75 * len(a | b)]
    want = {rows[i][0]: rows[c][0] for i, c in enumerate(local_components(len(rows), *np.array(links).T))}
    assert 1 < len(set(want.values())) < len(rows)
    assert {r["id"]: r["component"] for r in jaccard.similar_texts(_docs(spark, rows)).collect()} == want
