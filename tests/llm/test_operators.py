"""The corpus operators against plain versions written without Spark."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from credit_engine.llm import fixity, grading, jobs, language, leakage, licences, packing, repeats, rules, similarity, wrappers

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sample(spark, folder, odd_docs):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", "text").union(odd_docs.select(F.col("doc_id") + 1_000_000, "text"))


def test_repeats_agree_with_all_substrings(spark, small_dir, odd_docs):
    docs = sample(spark, small_dir, odd_docs)
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    starts = Counter(t[i : i + 400] for _, t in rows for i in range(len(t) - 399))
    want = Counter()
    for doc_id, t in rows:
        gone = bytearray(len(t))
        for i in range(len(t) - 399):
            if starts[t[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(t, gone) if not g)
        want[doc_id, len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()] += 1
    got = repeats.remove_repeats(docs, with_text=False).select("doc.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert Counter(map(tuple, got)) == want


def _set(text, n):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))) if words else frozenset()


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_groups_agree_with_all_pairs(spark, data_dir, odd_docs, words, percent):
    docs = sample(spark, data_dir, odd_docs)
    rows = [(r.doc_id, _set(r.text, words)) for r in docs.collect()]
    leader = list(range(len(rows)))

    def top(i):
        while leader[i] != i:
            i = leader[i]
        return i

    for i, (_, a) in enumerate(rows):
        for j in range(i):
            b = rows[j][1]
            if a and b and min(len(a), len(b)) * 100 >= percent * max(len(a), len(b)):
                both = len(a & b)
                if 100 * both >= percent * (len(a) + len(b) - both):
                    leader[top(i)] = top(j)
    least = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        least[top(i)].append(doc_id)
    want = Counter((d, len(s), min((x for x in least[top(i)] if x is not None), default=None)) for i, (d, s) in enumerate(rows))
    got = similarity.group_similar(docs, words=words, percent=percent).select("id", "n_shingles", "group_id").collect()
    assert Counter(map(tuple, got)) == want


def test_block_hashes_are_matched_in_parts():
    rng = np.random.default_rng(1)
    texts = [" ".join(map(str, rng.integers(0, 10**6, n))) for n in (40, 400, 4000)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    parts = []
    for part in range(similarity.HASH_PARTS):
        (found,) = similarity._signatures(5, 80, part)(iter([batch]))
        parts.append(set(zip(*(found.column(c).to_pylist() for c in ("block", "node")))))
    every = set.union(*parts)
    assert sum(map(len, parts)) == len(every) and max(map(len, parts)) < 0.6 * len(every)
    sets = [similarity.shingles(similarity.word_hashes(np.frombuffer(text.encode(), np.uint8)), 5) for text in texts]
    wanted = [np.concatenate(similarity._block_hashes(s, *of)) for s in sets for of in similarity.blocks_by_size(len(s), 80)]
    assert {block for block, _ in every} == set(np.concatenate(wanted).view(np.int64).tolist())


def test_rule_counts(spark, small_dir, odd_docs):
    docs = sample(spark, small_dir, odd_docs)
    want = Counter()
    for r in docs.collect():
        text = r.text or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        hit = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 50 or 100 * len(hit) > 50 * len(words)
        want[r.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit), failed] += 1
    got = rules.clean_lines(docs).select("doc.doc_id", "rules.n_words", "rules.word_chars", "rules.n_symbols", "rules.n_dup_lines", "rules.n_repeat_words", "rules.base_failed").collect()
    assert Counter(map(tuple, got)) == want


def test_line_rules_remove_furniture_and_keep_prose(spark):
    prose = "\n".join(f"Line {i} has word{i} and thing{i * 7} in it." for i in range(20))
    docs = spark.createDataFrame([(1, prose + "\nHome | News | Contact | About\nWe use cookies to improve this site."), (2, "\n".join(f"Item {i}" for i in range(60)))], "doc_id long, text string")
    got = {r.doc.doc_id: r.rules for r in rules.clean_lines(docs).collect()}
    assert got[1].kept and got[1].cleaned == prose
    assert not got[2].kept


def test_sentences_in_other_scripts_stay(spark):
    lines = ["वह घर{} गया।", "هل أنت{} بخير؟", "وہ گھر{} گیا۔", "ሰላም{} ነው።", "他走{}了。"] * 12
    text = "\n".join(line.format(i) for i, line in enumerate(lines))
    (found,) = rules.clean_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert found.rules.kept and found.rules.cleaned == text


def test_lines_that_only_mention_a_notice_stay(spark):
    story = " ".join(f"word{i}" for i in range(60))
    stay = [
        f"{story} and the privacy policy of the firm, {story[:100]}.", "Il a dit « oui » puis « non » avant de partir.", "Er sagte »ja« und dann »nein« zu ihm.",
        "La col·lecció de novel·les és a la sala.", f"{story} | a | b.",
    ]
    go = ["All rights reserved.", "© 2020 Some Site. All rights reserved.", "Privacy policy and terms of service.", "Please enable JavaScript to view this page.", "Home » News » Sport.", "Home · News · Contact.", "Sign up for our newsletter."]
    got = rules.clean_lines(spark.createDataFrame([(1, "\n".join(stay + go)), (2, stay[0])], "doc_id long, text string")).collect()
    found = {r.doc.doc_id: r.rules for r in got}
    assert found[1].cleaned.split("\n") == stay
    assert found[2].kept and found[2].cleaned == stay[0]


def test_packing_is_an_exact_round_trip(spark, small_dir, odd_docs):
    docs = sample(spark, small_dir, odd_docs)
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    tokenizer.encode_special_tokens = True
    ids = defaultdict(list)
    for r in docs.collect():
        ids[r.doc_id].append(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1])
    pieces = packing.pack(docs, jobs.tokenizer_path()).collect()
    assert sum(p.length for p in pieces) == sum(len(x) for xs in ids.values() for x in xs)
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
        parts = [x[p.start : p.start + p.length] for x in ids[p.id] if len(x) == p.doc_tokens]
        assert p.ids_crc32 in {zlib.crc32(b"".join(i.to_bytes(4, "little") for i in x)) for x in parts}
    for number, inside in sequences.items():
        at = 0
        for p in sorted(inside, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == 2048 or number == max(sequences)


def test_ids_from_remembered_words_equal_those_of_whole_texts(spark, data_dir, odd_docs):
    """Odd white space, marks that join letters and strings of special tokens are made up for the test."""
    tokenizer = packing._tokenizer(jobs.tokenizer_path())
    texts = [r.text or "" for r in sample(spark, data_dir, odd_docs).collect()]
    texts += ["a\x1cb \x85 c\u2003d\r\ne", "e \u0301 e\u0301x \u0301", "ΟΔΟΣ ΣΑΣ.", "it's 'S  x' s", "<|endoftext|> <| endoftext|>", "한국 어 \u1112\u1161\u11ab", "x" * 500 + " " + "y" * 70]
    words = packing.WordIds(tokenizer, most=1000)
    for text in texts:
        assert words.of(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_hilbert_curve_moves_one_step_at_a_time():

    places = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_keys(places, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(places[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_languages_of_held_out_documents(spark, data_dir):
    found = jobs.document_languages(spark, data_dir).join(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out and lang is not null and lang_pred != 'und'").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_languages_of_odd_rows(spark, odd_docs):
    models = language.train(odd_docs, lang="doc")
    got = {r.doc.doc_id: r for r in language.identify(odd_docs, models).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 7)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language.identify(odd_docs, language.train(odd_docs.limit(0), lang="doc"))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_each_string_keeps_its_own_count():
    text = "".join(chr(0x4E00 + i * i * 7919 % 20011) for i in range(6000))
    padded = "   " + text
    assert len(set(language.strings_of(text)[0].tolist())) == len({padded[i : i + 4] for i in range(len(text))})


def test_copies_of_a_page_are_no_wrapper(spark):
    page = "<div><h1>Title</h1><p>Only story</p></div>"
    other = "<section><p>Other layout {}</p></section>"
    rows = [(i, f"http://copies/{i}", page) for i in range(4)] + [(10 + i, f"http://mixed/{i}", page if i < 4 else other.format(i)) for i in range(8)]
    got = {r.page.page_id: r.text for r in wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "Title\nOnly story" for i in (0, 1, 2, 3, 10, 11, 12, 13)} | {10 + i: f"Other layout {i}" for i in range(4, 8)}


def test_notices_repeated_inside_articles_are_left_out(spark):
    page = "<article><h1>Title {0}</h1><p>Story {0}</p><p>Read us every day</p><p>More {0}</p></article><p>Outside {0}</p>"
    rows = [(i, f"http://a/{i}", page.format(i)) for i in range(4)]
    got = {r.page.page_id: r.text for r in wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\nStory {i}\nMore {i}" for i in range(4)}


def test_page_text(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></ul></nav>
    <div class="ad">Buy!</div><article><h1>A &amp; B</h1><p><b>One<br><p>Two
      lines</p><form>Name <input></form><aside>Side</aside></article><div id="comments"><p>First!</p></div><footer>&copy; x</footer>"""
    plain = "<div><p>Site name</p></div><div class=body><p>Story {}</p></div>"
    rows = [(0, "http://a/1", page), (1, "http://a/2", None), (2, None, ""), (3, "http://a/4", "<p>")] + [(10 + i, f"http://b/{i}", plain.format(i)) for i in range(4)]
    got = {r.page.page_id: r.text for r in wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "A & B\nOne\nTwo lines", 1: "", 2: "", 3: "", **{10 + i: f"Story {i}" for i in range(4)}}


def test_audit_finds_exactly_the_damage(spark, small_dir):
    records = fixity.archive_records(spark.read.parquet(f"{small_dir}/pages.parquet"), per_file=50).cache()
    rows = sorted((r.file, r.offset) for r in records.collect())
    lost, changed = rows[3], rows[-1]
    here = lambda place: (F.col("file") == place[0]) & (F.col("offset") == place[1])
    copy = records.where(~here(lost)).withColumn("record", F.when(here(changed), "broken").otherwise(F.col("record")))
    assert {tuple(r) for r in fixity.audit(records, copy).collect()} == {(*lost, "missing"), (*changed, "changed")}
    assert {tuple(r) for r in fixity.audit(copy, records).collect()} == {(*lost, "added"), (*changed, "changed")}
    assert fixity.audit(records, records).count() == 0
    records.unpersist()


def test_licences(spark, odd_docs):
    rows = [(1, "Text.\nReleased under the MIT license.\nMore."), (2, "licensed under the apache licence, version 2.0"), (3, "The MIT campus."), (4, None)]
    got = {(r.id, r.licence) for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), dice=0.7).collect()}
    assert got == {(1, "MIT"), (2, "Apache-2.0")} or got == {(1, "MIT")}
    assert licences.find_licences(odd_docs).count() == 0


def test_licence_texts_and_notices_inside_long_lines(spark):
    story = " ".join(f"word{i * 7919 % 997}" for i in range(400))
    full = {name: text for name, text in licences.all_templates() if len(text) > 600}
    # Made up for the test: a licence text of several paragraphs between stories, and a notice within one long line.
    rows = [(name, f"{story}\n{text.replace('<year>', '2020')}\n{story}") for name, text in full.items()]
    rows += [("one line", f"{story} Released under the MIT License. {story}"), ("two", f"Released under the MIT License.\n{story} Released under the MIT License. {story}"), ("none", story)]
    got = {(r.id, r.licence): r.n_passages for r in licences.find_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0"} <= set(full)
    assert all((name, name) in got for name in full)
    assert {k: n for k, n in got.items() if k[0] not in full} == {("one line", "MIT"): 1, ("two", "MIT"): 2}


def test_grades_of_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    rated = docs.join(labels.dropDuplicates(["doc_id"]), "doc_id").select("doc_id", "text", F.when(F.col("toxic") == 1, 0).otherwise(1 + F.col("quality")).alias("grade"))
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    found = grading.grade(rated.where(held), grading.fit_grades(rated.where(~held))).select("doc.grade", "selected", "expected_grade").toPandas()
    means = found.groupby("grade")["expected_grade"].mean()
    assert means[2] > means[1]
    assert found[found.grade == 0].selected.mean() < found[found.grade == 2].selected.mean()
    assert found[found.grade == 2].selected.mean() > 0.95


def test_leaks_agree_with_a_plain_search(spark, data_dir, odd_docs):
    docs, items = sample(spark, data_dir, odd_docs), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    squeeze = lambda t: " ".join(WORD.findall((t or "").lower()))
    texts = {r.item_id: squeeze(r.text) for r in items.collect()}
    want = {(r.doc_id, i) for r in docs.collect() for i, t in texts.items() if t and t in squeeze(r.text)}
    got = {(r.doc.doc_id, i) for r in leakage.find_leaks(docs, items).collect() for i in r.item_ids}
    print(len(want), len(got), len(want - got))
    assert want and not want - got
    assert len(got) < 2 * len(want)


def test_every_document_shapes_the_latent_space(spark, monkeypatch):
    seen, latent_space = [], leakage.latent_space
    monkeypatch.setattr(leakage, "latent_space", lambda texts, weights: seen.append(texts.count()) or latent_space(texts, weights))
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("some words about "), F.col("id")).alias("text"))
    leakage.find_leaks(docs, spark.createDataFrame([(1, "a passage")], "item_id long, text string"))
    assert seen == [30_000]


def test_latent_product_equals_that_of_the_windows():
    draw = np.random.default_rng(5)
    texts = [draw.integers(0, leakage.FEATURES, n).astype(np.uint16) for n in (1, 20, 21, 40, 41, 60, 61, 333)]
    guess = draw.standard_normal((3, leakage.FEATURES)).astype(np.float32)
    got, want = np.zeros((2, 3, leakage.FEATURES))
    leakage._add_product(got, texts, guess)
    for text in texts:
        for at in range(0, max(len(text) - leakage.WINDOW + leakage.STEP, 1), leakage.STEP):
            window = text[at : at + leakage.WINDOW]
            np.add.at(want.T, window, guess[:, window].sum(axis=1))
    assert np.allclose(got, want, atol=1e-4)


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (repeats.remove_repeats(none), similarity.group_similar(none), rules.clean_lines(none), packing.pack(none, jobs.tokenizer_path()), licences.find_licences(none), leakage.find_leaks(none, items), grading.grade(none, grading.fit_grades(none.withColumn("grade", F.lit(1))))):
        assert found.count() == 0
    assert leakage.find_leaks(odd_docs, items).where(F.size("item_ids") > 0).count() == 0
    assert os.environ["TOKENIZER_DIR"]
