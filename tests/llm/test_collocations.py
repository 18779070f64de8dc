"""Collocations against a plain count of all phrases."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from credit_engine.llm import collocations as cl


def plain(rows, most_words=3, least=10, top=2000):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        of = counts.setdefault(lang, Counter())
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            of.update(tuple(words[i : i + n]) for n in range(1, most_words + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, of in counts.items():
        candidates = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        held = Counter()
        for p, a in candidates.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    held[p[i : i + n]] = max(held[p[i : i + n]], a)
        found = []
        for p, a in candidates.items():
            if p in held and 100 * held[p] >= 50 * a:
                continue
            score, _, l, r = min((1_000_000 * a * a // (of[p[:k]] * of[p[k:]]), k, of[p[:k]], of[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("full, burst, chunk", [(None, None, None), (500, 3, 2000)])
def test_same_as_plain_count(spark, data_dir, odd_docs, monkeypatch, full, burst, chunk):
    """Also with tries and chunks so small that they burst and spill all the time."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("text", "lang").union(odd_docs.select("text", "doc"))
    long = "Long tale, no end; long tale. " * 200_000
    docs = docs.union(spark.createDataFrame([(long, "xx"), ("a b " * 30, None)], "text string, lang string"))
    if full:
        docs = docs.where(F.length("text") < 100_000).limit(300)
        counts = cl._counts

        def small(*args):
            run = counts(*args)

            def limited(batches):
                usual = cl.FULL, cl.BURST, cl.CHUNK
                cl.FULL, cl.BURST, cl.CHUNK = full, burst, chunk
                yield from run(batches)
                cl.FULL, cl.BURST, cl.CHUNK = usual

            return limited

        monkeypatch.setattr(cl, "_counts", small)
    rows = [tuple(r) for r in docs.collect()]
    got = sorted(tuple(r) for r in cl.collocations(docs).collect())
    assert got == plain(rows)
    assert len(got) > 100


def test_large_counts_are_exact(spark):
    """Counts made up for the test, whose products don't fit into 64 bits."""
    big = 3_000_000_019
    rows = spark.createDataFrame([(big - 2, big, big)], "a long, l long, r long")
    assert rows.select(cl.millionths()).first()[0] == 1_000_000 * (big - 2) ** 2 // big**2


def test_no_documents(spark, odd_docs):
    assert cl.collocations(odd_docs.limit(0), lang="doc").count() == 0
