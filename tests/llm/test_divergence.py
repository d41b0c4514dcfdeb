"""The audit of sources against a plain version, on small made-up rows."""

from __future__ import annotations

import contextlib
import io
import re
from collections import Counter, defaultdict

import numpy as np

from tillroll.llm import divergence


def brute_force(rows, least, top):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in term.findall(text or "")]
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    found = set()
    for lang in documents:
        kept = [w for w, n in documents[lang].items() if n >= least]
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        shares = {}
        for name, c in [*groups.items(), (None, sum(groups.values(), Counter()))]:
            size = sum(c[w] for w in kept)
            shares[name] = {w: 1 + 1_000_000_000 * (c[w] + 5) // (size + 5 * len(kept)) for w in kept}
        for s, c in groups.items():
            pairs = [(t, sum(abs(shares[s][w] - shares[t][w]) for w in kept)) for t in groups if t != s]
            terms = [(w, shares[s][w] - shares[None][w]) for w in kept if c[w] and shares[s][w] > shares[None][w]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                items = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:limit]
                found |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(items)}
    return found


def test_audit_equals_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD_WORDS", 300)
    random = np.random.default_rng(8)
    words = "The of river,Stone Glass café Éa 漢字 x1y light-under a_b seven\x7fwagons \x85odd İi".split(" ")
    rows = [(f"l{i % 2}", f"s{i % 7 * (i % 3)}", " ".join(random.choice(words, i % 40))) for i in range(200)]
    rows += [(None, None, "the the"), ("l0", None, None), ("l0", "silent", "123 !"), ("rare", "a", "one"), ("rare", "b", None), ("rare", "", "One"), rows[5], rows[5]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, n int").repartition(4)
    found = divergence.audit_sources(docs, least_documents=20, top=4).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute_force(rows, 20, 4)
    assert divergence.audit_sources(docs.limit(0)).count() == 0


def test_terms_of_all_sources_are_gathered_in_one_shuffle(spark):
    docs = spark.createDataFrame([("en", "a", "one two"), ("en", "b", "two")], "lang string, source string, text string")
    gathered = divergence.count_terms(docs).filter("term is not null").groupBy("lang", "term").sum("n")
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        gathered.explain()
    assert plan.getvalue().count("Exchange") == 1
    assert {tuple(r) for r in gathered.collect()} == {("en", "one", 1), ("en", "two", 2)}
