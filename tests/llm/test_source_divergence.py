"""The source audit against a plain computation.  All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tractlens.llm import source_divergence as audit

COLUMNS = "doc_id long, text string, lang string, source string, term string"


def plain_audit(rows, top, min_documents):
    """The same report with plain loops and whole numbers of any size."""
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        words = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")
        words = ["".join(c.lower() if c < "\x80" else c for c in word) for word in words]
        groups[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    found = set()
    for (lang, source), own in groups.items():
        kept = sorted(t for t, n in documents[lang].items() if n >= min_documents)
        whole = sum((c for (l, _), c in groups.items() if l == lang), Counter())

        def share(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + audit.SCALE * (counts[t] + 1) // total for t in kept}

        p = share(own)
        others = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), item)
                  for (l, item), counts in groups.items() if l == lang and item != source
                  for q in [share(counts)]]
        q = share(whole)
        terms = [((p[t] - q[t]) ** 2 // q[t], t) for t in kept if own[t] and p[t] > q[t]]
        for part, items in (("pair", others), ("term", terms)):
            items.sort(key=lambda pair: (-pair[0], pair[1].encode()))
            found |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(items, 1)
                      if part == "pair" or rank <= top}
    return found


@pytest.mark.parametrize("top", [1, 5, 200])
def test_equals_the_plain_audit(spark, top):
    rng = random.Random(top)
    vocabulary = [f"{a}{b}" for a in ("ab", "Ab", "É", "é", "zz", "ﬀ", "😀") for b in "abcdefghij"]
    rows = []
    for i in range(240):
        lang, source = rng.choice(["en", "en", None, "fr"]), rng.choice(["web", "web", "web", "news", None, "forum"])
        start = {"web": 0, "news": 20}.get(source, 40)
        words = rng.choices(vocabulary[start:start + 30], k=rng.randrange(12))
        rows.append((i, rng.choice([" ", "-1 ", "\n"]).join(words), lang, source, "clash"))
    rows += [(1, None, "en", "silent", None), (None, "", "xx", "only", None), (2, "once", "yy", "a", None),
             (2, "once", "yy", "b", None), (3, "word " * 50_000 + "w" * 100_000, "fr", "long", None)]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    found = {tuple(row) for row in audit.audit_sources(docs, top=top).collect()}
    assert found == plain_audit(rows, top, audit.MIN_DOCUMENTS)


def test_skyband_keeps_what_few_dominate():
    rng = np.random.default_rng(1)
    frequent, rare = rng.integers(0, 40, 3000), rng.integers(0, 40, 3000)
    dominated = np.array([((frequent[:i] >= frequent[i]) & (rare[:i] <= rare[i])).sum() for i in range(3000)])
    assert audit.skyband(frequent, rare, 7).tolist() == np.flatnonzero(dominated < 7).tolist()


def test_shares_of_very_large_counts_are_exact():
    counts = np.array([0, 10**12, 4 * 10**14])
    total = 9 * 10**14 + 7
    assert audit.shares(counts, total).tolist() == [1 + audit.SCALE * (int(c) + 1) // total for c in counts]


def test_no_documents(spark):
    assert audit.audit_sources(spark.createDataFrame([], COLUMNS)).count() == 0
