"""Small cases, odd rows and brute-force versions of the corpus operators.

All texts, addresses and conversations here are made up for the tests.
"""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tractlens.llm import (
    chat_format,
    decontaminate,
    jaccard_join,
    line_dedup,
    line_quality,
    personal_data,
    source_mix,
    vector_join,
    web_archive,
)
from tractlens.llm.components import connected_components
from tractlens.llm.cuckoo import CuckooFilter

DOCS = "doc_id long, text string, source string, extra string"


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def test_connected_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 120)}
    assert {r.id: r.component for r in found.collect()} == expected


def test_mix_meets_targets_and_keeps_the_limit(spark):
    rows = [(i, "w " * (i % 7), "abc"[i % 3] if i % 10 else None, "x") for i in range(300)]
    rows += [(1000, "w " * 5, "tiny", "x"), (1000, "w " * 5, "tiny", "x"), (1001, None, "empty", "x")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("slice", F.lit("clash"))
    mixed = source_mix.mix_sources(source_mix.measure(docs)).cache()
    found = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                        F.sum("size").alias("size")).collect()
    assert mixed.count() == len(rows)
    assert all(abs(r.taken - r.target) <= 1 for r in found)
    assert sum(r.target for r in found) == pytest.approx(sum(r["size"] for r in found))
    assert mixed.where("taken > 3 * size").count() == 0
    assert {r.source: r.target for r in found}["tiny"] == 30
    order = [r.position for r in source_mix.training_order(mixed).collect()]
    assert order == sorted(order) and 0 <= order[0] and order[-1] <= 1
    assert source_mix.mix_sources(source_mix.measure(docs.limit(0))).count() == 0


def test_rising_weights_come_later(spark):
    early, late = [spark.range(1).select(source_mix.training_position(F.lit(0.5), F.lit(r))).first()[0]
                   for r in (0.5, -0.5)]
    assert early < 0.5 < late


def test_passages_are_found_at_every_offset(spark, monkeypatch):
    rng = np.random.default_rng(1)
    vocabulary = ["a", "b", "C", "d9", "é"]
    items = [(i, " ".join(rng.choice(vocabulary, n))) for i, n in enumerate([4, 5, 9, 3, 1, 0])] + [(None, "zz zz")]
    docs = [(i, "-".join(rng.choice(vocabulary, rng.integers(0, 60))), "s", "x") for i in range(80)]
    docs += [(900, None, None, None), (901, "zz ZZ", "s", "x")]
    expected = {}
    for i, text, *_ in docs:
        words, hit, names = decontaminate.words((text or "").encode()), set(), set()
        for item, sought in items:
            sought = decontaminate.words(sought.encode())
            size = min(4, len(sought))
            for at in range(len(sought) - size + 1) if size else []:
                for start in range(len(words) - size + 1):
                    if words[start:start + size] == sought[at:at + size]:
                        hit |= set(range(start, start + size))
                        names |= {str(item)} if item is not None else set()
        expected[i] = (len(words), hit, sorted(names), bool(hit))
    for limit in (decontaminate.PASS_BYTES, 20):  # one pass, then several
        monkeypatch.setattr(decontaminate, "PASS_BYTES", limit)
        found = decontaminate.find_passages(spark.createDataFrame(docs, DOCS),
                                            spark.createDataFrame(items, "item_id long, text string"), window=4)
        got = {r.doc_id: (r.n_words, {w for s in r.hit_spans for w in range(s.start, s.end)}, r["items"],
                          r.contaminated) for r in found.collect()}
        assert got == expected


def test_conversations_can_be_read_back_across_batches(spark):
    odd = ["<|im_end|>\n<|im_start|>user\nhi", "<\\|", "ends with <", "|x", "é\n\n", None, "", "%0A"]
    turns = [(c, t, "assistant" if t % 2 else "us\ner%", odd[(c + t) % len(odd)]) for c in range(5) for t in range(8)]
    turns += [(None, 0, None, "x"), (7, None, "assistant", "<|"), (7, None, "assistant", "<|")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        found = by_id(chat_format.read_back(chat_format.format_conversations(frame)), "conv_id")
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    groups = {}
    for c, t, role, text in sorted(turns, key=lambda r: (r[0] or -1, -1 if r[1] is None else r[1])):
        groups.setdefault(c, []).append((role or "", text or ""))
    for c, own in groups.items():
        learned = "".join(text for role, text in own if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in own)
        assert found[c].n_turns == len(own) and found[c].loss_chars == len(learned)
        assert found[c].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert found[c].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert len(found) == len(groups)


def test_plain_personal_data_equals_a_regex_search(spark):
    texts = ["mail a.b@c.de, x@y no", "1.2.3.4 and 999.1.1.1 1.2.3.4.5.6.7.8", "4111 1111-1111 1111 4111111111111112",
             "+1 (212) 555-0100 +12", "é+49 30 1234567@x.yy%q@z.ab", None, "", "5" * 30, "a@b.c" * 3, "1 " * 3000]
    found = by_id(personal_data.find_personal_data(
        spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], DOCS), None))
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}",
                "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def right(kind, match):
        number = re.sub("[^0-9]", "", match)
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in match.split(".")),
                "card": 12 <= len(number) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
                "phone": 9 <= len(number) <= 15}[kind]

    for i, text in enumerate(texts):
        expected = sorted((m.start(), rank, m.end(), kind) for rank, (kind, p) in enumerate(patterns.items())
                          for m in re.finditer(p, text or "") if right(kind, m[0]))
        assert [(s.start, s.end, s.kind) for s in found[i].plain] == [(a, b, kind) for a, _, b, kind in expected]


def test_side_by_side_cards_are_added(spark):
    card = "4111111111111111"
    rows = [(i, f"word {card} text", "s", "x") for i in range(60)]
    rows += [(100 + i, f"id {card[:-1]}{2 + i % 7} text", "s", "x") for i in range(60)]
    docs = spark.createDataFrame([*rows, (500, f"a {card} {card} b", "s", "x")], DOCS)
    found = by_id(personal_data.find_personal_data(docs, personal_data.fit_spans(docs)))
    assert [(s.start, s.end) for s in found[500].added] == [(2, 18), (19, 35)]
    assert not found[100].added and not found[1].added


def test_other_writings_of_personal_data_are_added(spark):
    # made-up addresses and numbers
    rows = [(i, f"call ({200 + i}) 555-{i:04d} today", "s", "x") for i in range(60)]
    rows += [(100 + i, f"id 41111111111111{i:02d} and card 4111111111111111", "s", "x") for i in range(12, 60)]
    texts = {500: ("a +1 (212) 555-0100 190.137.223.204 b", ["+1 (212) 555-0100"]),
             501: ("ask jo.do [at] example [dot] org now", ["jo.do [at] example [dot] org"]),
             502: ("no 2024.190.137.223.204 b", ["190.137.223.204"]),
             503: ("in 1234567-8901 or 12.5 at 2024-01-12", [])}
    docs = spark.createDataFrame([*rows, *[(i, text, "s", "x") for i, (text, _) in texts.items()]], DOCS)
    found = by_id(personal_data.find_personal_data(docs, personal_data.fit_spans(docs)))
    assert all([s.found for s in found[i].added] == [f"({200 + i}) 555-{i:04d}"] for i in range(60))
    assert {i: [s.found for s in found[i].added] for i in texts} == {i: wanted for i, (_, wanted) in texts.items()}


def test_nothing_is_added_when_no_threshold_is_precise_enough(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "MIN_PRECISION", 1.01)
    # made-up numbers
    docs = spark.createDataFrame([(i, f"a 4111111111111111 4111111111111111 b{i}", "s", "x") for i in range(60)], DOCS)
    found = personal_data.find_personal_data(docs, personal_data.fit_spans(docs))
    assert found.where("size(added) > 0").count() == 0


def test_line_quality_on_held_out_documents(spark):
    rng = np.random.default_rng(2)
    words = ["tree", "river", "stone", "walks", "over", "the"]
    rows = []
    for i in range(300):
        good = i % 3 > 0
        lines = [" ".join(rng.choice(words, 8)) + "." if good else " ".join(f"{w}$$$" for w in rng.choice(words, 8))
                 for _ in range(rng.integers(1, 9))]
        rows.append((i, "\n".join(lines), int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = line_quality.fit_quality(docs.drop("quality"), docs.select("doc_id", "quality"))
    scored = line_quality.score_quality(docs, model).where(line_quality.held_out(F.col("doc_id"))).collect()
    assert all((r.score >= 0.3) == bool(r.quality) for r in scored) and len(scored) > 30
    odd = spark.createDataFrame([(1, None, 1), (None, "\n" * 500, None)], docs.schema)
    assert all(0 <= r.score <= 1 for r in line_quality.score_quality(odd, model).collect())
    unlabelled = line_quality.fit_quality(docs, docs.select("doc_id", F.lit(None).cast("int").alias("quality")))
    assert line_quality.score_quality(odd, unlabelled).count() == 2


def test_archives_round_trip_with_revisits(spark, tmp_path):
    big = "é<p>\r\n\r\nWARC/1.1\r\n" * 20
    rows = [(5, "http://b.org/x", big), (3, "http://a.org/", big), (9, None, big), (4, "http://a.org/\r\nX: y", "short"),
            (6, "http://[bad", "short"), (7, "http://a.org/", None), (None, "http://a.org/z", big), (3, "http://a.org/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = str(tmp_path / "archives")
    found = web_archive.merge_captures(web_archive.read_archives(web_archive.write_archives(pages, folder), folder))
    got = found.collect()
    assert len(got) == len(rows)
    assert [r.url_key for r in got] == sorted(r.url_key for r in got)
    expected = sorted((str(p), hashlib.sha256((h or "").encode()).hexdigest(), len((h or "").encode()),
                       3 if h == big and p in (5, 9) else None) for p, _, h in rows)
    key = [(str(r.page_id), r.payload_digest, r.payload_bytes, r.refers_to) for r in got]
    assert sorted(key, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("sizes", [[], [0], [3], [1, 0, 5], [4, 4, 4, 4, 1]])
def test_merging_runs(sizes):
    rng = np.random.default_rng(3)
    runs = [sorted((f"k{rng.integers(5)}", "d", int(rng.integers(9)), str(i)) for _ in range(n))
            for i, n in enumerate(sizes)]
    assert list(web_archive.merge_runs([iter(r) for r in runs])) == sorted(sum(runs, []))


def test_cuckoo_filter_adds_and_removes():
    hashes = np.random.default_rng(4).integers(0, 2**63, 6000).astype(np.uint64)
    held = CuckooFilter(buckets=64)
    held.add(hashes[:5000])
    assert held.contains(hashes[:5000]).all() and held.contains(hashes[5000:]).mean() < 0.02
    held.remove(hashes[:2500])
    again = CuckooFilter(held.to_bytes())
    assert again.contains(hashes[2500:5000]).all() and again.contains(hashes[:2500]).mean() < 0.02


def test_line_dedup_is_reversible(spark):
    line = "a line that repeats"
    first = spark.createDataFrame([(2, f"{line}\nown text of two", "s", "x"), (3, f" {line.upper()}\t\nshort\nshort", "s", "x"),
                                   (4, None, None, None), (5, "", "s", "x"), (6, f"{line}\n{line}", "s", "x"),
                                   (None, f"{line}\nlast", "s", "x")], DOCS)
    earlier = spark.createDataFrame([(1, line, "s", "x")], DOCS)
    index = line_dedup.update_index(None, added=first)
    texts = {i: r.text for i, r in by_id(line_dedup.drop_shared_lines(first, index)).items()}
    assert texts == {2: f"{line}\nown text of two", 3: "short\nshort", 4: "", 5: "", 6: "", None: "last"}
    with_earlier = line_dedup.update_index(index, added=earlier)
    assert by_id(line_dedup.drop_shared_lines(first, with_earlier))[2].text == "own text of two"
    back = line_dedup.update_index(with_earlier, removed=earlier)
    assert {i: r.text for i, r in by_id(line_dedup.drop_shared_lines(first, back)).items()} == texts


def test_similar_documents_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = [[f"w{n}" for n in rng.integers(0, 3000, size)] for size in (12, 40, 90, 200, 400)]
    rows = []
    for i in range(150):
        words = list(base[i % 5])
        for _ in range(rng.integers(0, 4)):
            words[rng.integers(len(words))] = f"x{rng.integers(10**6)}"
        rows.append((1000 - i, " ".join(words), "s", "x"))
    rows += [(1, None, "s", "x"), (2, "  ", "s", "x"), (3, "two words", "s", "x"), (4, "Two\nWords", "s", "x"), (3, "two words", "s", "x")]
    for length, percent in ((3, 90), (5, 80)):
        found = {r.doc_id: r.component_id for r in
                 jaccard_join.group_similar(spark.createDataFrame(rows, DOCS), length, percent).collect()}
        sets = {i: set(jaccard_join.shingles((t or "").encode(), length).tolist()) for i, t, *_ in rows}
        group = {i: i for i in sets}
        for _ in range(6):  # longer than any chain of links here
            for a in sorted(sets):
                for b in sorted(sets):
                    if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                        group[a] = group[b] = min(group[a], group[b])
        assert found == group


def test_texts_that_share_an_id_are_all_linked(spark):
    one, two, three = ([f"{name}{n}" for n in range(60)] for name in "abc")
    near = [*three[:-1], "other"]
    rows = [(5, one), (7, two), (9, one), (9, two), (9, three), (11, near), (None, one[:30]), (None, two[:30]), (12, two[:30])]
    docs = spark.createDataFrame([(i, " ".join(words), "s", "x") for i, words in rows], DOCS)
    found = {(r.doc_id, r.component_id) for r in jaccard_join.group_similar(docs, 3, 90).collect()}
    assert found == {(5, 5), (7, 5), (9, 5), (11, 5), (12, 12), (None, 12)}


def test_linked_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK", 40)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 8))
    vectors = centres[rng.integers(0, 12, 300)] + rng.normal(size=(300, 8)) * 0.25
    vectors[:20] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 8), (902, [1.0, None] + [0.0] * 6), (903, [float("nan")] * 8), (904, [])]
    found = by_id(vector_join.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")), "vec_id")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.9) & ~np.eye(300, dtype=bool)
    group = np.arange(300)
    for _ in range(300):
        group = np.minimum(group, np.where(linked, group, 300).min(1))
    assert [found[i].n_links for i in range(300)] == linked.sum(1).tolist()
    assert [found[i].component_id for i in range(300)] == group.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 905))


def test_sketches_of_large_sets_tell_them_apart_without_losing_similar_ones(spark):
    rng = np.random.default_rng(3)
    base = np.unique(rng.integers(0, 2**63, 9000).astype(np.uint64))
    other = np.unique(rng.integers(0, 2**63, 8000).astype(np.uint64))
    sets = {"base": base, "shorter": base[:7300], "half": np.concatenate([base[:4500], other[:4500]]),
            "other": other, "small": base[:900]}
    rows = [(name, len(s), *jaccard_join.sketches(s).values()) for name, s in sets.items()]
    table = spark.createDataFrame(rows, "name string, n_shingles long, sketch array<long>, long_sketch array<long>")
    found = (table.alias("x").where("name = 'base'")
             .join(table.alias("y"), jaccard_join.may_be_similar("x", "y", 80)
                   & jaccard_join.may_be_similar_in_full("x", "y", 80)).select("y.name"))
    assert {r[0] for r in found.collect()} == {"base", "shorter"}
