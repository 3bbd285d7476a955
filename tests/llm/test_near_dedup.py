import re

import numpy as np

from seriesmatch.llm.graph import connected_components
from seriesmatch.llm.near_dedup import near_duplicate_groups, without_near_duplicates
from tests.llm.corpus import ODD_TEXTS, documents, prose


def brute_force(rows, size, percent):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()

    sets, parent = {key: shingles(text) for key, text in rows}, {key: key for key, _ in rows}

    def top(key):
        while parent[key] != key:
            key = parent[key]
        return key

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    return {(key, len(sets[key]), top(key), top(key) == key) for key in sets}


def edited(text, places):
    words = text.split()
    for place in places:
        words[place % len(words)] = f"new{place}"
    return " ".join(words)


def test_groups_equal_brute_force(spark):
    base = prose(1)
    texts = [*ODD_TEXTS, "word", "WORD", "?!.", base, base.upper(), *(edited(base, range(0, 7 * k, 7)) for k in range(1, 9)),
             *(edited(base, [13 * k, 13 * k + 1]) for k in range(40)), *(prose(k) for k in range(2, 12)), *[base] * 30]
    for size, percent, rows in ((3, 85, 8), (5, 80, 7)):
        found = near_duplicate_groups(documents(spark, texts), size, percent, rows).collect()
        assert {tuple(row) for row in found} == brute_force(list(enumerate(texts, 1)), size, percent)
        assert len(found) == len(texts)


def test_large_groups_are_cut_into_tiles(spark, monkeypatch):
    monkeypatch.setattr("seriesmatch.llm.near_dedup.BLOCK_ROWS", 8)
    base = prose(5)
    texts = [edited(base, [k, k + 50]) for k in range(45)]
    found = near_duplicate_groups(documents(spark, texts), 3, 85, 8).collect()
    assert {tuple(row) for row in found} == brute_force(list(enumerate(texts, 1)), 3, 85)


def test_chains_of_edits_in_large_groups(spark, monkeypatch):
    monkeypatch.setattr("seriesmatch.llm.near_dedup.BLOCK_ROWS", 4)
    base = prose(6)
    # Each text is like its neighbours only; a few are like none although they share passages.
    drifting = [edited(base, range(3 * k)) for k in range(36)]
    texts = [*drifting, *(edited(drifting[20], range(40 + k, 110, 9)) for k in range(6)), *(edited(base, [k, k + 50]) for k in range(20))]
    found = near_duplicate_groups(documents(spark, texts), 3, 85, 8).collect()
    assert {tuple(row) for row in found} == brute_force(list(enumerate(texts, 1)), 3, 85)


def test_filter_keeps_columns_rows_without_id_and_one_of_each_group(spark):
    base = prose(1)
    docs = documents(spark, [base, base, None, None, ""]).union(documents(spark, [base]).selectExpr("cast(null as long)", "text", "lang", "source", "n_chars", "score", "component", "first"))
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in kept.collect()) == [0, 1, 3, 4, 5]


def test_filter_tells_texts_under_one_id_apart(spark):
    base, other = prose(1), prose(2)
    docs = documents(spark, [base]).union(documents(spark, [base, other, other], 5).replace(6, 5, "doc_id"))
    assert sorted((row.doc_id, row.text) for row in without_near_duplicates(docs).collect()) == [(1, base), (5, other)]


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_components_of_chains_hubs_and_odd_links(spark):
    chain = [(k, k + 1) for k in range(100, 140)]
    hub = [(7, k) for k in range(8, 60)]
    links = spark.createDataFrame([*chain, *hub, (1, 1), (None, 3), (5, None), (7, 8)], "x long, y long")
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert found == {**{k: 100 for k in range(100, 141)}, **{k: 7 for k in range(7, 60)}}
    assert np.all([isinstance(key, int) for key in found])
