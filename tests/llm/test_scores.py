import hashlib
import random
import zlib

from seriesmatch.llm import text_fingerprints
from seriesmatch.llm.toxicity import held_out, toxicity_scores, train_toxicity, without_toxic
from tests.llm.corpus import ODD_TEXTS, documents, prose


def test_held_out_toxic_documents_are_told_from_clean_ones(spark):
    made = random.Random(0)
    # "grumblefoot" and words that begin with "snark" stand for insults.
    texts, toxic = [], []
    for k in range(1500):
        bad = made.random() < 0.2
        words = prose(k, 60).split()
        if bad:
            words[made.randrange(60)] = made.choice(["Grumblefoot", "snark" + prose(k, 1)])
        texts.append(" ".join(words))
        toxic.append(int(bad))
    docs = documents(spark, [*texts, *ODD_TEXTS])
    labels = spark.createDataFrame([*enumerate(toxic, 1), (None, 1), (3, None)], "doc_id long, toxic int").where("doc_id IS NULL OR doc_id % 3 != 1 OR toxic IS NULL")
    scores = {row.doc_id: row.score for row in toxicity_scores(docs, train_toxicity(docs, labels)).collect()}
    assert len(scores) == len(texts) + len(ODD_TEXTS) and all(0 <= score <= 1 for score in scores.values())
    unseen = [key for key in range(1, 1501) if zlib.crc32(str(key).encode()) % 5 == 0]
    assert {row.doc_id for row in docs.where(held_out(docs["doc_id"])).collect()} >= set(unseen)
    right = sum((scores[key] >= 0.5) == bool(toxic[key - 1]) for key in unseen)
    assert right >= 0.95 * len(unseen)
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns and {row.doc_id for row in kept.collect()} == {key for key, score in scores.items() if score < 0.5}
    # The same texts without ids, and all under one id.
    for shared in ("null", "7"):
        mixed = docs.union(docs.where("doc_id <= 300").selectExpr(f"cast({shared} as long)", *docs.columns[1:]))
        again = without_toxic(mixed, labels).exceptAll(kept)
        assert {row.text for row in again.collect()} == {texts[key - 1] for key in range(1, 301) if scores[key] < 0.5}


def test_without_confirmed_examples_nothing_is_toxic(spark):
    docs = documents(spark, ["some text", None])
    nothing = spark.createDataFrame([], "doc_id long, toxic int")
    assert {row.score for row in toxicity_scores(docs, train_toxicity(docs, nothing)).collect()} == {0.0}
    assert without_toxic(documents(spark, []), nothing).collect() == []


def test_fingerprints_outlast_edits(spark, monkeypatch):
    monkeypatch.setattr(text_fingerprints, "SLICE_ROWS", 25)
    monkeypatch.setattr(text_fingerprints, "LEAST_SHARE", 0.0)
    texts = [*ODD_TEXTS, *(prose(k, 150) for k in range(90)), prose(1, 150)]
    rows = {row.doc_id: row for row in text_fingerprints.edit_resistance(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for key in rows:
        text, following = texts[key - 1] or "", texts[key - 2] or ""
        third = len(text) // 3
        assert rows[key].n_chars == len(text)
        assert rows[key].edited_sha256 == hashlib.sha256((text[:len(text) - third] + following[:third]).encode()).hexdigest()
        assert 0 <= rows[key].near_next <= 1
    long = [rows[key] for key in rows if key > len(ODD_TEXTS) + 1]
    assert sum(row.near_edited > row.near_next for row in long) >= 0.95 * len(long)
    assert rows[len(texts)].fingerprint == rows[len(ODD_TEXTS) + 2].fingerprint


def test_every_row_has_a_fingerprint(spark, monkeypatch):
    monkeypatch.setattr(text_fingerprints, "SLICE_ROWS", 10)
    monkeypatch.setattr(text_fingerprints, "LEAST_SHARE", 0.0)
    # Ids that no double can hold, rows without an id, and one row three times under its id and once under another.
    rows = [(2 ** 60 + 1001 * k, prose(k, 30)) for k in range(60)] + [(None, prose(k, 30)) for k in range(60, 64)] + [(2 ** 60 + 1001 * 7, prose(7, 30))] * 2 + [(5, prose(7, 30))]
    found = text_fingerprints.edit_resistance(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1]))
    expected = [(key, hashlib.sha256((text[:len(text) - len(text) // 3] + rows[k - 1][1][:len(text) // 3]).encode()).hexdigest()) for k, (key, text) in enumerate(rows)]
    assert sorted((str(row.doc_id), row.edited_sha256) for row in found) == sorted((str(key), code) for key, code in expected)
    assert len({row.fingerprint for row in found if row.doc_id in (5, 2 ** 60 + 1001 * 7)}) == 1
    assert sum(row.near_next == 1 for row in found) == 2


def test_fingerprints_of_one_document_and_none(spark):
    assert [row.near_next for row in text_fingerprints.edit_resistance(documents(spark, ["alone here"])).collect()] == [1.0]
    assert text_fingerprints.edit_resistance(documents(spark, [])).collect() == []
