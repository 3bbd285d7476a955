"""Vector codes against a plain version that compares every part with every entry."""

import math
import random

import pytest

from seriesmatch.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, part string"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, k % 3 or None, "x", "y") for k, v in enumerate(vectors)], SCHEMA)


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by the definition, in plain Python."""
    kept = {k: v for k, v in enumerate(vectors) if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = -(-max(map(len, kept.values())) // parts) * parts
    size = width // parts
    whole = {k: [math.floor(256 * x) for x in v] + [0] * (width - len(v)) for k, v in kept.items()}
    pieces = {k: [tuple(v[p * size:(p + 1) * size]) for p in range(parts)] for k, v in whole.items()}
    books = [[pieces[k][p] for k in sorted(kept)[:entries]] for p in range(parts)]

    def nearest(piece, book):
        return min((sum((a - b) ** 2 for a, b in zip(piece, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for piece in pieces.values():
                members.setdefault(nearest(piece[p], book)[1], []).append(piece[p])
            for k, found in members.items():
                book[k] = tuple(sum(values) // len(found) for values in zip(*found))
    result = {}
    for k, piece in pieces.items():
        best = [nearest(piece[p], books[p]) for p in range(parts)]
        result[k] = "".join(f"{entry:02x}" for _, entry in best), sum(distance for distance, _ in best)
    return result, ",".join(str(x) for book in books for entry in book for x in entry)


def rounded(rng, size):
    return [round(rng.gauss(0, 0.2) * 256) / 256 for _ in range(size)]


@pytest.mark.parametrize("parts, size, entries", [(4, 8, 6), (2, 12, 64), (3, 7, 5), (1, 40, 8)])
def test_codes_equal_the_plain_version(spark, parts, size, entries):
    rng = random.Random(size)
    # Few distinct values give ties; clusters give blocks that one entry serves.
    centres = [rounded(rng, size) for _ in range(5)]
    vectors = [[x + rng.choice([0, 0, 0.01]) for x in rng.choice(centres)] for _ in range(300)] + [rounded(rng, size) for _ in range(100)]
    codes, books = compress_vectors(table(spark, vectors).repartition(3), parts=parts, entries=entries)
    # The table holds single-precision values.
    single = [row[0] for row in table(spark, vectors).orderBy("vec_id").select("embedding").collect()]
    wanted, text = plain_codes(single, parts, entries, 2)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == wanted
    assert books.text() == text


def test_odd_vectors(spark):
    vectors = [None, [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [0.5, -0.5], [0.5, -0.5], [0.25], [], [-1e30, 1e30]]
    codes, _ = compress_vectors(table(spark, vectors), carried=("label", "part"), parts=2, entries=4)
    rows = {r.vec_id: r for r in codes.collect()}
    assert sorted(rows) == [4, 5, 6, 7, 8]
    assert rows[4].code == rows[5].code and rows[4].part == "y"
    assert all(row.error is not None and row.error >= 0 for row in rows.values())


def test_tables_without_vectors(spark):
    for vectors in ([], [None], [[]]):
        codes, books = compress_vectors(table(spark, vectors))
        assert codes.count() == (1 if vectors == [[]] else 0)
        assert books.text() == ""
