import itertools
import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from seriesmatch.llm.length_packing import best_bounds, pack_by_length, token_counts
from seriesmatch.llm.token_files import read_token_files, token_checksums, write_token_files
from seriesmatch.llm.token_ids import TOKENIZER_FILE
from tests.llm.corpus import ODD_TEXTS, documents, prose

TEXTS = [*ODD_TEXTS, "don't <|endoftext|> a<|startoftext|>b", "é ́x A B c", prose(3), prose(3)]


def test_token_files_round_trip(spark, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    write_token_files(documents(spark, TEXTS).repartition(5), f"{tmp_path}/tokens", end_id=2)
    tokens = read_token_files(spark, f"{tmp_path}/tokens")
    start, expected = 0, []
    for key, text in enumerate(TEXTS, 1):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((key, start, ids))
        start += len(ids)
    assert [(row.doc_id, row.start, row.tokens) for row in tokens.orderBy("doc_id").collect()] == expected
    sums = {row.doc_id: row.ids_crc32 for row in token_checksums(tokens).collect()}
    assert sums == {key: zlib.crc32(np.array(ids, "<u4").tobytes()) for key, _, ids in expected}


def test_token_files_of_an_empty_table(spark, tmp_path):
    write_token_files(documents(spark, []), f"{tmp_path}/none", end_id=2)
    assert read_token_files(spark, f"{tmp_path}/none").collect() == []


def test_bounds_have_the_least_padding():
    made = np.random.default_rng(0)
    for _ in range(20):
        lengths = np.sort(made.choice(np.arange(1, 60), 7, replace=False))
        counts = made.integers(1, 9, 7)

        def padding(bounds):
            return sum(n * (min(b for b in bounds if b >= size) - size) for size, n in zip(lengths, counts))

        for buckets in (1, 2, 3, 9):
            least = min(padding([*some, lengths[-1]]) for k in range(min(buckets, 7)) for some in itertools.combinations(lengths[:-1], k))
            found = best_bounds(lengths, counts, counts * lengths, buckets)
            assert len(found) <= buckets and padding(found) == least


def test_batches_hold_every_token_once_and_keep_to_the_budget(spark):
    lengths = token_counts(documents(spark, TEXTS * 3))
    packed = pack_by_length(lengths, buckets=3, batch_tokens=2_000, longest=500).toPandas()
    known = {row.doc_id: row.n_tokens for row in lengths.collect()}
    assert packed.groupby("doc_id").n_tokens.sum().to_dict() == {key: n for key, n in known.items() if n}
    for _, parts in packed.sort_values("first_token").groupby("doc_id"):
        assert parts.first_token.tolist() == [0, *parts.n_tokens.cumsum()[:-1]]
    assert (packed.n_tokens <= packed.bucket_tokens).all() and packed.bucket_tokens.nunique() <= 3
    for bucket, rows in packed.groupby("bucket_tokens"):
        sizes = rows.groupby("batch").size()
        assert sizes.index.tolist() == list(range(len(sizes)))
        assert (sizes.iloc[:-1] == 2_000 // bucket).all() and sizes.iloc[-1] <= 2_000 // bucket


def test_packing_without_sequences(spark):
    assert pack_by_length(token_counts(documents(spark, [None, ""]))).collect() == []
