import os
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, prose, table
from tillhouse.llm import queries, tokenizing
from tillhouse.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from tillhouse.llm.token_shards import read_token_shards, write_token_shards

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000'.,-1é€à日",
    "  ",
    "the",
    "s",
    "'ll",
]
FRAGMENTS += ["<|endoftext|>", "\x1f", "\u180e", "\ufeff"]


def ids_of(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


def encode_texts(encoder: tokenizing.Encoder, texts: pa.Array) -> list[list[int]]:
    ids, offsets = encoder.encode(texts)
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return tokenizing.Encoder(Path(vocabulary).read_text(), end_id=7)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenize, texts):
    assert encode_texts(encoder, pa.array(["before", *texts, "after"])[1:-1]) == [
        tokenize(text) + [7] for text in texts
    ]


def test_full_word_cache_does_not_change_token_ids(encoder, tokenize, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 3000)
    for text in map(prose, range(8)):
        assert encode_texts(encoder, pa.array([text])) == [tokenize(text) + [7]]


def test_encoding_matches_reference_for_uncached_cached_and_empty_input(
    encoder, tokenize
):
    long_text = prose(99, 5000, "de") + "'ll 'em" + prose(99, 5000, "fr")
    for texts in ([long_text], [long_text, ""], [""], []):
        assert encode_texts(encoder, pa.array(texts, pa.string())) == [
            tokenize(text) + [7] for text in texts
        ]


def test_incomplete_byte_vocabulary_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer(models.BPE({"a": 1, "b": 2, "ab": 3}, [("a", "b")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    assert encode_texts(
        tokenizing.Encoder(tokenizer.to_str(), 0), pa.array(["xyz ab", "b a"])
    ) == [[3, 0], [2, 1, 0]]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(str(path)).encode(prose(1), add_special_tokens=False).ids
    )
    assert encode_texts(
        tokenizing.Encoder(path.read_text(), 0), pa.array([prose(1), ""])
    ) == [expected + [0], [0]]


def test_edge_case_documents_round_trip_in_order(
    spark, odd_docs, vocabulary, tokenize, tmp_path
):
    write_token_shards(odd_docs, str(tmp_path), vocabulary, end_id=0, shard_bytes=200)

    sorted_docs = sorted(
        EDGE_CASE_DOCUMENTS,
        key=lambda row: (
            row[0] is not None,
            row[0],
            zlib.crc32((row[1] or "").encode()),
        ),
    )
    expected = [tokenize(text) + [0] for _, text, *_ in sorted_docs]
    stored_rows = read_token_shards(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [row[0] for row in sorted_docs]
    assert list(map(ids_of, stored_rows)) == expected
    assert [row.start for row in stored_rows] == list(
        accumulate(map(len, expected[:-1]), initial=0)
    )

    shards = b"".join(
        path.read_bytes() for path in sorted((tmp_path / "frames").iterdir())
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(shards, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u4").tolist() == sum(expected, [])


def test_reads_only_requested_frames_and_detects_corruption(
    spark, vocabulary, tokenize, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    write_token_shards(
        table(spark, [(n, prose(n)) for n in range(5)]),
        str(tmp_path),
        vocabulary,
        end_id=0,
    )
    (shard,) = (tmp_path / "frames").iterdir()
    # Inject faults: a corrupt first frame and a partial shard left by a failed write attempt.
    shard.write_bytes(shard.read_bytes()[:40] + bytes(8) + shard.read_bytes()[48:])
    (tmp_path / "frames" / "shard-00000000-000000-0.zst").write_bytes(b"half a shard")

    ids_df = table(spark, [(3,), (3,), (99,)], "doc_id long")
    assert list(
        map(ids_of, read_token_shards(spark, str(tmp_path), ids_df).collect())
    ) == [tokenize(prose(3)) + [0]]
    with pytest.raises(PythonException, match="frame 0"):
        read_token_shards(spark, str(tmp_path)).collect()


def test_frame_reader_rejects_corrupt_or_truncated_files():
    stream = pa.BufferOutputStream()
    writer = FrameWriter(stream, level=1)
    writer.add(b"abcdefgh")
    writer.finish()
    original = stream.getvalue().to_pybytes()
    assert FrameReader(pa.BufferReader(original), "file").read(0) == b"abcdefgh"
    for corrupted in (
        original.replace(b"cde", b"cXe"),
        original[:-1],
        original[1:],
        original[-9:],
        b"",
    ):
        with pytest.raises(CorruptFileError):
            FrameReader(pa.BufferReader(corrupted), "file").read(0)


def test_empty_corpus_is_readable_and_not_overwritten(
    spark, no_docs, vocabulary, tmp_path
):
    write_token_shards(no_docs, str(tmp_path), vocabulary, end_id=0)
    assert read_token_shards(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_shards(no_docs, str(tmp_path), vocabulary, end_id=0)


def test_stored_token_ids_returns_offset_length_and_checksum_per_document(
    spark, small_data, tokenize
):
    expected, offset = [], 0
    for doc in (
        queries.read_table(spark, small_data, "documents").orderBy("doc_id").collect()
    ):
        ids = np.array(tokenize(doc.text) + [0], "<u4")
        expected.append((doc.doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        sorted(map(tuple, queries.stored_token_ids(spark, small_data).collect()))
        == expected
    )
