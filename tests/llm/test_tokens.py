"""Tests for token counts, byte-pair encoding and token files, compared with ``tokenizers`` output on full texts."""

import hashlib
import json
import zlib
from itertools import accumulate, pairwise, product
from pathlib import Path
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from carerota.llm import bpe, queries, token_counts, token_files
from carerota.llm.pieces import PieceEncoder, load_tokenizer, read_tokenizer_definition
from carerota.llm.prefix_bpe import PrefixEncoder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_df_with_colliding_columns,
    make_texts_df,
)
from tests.support import collect_rows, collect_sorted_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "'",
    "ll",
    "s",
    "the",
    "aaa",
    "İ",
    "e",
    "\u0301",
    "7",
    "!",
]
FRAGMENTS += ["<|endoftext|>", "<|"]
texts = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=40).map(
    "".join
)
hypothesis_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)

LONG_TEXT = generate_text(Random(1), 30_000, "south")
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, LONG_TEXT),
    (4, "a"),
    (4, "other"),
    (-3, "first"),
    (None, "no id"),
]


@pytest.fixture(scope="module")
def encoder(library):
    return load_tokenizer(read_tokenizer_definition(library.path))[1]


@pytest.fixture(scope="module")
def codec(byte_bpe):
    return bpe.BpeCodec(read_tokenizer_definition(byte_bpe.path))


@hypothesis_settings
@given(st.lists(texts, max_size=4))
def test_piece_encoding_matches_full_text_encoding(library, encoder, batch):
    assert encoder.encode(pa.array(batch, pa.string())).to_pylist() == list(
        map(library.ids, batch)
    )


def test_full_piece_cache_does_not_change_results():
    encoder = PieceEncoder(
        lambda pieces: [list(piece.encode()) for piece in pieces], capacity=20
    )
    rng = Random(2)
    for num_words in (5, 10, 200, 3, 30):
        text = generate_text(rng, num_words)
        assert encoder.encode(pa.array([text])).to_pylist() == [list(text.encode())]


def test_rejects_tokenizer_that_adds_prefix_space(byte_bpe, tmp_path):
    spec = json.loads(Path(byte_bpe.path).read_text())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="leading space"):
        read_tokenizer_definition(str(tmp_path / "spaced.json"))


def test_rejects_tokenizer_that_joins_newlines_to_punctuation(word_bpe, tmp_path):
    spec = json.loads(Path(word_bpe.path).read_text()) | {"normalizer": None}
    spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] += r"\n*"
    (tmp_path / "joining.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="joins white space"):
        read_tokenizer_definition(str(tmp_path / "joining.json"))


class TestCounts:
    @hypothesis_settings
    @given(
        texts | st.sampled_from(EDGE_CASE_TEXTS[1:]),
        st.integers(1, 60),
        st.integers(1, 30),
    )
    def test_chunked_encoding_matches_full_text_encoding(
        self, library, text, chunk_size, overlap
    ):
        chunks = token_counts.encode_in_chunks(
            library.tokenizer, text, chunk_size, overlap
        )
        assert [
            encoding.ids[index] for encoding, indices in chunks for index in indices
        ] == library.ids(text)

    def test_overlap_grows_only_around_word_longer_than_overlap(self, byte_bpe):
        text = "so on " * 300 + "xy" * 1000 + " so on" * 3000
        chunks = list(token_counts.encode_in_chunks(byte_bpe.tokenizer, text, 200, 32))
        widths = [encoding.offsets[-1][1] for encoding, _ in chunks]
        assert max(widths) > 2000 and max(widths[:5] + widths[-50:]) <= 232
        assert sum(len(indices) for _, indices in chunks) == len(byte_bpe.ids(text))

    @pytest.mark.parametrize("letters", [" ", "\n", "ab", "漢字"])
    def test_reencoding_of_very_long_word_is_bounded(self, byte_bpe, letters):
        text = f"so {letters * 20_000} on"
        tokenizer_spy = Mock(wraps=byte_bpe.tokenizer)
        assert sum(
            len(indices)
            for _, indices in token_counts.encode_in_chunks(
                tokenizer_spy, text, 1000, 8
            )
        ) == len(byte_bpe.ids(text))
        assert sum(
            len(call.args[0]) for call in tokenizer_spy.encode.call_args_list
        ) < 3 * len(text)

    def test_counts_tokens_for_edge_case_rows(self, spark, byte_bpe):
        counts_df = token_counts.count_tokens(
            make_df_with_colliding_columns(spark, EDGE_CASE_ROWS),
            byte_bpe.path,
            keep=["doc_id", "n_tokens"],
        )
        expected = [
            (doc_id, len((text or "").encode()), len(byte_bpe.ids(text)))
            for doc_id, text in EDGE_CASE_ROWS
        ]
        assert collect_rows(counts_df) == expected

    def test_handles_empty_input(self, spark, byte_bpe):
        assert token_counts.count_tokens(
            make_texts_df(spark, []), byte_bpe.path
        ).isEmpty()


class TestPrefixEncoding:
    @pytest.mark.parametrize("seed", range(30))
    def test_matches_reference_bpe_for_random_merges(self, seed):
        rng, merges = Random(seed), []
        while len(merges) < 12:
            pair = tuple(rng.choices([0, 1, 0, 1, *range(256, 256 + len(merges))], k=2))
            merges += [pair] * (pair not in merges)

        def apply_merges(tokens):
            while candidates := [
                (merges.index(pair), position)
                for position, pair in enumerate(pairwise(tokens))
                if pair in merges
            ]:
                rank, position = min(candidates)
                tokens[position : position + 2] = [256 + rank]
            return tokens

        encoder = PrefixEncoder(merges)
        assert all(
            encoder.encode(bytes(word)) == apply_merges(list(word))
            for word in product((0, 1), repeat=9)
        )

    @hypothesis_settings
    @given(texts)
    def test_encoding_matches_library_and_round_trips(self, byte_bpe, codec, text):
        ids = codec.encode(pa.array([text]))
        assert (ids.to_pylist(), codec.decode(ids).to_pylist()) == (
            [byte_bpe.ids(text)],
            [text],
        )

    def test_round_trips_edge_case_rows_and_very_long_word(self, spark, byte_bpe):
        rows = [*EDGE_CASE_ROWS, (21, LONG_TEXT.replace(" ", ""))]
        encoded_df = bpe.encode_texts(
            make_df_with_colliding_columns(spark, rows),
            byte_bpe.path,
            round_trip=True,
            keep=["doc_id", "ids"],
        )
        assert collect_rows(encoded_df) == [
            (doc_id, byte_bpe.ids(text), text or "") for doc_id, text in rows
        ]

    def test_decoding_arbitrary_ids_matches_library(self, spark, byte_bpe):
        rng = Random(3)
        id_lists = [
            [rng.randrange(rng.choice([256, 50_300])) for _ in range(20)] + [50_256]
            for _ in range(200)
        ]
        ids_df = make_df_with_colliding_columns(
            spark,
            [(ids,) for ids in [*id_lists, None, [], [None, -1, 64]]],
            "ids array<int>",
        )
        expected = [
            *byte_bpe.tokenizer.decode_batch(id_lists, skip_special_tokens=False),
            "",
            "",
            "a",
        ]
        assert collect_rows(bpe.decode_ids(ids_df, byte_bpe.path), "decoded") == [
            (text,) for text in expected
        ]

    def test_handles_empty_input_and_rejects_unsupported_tokenizer(
        self, spark, byte_bpe, word_bpe
    ):
        assert bpe.encode_texts(make_texts_df(spark, []), byte_bpe.path).isEmpty()
        with pytest.raises(ValueError, match="no plain byte-level"):
            bpe.encode_texts(make_texts_df(spark, []), word_bpe.path)


class TestFiles:
    @pytest.mark.parametrize(
        ("plane_bits", "greatest", "planes"),
        [(8, 49_407, 2), (8, 2**32 - 1, 4), (1, 1000, 10)],
    )
    def test_stores_only_required_planes(self, plane_bits, greatest, planes):
        ids = np.append(np.random.default_rng(4).integers(0, greatest, 1002), greatest)
        frames = token_files.compress_planes(ids, plane_bits)
        assert len(frames) == planes
        assert (
            token_files.decompress_planes(frames, len(ids), plane_bits).tolist()
            == ids.tolist()
        )

    def test_detects_corrupt_plane(self):
        (frame,) = token_files.compress_planes(np.arange(256), 8)
        with pytest.raises(zstandard.ZstdError):
            token_files.decompress_planes([frame[:50] + b"\xff" + frame[51:]], 256, 8)

    @pytest.mark.usefixtures("as_if_large")
    @pytest.mark.parametrize(("plane_bits", "chunk_ids"), [(8, 100), (1, 4096)])
    def test_edge_case_rows_round_trip_in_order_across_chunks_and_partitions(
        self, spark, word_bpe, target, plane_bits, chunk_ids
    ):
        token_files.write_tokens(
            make_df_with_colliding_columns(spark, EDGE_CASE_ROWS),
            target,
            word_bpe.path,
            2,
            chunk_ids,
            plane_bits,
        )
        rows = sorted(
            EDGE_CASE_ROWS, key=lambda row: (row[0] is None, row[0], row[1] or "")
        )
        id_arrays = [np.array([*word_bpe.ids(text), 2], "<u4") for _, text in rows]
        offsets = accumulate(map(len, id_arrays), initial=0)
        expected = [
            (start, doc_id, len(ids), ids.tobytes())
            for (doc_id, _), ids, start in zip(rows, id_arrays, offsets)
        ]
        columns = "start", "doc_id", "n_tokens", "ids"
        assert (
            collect_sorted_rows(token_files.read_tokens(spark, target), *columns)
            == expected
        )
        filtered_df = token_files.read_tokens(spark, target, doc_ids=(8, 9))
        assert collect_sorted_rows(filtered_df, *columns) == [
            row for row in expected if row[1] in (8, 9)
        ]

        index = collect_sorted_rows(
            pq.read_table(f"{target}/index"), "start", "n_ids", "part", "file", "row"
        )
        assert all(
            size == chunk_ids
            for (_, size, partition, *_), next_entry in pairwise(index)
            if next_entry[2] == partition
        )
        start, size, _, file, row = index[len(index) // 2]
        planes = pq.read_table(f"{target}/chunks/{file}")["planes"][row].as_py()
        assert (
            token_files.decompress_planes(planes, size, plane_bits)
            == np.concatenate(id_arrays)[start : start + size]
        ).all()

    @pytest.mark.usefixtures("as_if_large")
    def test_skewed_doc_id_spans_multiple_partitions_in_order(
        self, spark, word_bpe, target
    ):
        rows = [(None, generate_text(Random(seed), 20)) for seed in range(200)]
        token_files.write_tokens(
            make_df_with_colliding_columns(spark, rows), target, word_bpe.path, 2
        )
        expected = [
            np.array([*word_bpe.ids(text), 2], "<u4").tobytes()
            for _, text in sorted(rows)
        ]
        assert [
            ids
            for _, ids in collect_sorted_rows(
                token_files.read_tokens(spark, target), "start", "ids"
            )
        ] == expected
        assert len(pq.read_table(f"{target}/index")["part"].unique()) > 1

    def test_empty_store_is_readable_and_not_overwritten(self, spark, word_bpe, target):
        token_files.write_tokens(make_texts_df(spark, []), target, word_bpe.path, 2)
        assert token_files.read_tokens(spark, target).isEmpty()
        with pytest.raises(AnalysisException, match="already exists"):
            token_files.write_tokens(
                make_texts_df(spark, ["more"]), target, word_bpe.path, 2
            )


def test_query_counts_and_checksums_match_library_on_sample(
    spark, data_dir, byte_bpe, word_bpe
):
    source = str(data_dir / "sf0.001")
    rows = collect_sorted_rows(
        pq.read_table(f"{source}/documents.parquet"), "doc_id", "text"
    )
    expected_counts = []
    expected_round_trips = []
    expected_stored = []
    offset = 0
    for doc_id, text in rows:
        ids, utf8, word_bpe_ids = (
            byte_bpe.ids(text),
            text.encode(),
            np.array([*word_bpe.ids(text), 2], "<u4"),
        )
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (",".join(map(str, ids)).encode(), utf8)
        )
        expected_counts.append((doc_id, len(utf8), len(ids), len(ids) > 512))
        expected_round_trips.append((doc_id, len(ids), *digests))
        expected_stored.append(
            (doc_id, offset, len(word_bpe_ids), zlib.crc32(word_bpe_ids.tobytes()))
        )
        offset += len(word_bpe_ids)
    assert (
        collect_sorted_rows(queries.document_token_counts(spark, source))
        == expected_counts
    )
    assert (
        collect_sorted_rows(queries.token_round_trip(spark, source))
        == expected_round_trips
    )
    assert (
        collect_sorted_rows(queries.store_token_ids(spark, source)) == expected_stored
    )
