"""Tests comparing token files with the reference tokenizer, and subword counts with the `tokenizers` WordPiece model."""

import struct
import zlib
from functools import cache
from itertools import accumulate

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from tallyforge.llm import encoding, queries, recipe, words
from tallyforge.llm.encoding import Encoder, WordEncoder, get_tokenizer_path
from tallyforge.llm.token_counts import (
    WORD_PATTERN,
    PieceCounter,
    Vocabulary,
    count_tokens,
    load_vocabulary,
)
from tallyforge.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import (
    documents,
    get_test_data_dir,
    read_test_rows,
    make_edge_case_documents,
    prose,
    words_of,
)
from tests.support.compare import assert_same_rows, to_tuples

EDGE_CASE_TEXT = st.lists(
    st.sampled_from([*"aAbs1 \t\n\r.,'!~é́ Σİ中", "<|endoftext|>", "<|EndOfText|>"])
).map("".join)


@cache
def encoders(name: str):
    return Encoder(get_tokenizer_path(name)).encode, Tokenizer.from_file(
        get_tokenizer_path(name)
    )


def encode_with_reference(
    text: str | None, name: str = recipe.ID_VOCABULARY
) -> list[int]:
    return encoders(name)[1].encode(text or "", add_special_tokens=False).ids


def build_expected_index(rows: list[tuple]) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    token_ids = [[*encode_with_reference(text), 2] for _, text in rows]
    offsets = accumulate(map(len, token_ids), initial=0)
    return [
        (row[0], offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for row, offset, ids in zip(rows, offsets, token_ids)
    ]


@settings(deadline=None)
@given(st.lists(EDGE_CASE_TEXT | st.text(), min_size=1))
def test_tokenize_normalized_matches_reference_regex(texts):
    tokenized = words.tokenize_normalized(pa.array(["dropped", *texts])[1:])
    decoded = pa.ListArray.from_arrays(
        tokenized.bounds, tokenized.vocabulary.take(tokenized.codes)
    )
    assert decoded.to_pylist() == list(map(words_of, texts))


def test_slice_batch_yields_each_text_exactly_once(monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 10)
    texts = ["", "x" * 25, "abc", "", "defgh", "y" * 9]
    slices = [
        batch_slice.to_pylist() for batch_slice in words.slice_batch(pa.array(texts))
    ]
    assert len(slices) > 2 and sum(slices, []) == texts


@pytest.mark.parametrize("name", [recipe.ID_VOCABULARY, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXT | st.text(), min_size=1))
def test_encoder_matches_reference_tokenizer(name, texts):
    assert encoders(name)[0](pa.array(texts)).to_pylist() == [
        encode_with_reference(text, name) for text in texts
    ]


def test_word_cache_requires_compatible_tokenizer_and_handles_eviction(monkeypatch):
    assert not isinstance(encoders("byte_bpe_50k.json")[0], WordEncoder)
    monkeypatch.setattr(encoding, "REMEMBERED_BYTES", 2000)
    encoder = encoders(recipe.ID_VOCABULARY)[0]
    assert isinstance(encoder, WordEncoder)
    for text in (prose(seed % 3, 40) for seed in range(8)):
        assert encoder(pa.array([text])).to_pylist() == [encode_with_reference(text)]


@pytest.mark.parametrize(
    "rows",
    [[], [(-5, "first"), *make_edge_case_documents(10**15)]],
    ids=["empty", "odd"],
)
def test_token_files_round_trip(spark, rows):
    assert_same_rows(
        recipe.export_token_ids(documents(spark, rows)), build_expected_index(rows)
    )


def test_token_id_files_query_matches_expected_index(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in read_test_rows("documents", "sf0.001")
    ]
    result_df = queries.token_id_files(spark, get_test_data_dir("sf0.001"))
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint>"
    )
    assert_same_rows(result_df, build_expected_index(rows))


def test_token_files_are_sorted_striped_and_pruned_by_doc_id(spark, tmp_path):
    rows = [(2 * i, prose(i, 30)) for i in range(8000)]
    path = tmp_path / "tokens"
    layout = TokenFileLayout(
        shards=2, stripe_bytes=1 << 18, bloom_false_positives=0.0001
    )
    write_token_files(
        documents(spark, rows),
        str(path),
        get_tokenizer_path(recipe.ID_VOCABULARY),
        2,
        layout,
    )
    files = [orc.ORCFile(file) for file in sorted(path.glob("part-*"))]
    assert len(files) == 2 and all(
        file.nstripes > 1 and file.row_index_stride == 1000 for file in files
    )
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == [row[0] for row in rows]

    def count_scanned_rows(doc_id: int) -> int:
        df = spark.read.orc(str(path)).where(f"doc_id = {doc_id}")
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .longMetric("numOutputRows")
            .value()
        )

    assert 0 < count_scanned_rows(9000) <= 1000
    assert (
        count_scanned_rows(9001) == 0
    ), "only the Bloom filter can rule out an id inside a row group's range"
    start = build_expected_index(rows[:4501])[-1][1]
    ids = [*encode_with_reference(rows[4500][1]), 2]
    assert to_tuples(read_token_files(spark, str(path), [9000, 9001])) == [
        (9000, start, len(ids), ids)
    ]


def make_wordpiece_counter(vocabulary: Vocabulary):
    pieces = {
        "\0unknown",
        *vocabulary.starts,
        *(f"\0{piece}" for piece in vocabulary.continuations),
    }
    piece_to_id = {piece: piece_id for piece_id, piece in enumerate(pieces | {"\0\0"})}
    model = WordPiece(
        piece_to_id,
        unk_token="\0\0",
        continuing_subword_prefix="\0",
        max_input_chars_per_word=10**6,
    )
    return lambda word: sum(token.value != "\0\0" for token in model.tokenize(word))


VOCABULARIES = st.sets(st.text("abc", min_size=1, max_size=5), max_size=25)


@settings(deadline=None, max_examples=300)
@given(VOCABULARIES, VOCABULARIES, st.lists(st.text("abc", min_size=1, max_size=12)))
def test_piece_counter_matches_greedy_wordpiece(starts, continuations, input_words):
    for vocabulary in Vocabulary(starts, continuations), Vocabulary(
        starts | {*"ab"}, continuations | {*"abc"}
    ):
        assert list(map(PieceCounter(vocabulary).count, input_words)) == list(
            map(make_wordpiece_counter(vocabulary), input_words)
        )


def test_piece_counter_handles_long_partial_match_in_linear_time():
    assert (
        PieceCounter(Vocabulary(["a"], ["a", "a" * 5000 + "b"])).count("a" * 300_000)
        == 300_000
    )


def test_count_tokens_matches_reference_wordpiece(spark):
    vocabulary = load_vocabulary(get_tokenizer_path(recipe.PIECE_VOCABULARY))
    rows = [
        (row["doc_id"], row["text"]) for row in read_test_rows("documents", "sf0.001")
    ] + make_edge_case_documents(1000)
    count_pieces = cache(make_wordpiece_counter(vocabulary))
    doc_counts = [
        (doc_id, list(map(count_pieces, regex.findall(WORD_PATTERN, text or ""))))
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0))
        for doc_id, counts in doc_counts
    ]
    assert_same_rows(count_tokens(documents(spark, rows), vocabulary), expected)
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()


def test_load_vocabulary_reads_txt_and_json_and_requires_subword_markers(tmp_path):
    (tmp_path / "pieces.txt").write_text("un\n##aff\n##able\n")
    Tokenizer(WordPiece({"un": 0, "##aff": 1, "##able": 2})).save(
        str(tmp_path / "pieces.json")
    )
    for name in ("pieces.txt", "pieces.json"):
        assert (
            PieceCounter(load_vocabulary(str(tmp_path / name))).count("unaffable") == 3
        )
    with pytest.raises(ValueError, match="does not mark"):
        load_vocabulary(get_tokenizer_path(recipe.ID_VOCABULARY))
