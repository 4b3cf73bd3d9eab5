"""Tests that token files round-trip the tokenizer's IDs exactly."""

import os
import random
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from tests.llm.support import (
    create_documents_df,
    normalize_records,
    make_edge_case_rows,
    random_text,
)
from tests.support import list_data_files, get_physical_plan, rows
from wardlog.llm.piece_encoder import PieceEncoder
from wardlog.llm.queries import TOKENIZER_FILE, write_and_digest_tokens
from wardlog.llm.token_files import OrcLayout, read_manifest, read_tokens, write_tokens


def get_tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_piece_encoding_matches_full_text_encoding(name):
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\x1f",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "'s",
        "'",
        "the",
        "É",
        "ß",
    ]
    fragments += ["7", ".", "😀", "中", "\x00", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(4000)
    ] + [""] * 1000
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))

    encoder = PieceEncoder(
        Tokenizer.from_file(get_tokenizer_path(name)), memo_bytes=2000
    )
    encoded_batches = (
        encoder.encode(pa.array(texts)[batch_start : batch_start + 1000])
        for batch_start in range(0, 5000, 1000)
    )

    encoded = [
        ids[start:stop].tolist()
        for ids, offsets in encoded_batches
        for start, stop in zip(offsets, offsets[1:])
    ]
    assert encoded == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_cached_token_ids_count_toward_cache_size_limit():
    rng = random.Random(4)
    # Synthetic words of rare characters, which encode to almost one token per byte.
    words = [
        "é".join(chr(rng.randrange(0x3400, 0x4DB0)) for _ in range(60)) + "é"
        for _ in range(4000)
    ]
    batches = [
        pa.array([" ".join(words[batch_start : batch_start + 1000])])
        for batch_start in range(0, 4000, 1000)
    ]
    encoder = PieceEncoder(
        Tokenizer.from_file(get_tokenizer_path()), memo_bytes=200_000
    )
    baseline_bytes = pa.total_allocated_bytes()

    for batch in batches:
        encoder.encode(batch)

    assert pa.total_allocated_bytes() - baseline_bytes <= 201_000


def test_two_megabyte_cache_holds_fifty_thousand_words(monkeypatch):
    rng = random.Random(5)
    texts = [random_text(rng, 5000) for _ in range(10)]
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encoder = PieceEncoder(tokenizer, memo_bytes=2 << 20)
    for text in texts:
        encoder.encode(pa.array([text]))

    monkeypatch.setattr(encoder, "_tokenizer", None)
    ids, _ = encoder.encode(pa.array(texts))

    assert ids.tolist() == [
        token_id
        for text in texts
        for token_id in tokenizer.encode(text, add_special_tokens=False).ids
    ]


def test_round_trip_with_edge_case_rows(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(2)
    records = [
        *((n * 7 % 101 - 50, random_text(rng, 30)) for n in range(101)),
        *make_edge_case_rows(200),
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    sorted_records = sorted(normalize_records(records))
    encoded = [
        (doc_id, [*tokenizer.encode(text, add_special_tokens=False).ids, 0])
        for doc_id, text in sorted_records
    ]
    start_offsets = accumulate((len(ids) for _, ids in encoded), initial=0)

    assert rows(write_and_digest_tokens(create_documents_df(spark, records))) == [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, ids), start in zip(encoded, start_offsets)
    ]


def test_orc_files_are_sorted_striped_and_indexed(spark, tmp_path):
    rng = random.Random(3)
    texts = [random_text(rng, 20) for _ in range(6000)]
    layout = OrcLayout(shards=2, stripe_bytes=1 << 16, rows_per_index_entry=1000)
    write_tokens(
        create_documents_df(spark, texts),
        str(tmp_path),
        get_tokenizer_path(),
        end_id=50256,
        layout=layout,
    )

    paths = list_data_files(tmp_path / "shards")
    files = [orc.ORCFile(path) for path in paths]
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == list(range(6000))
    assert {
        (file.nstripes > 1, file.row_index_stride, file.file_version) for file in files
    } == {(True, 1000, "0.12")}
    assert read_manifest(spark, str(tmp_path)).count() == 2
    assert {"ROW_INDEX", "BLOOM_FILTER_UTF8"} <= get_doc_id_stream_kinds(
        spark, paths[0]
    )

    single_doc_df = read_tokens(spark, str(tmp_path)).where("doc_id = 4321")
    assert "EqualTo(doc_id,4321)" in get_physical_plan(single_doc_df)
    ((ids,),) = rows(single_doc_df, "ids")
    assert (Tokenizer.from_file(get_tokenizer_path()).decode(ids[:-1]), ids[-1]) == (
        texts[4321],
        50256,
    )


def get_doc_id_stream_kinds(spark, path):
    """Return the ORC stream kinds for the first column (``doc_id``) in the file's first stripe."""
    jvm = spark._jvm.org.apache
    options = jvm.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = jvm.orc.OrcFile.createReader(jvm.hadoop.fs.Path(str(path)), options)
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    return {
        stream.getKind().name()
        for stream in footer.getStreamsList().toArray()
        if stream.getColumn() == 1
    }


def test_existing_files_are_not_overwritten(spark, tmp_path):
    write_tokens(create_documents_df(spark, []), str(tmp_path), get_tokenizer_path())
    assert rows(read_tokens(spark, str(tmp_path))) == []
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_tokens(
            create_documents_df(spark, ["text"]), str(tmp_path), get_tokenizer_path()
        )
