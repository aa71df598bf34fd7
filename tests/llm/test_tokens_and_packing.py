"""Token files and packing: exact round trips and places without gaps."""

import os
import subprocess
import sys
import zlib

import numpy as np
import pyarrow as pa
import pyspark
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from campuslake.llm.jobs import tokenizer_text
from campuslake.llm.packing import make_plan, pack_documents
from campuslake.llm.subword import PieceEncoder
from campuslake.llm.token_files import decode_file, encode_file, read_token_files, write_token_files
from campuslake.session import new_work_folder

# Made-up texts with odd white space, special strings and characters outside ASCII.
TEXTS = ["", None, "  ", "a  b \n\n c  ", "x\x1c y", "<|endoftext|> hi", "don't  I'LL\tgo", "é ́a 12345 $$$", "日本 😀 😀", "word " * 3000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(tokenizers, name):
    whole = Tokenizer.from_file(os.path.join(tokenizers, name))
    found = PieceEncoder(tokenizer_text(name, tokenizers)).encode(pa.array(TEXTS))
    assert [f.tolist() for f in found] == [whole.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_file_coding_keeps_every_id():
    documents = [np.array(ids, np.uint32) for ids in ([], [7], [0, 2**32 - 1, 5, 5], range(70_000))]
    doc_ids, lengths, ids = decode_file(b"".join(encode_file([4, 5, 6, 9], documents)))
    assert doc_ids.tolist() == [4, 5, 6, 9] and lengths.tolist() == [0, 1, 4, 70_000]
    assert np.array_equal(ids, np.concatenate(documents))


def test_files_hold_documents_in_order(spark, make_docs, tokenizers):
    tokenizer = tokenizer_text("byte_bpe_50k.json", tokenizers)
    manifest = write_token_files(make_docs(TEXTS).repartition(4), tokenizer, 2, new_work_folder(spark, "test"), file_ids=50)
    rows = sorted(read_token_files(manifest).collect(), key=lambda r: r.doc_id)
    expected = [[*ids.tolist(), 2] for ids in PieceEncoder(tokenizer).encode(pa.array(TEXTS))]
    assert [r.ids for r in rows] == expected
    assert [r.start for r in rows] == [sum(map(len, expected[:i])) for i in range(len(expected))]
    assert rows[3].ids_crc32 == zlib.crc32(np.array(expected[3], "<u4").tobytes())


def test_packing_is_gapless_and_tight(make_docs, tokenizers):
    rows = pack_documents(make_docs(TEXTS).repartition(3), tokenizer_text("word_bpe_49k.json", tokenizers), size=64).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert {r.doc_id for r in rows} == set(range(1, len(TEXTS) + 1))
    assert len(sequences) == -(-sum(r.length for r in rows) // 64)


def test_plan_of_known_optimum():
    counts = np.bincount([6, 6, 4, 4, 5, 5, 3, 3, 3, 1, 10], minlength=11)
    assert make_plan(counts)[1] == 5
    assert make_plan(np.zeros(11, int))[1] == 0


def test_many_small_files_are_read_by_many_tasks(make_docs, tokenizers):
    docs = make_docs([f"text {i}" for i in range(40)]).repartition(40)
    folder = new_work_folder(docs.sparkSession, "test")
    manifest = write_token_files(docs, tokenizer_text("word_bpe_49k.json", tokenizers), 2, folder, file_ids=4)
    tasks = read_token_files(manifest).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks > 20
