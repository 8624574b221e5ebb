"""Token files and packed sequences against encoding each text at once."""

from __future__ import annotations

import os
import random
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
import zstandard
from helpers_llm import documents, invented_texts
from tokenizers import Tokenizer

from lakeloom.llm.packing import best_fit, improve, pack
from lakeloom.llm.token_files import TokenFile, read_token_files, write_token_files
from lakeloom.llm.tokens import Encoder, word_tokenizer

ODD = ["It's 3.14, ok?! A.B. ...x, (y). é́ İIΣ Σ.", "<|ENDOFTEXT|> <|endoftext|>x <|startoftext|>",
       " a b\x85c 　 d\x00e", "we'll THEY'RE i'm. it's, 12,5 1.", "é. …. ½, \U0001f600.",
       "ÉTUDE Straße ñandú µm ªº ÿ Ÿ ŒUVRE naïve über. ÇA, þing Ðorn ÀÈÌ àèì don't"]


def plain_ids(texts, end):
    whole = Tokenizer.from_file(word_tokenizer())
    return [[*whole.encode(t or "", add_special_tokens=False).ids, end] for t in texts]


def test_words_give_the_ids_of_the_whole_text():
    encoder = Encoder(word_tokenizer())
    assert encoder.by_word
    texts = ODD + [" ".join(random.Random(s).choices(" ".join(ODD).split(), k=30)) for s in range(40)]
    for text, ids in zip(texts, plain_ids(texts, 1)):
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == ids[:-1]
    other = Encoder(os.path.join(os.path.dirname(word_tokenizer()), "byte_bpe_50k.json"))
    assert not other.by_word
    assert np.frombuffer(other.ids("a  b"), "<u4").tolist() == other.tokenizer.encode("a  b").ids


def test_files_round_trip_in_id_order(spark, tmp_path):
    texts = invented_texts(60, 1) + ODD
    ids = list(range(len(texts)))
    random.Random(1).shuffle(ids)
    folder = f"file://{tmp_path}/tokens"
    files = write_token_files(documents(spark, texts, ids), folder, word_tokenizer())
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_files(files).collect()}
    expected, start = {}, 0
    for name, own in sorted(zip(ids, plain_ids(texts, 1))):
        expected[name] = (start, own)
        start += len(own)
    assert got == expected

    path = next(str(p) for p in sorted((tmp_path / "tokens").glob("*.zst")) if len(TokenFile(str(p)).table) > 1)
    file = TokenFile(path)
    assert np.frombuffer(file.ids(1), "<u4").tolist() == expected[file.name(1)][1]
    with open(path, "rb") as stream:  # readable for any zstd tool
        plain = zstandard.ZstdDecompressor().stream_reader(stream, read_across_frames=True).read()
    assert plain == b"".join(file.ids(i) for i in range(len(file.table)))
    with open(path, "r+b") as stream:
        stream.seek(int(file.start[1]) + 8)
        stream.write(b"\xff\xff")
    with pytest.raises(Exception):
        TokenFile(path).ids(1)


def test_packing_places_every_id_once(spark):
    texts = invented_texts(80, 2) + ["many words " * 1500]
    got = pack(documents(spark, texts), word_tokenizer(), capacity=256).collect()
    ids = plain_ids(texts, 0)
    by_document, by_sequence = defaultdict(int), defaultdict(list)
    for r in sorted(got, key=lambda r: (r.doc_id, r.piece)):
        own = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes()
        assert (r.start, r.ids_crc32) == (by_document[r.doc_id], zlib.crc32(own)) and r.start == 256 * r.piece
        by_document[r.doc_id] += r.length
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert by_document == {i: len(own) for i, own in enumerate(ids)}
    for placed in by_sequence.values():
        ends = [0, *(a + b for a, b in sorted(placed))]
        assert [a for a, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 256


def test_local_search_empties_bins():
    # Best fit uses four bins here, three hold everything.
    lengths = np.array([6, 5, 5, 4, 3, 3, 2, 2])
    start = best_fit(lengths, 10)
    better = improve(lengths, start, 10)
    assert len(set(better.tolist())) == 3 <= len(set(start.tolist()))
    worst = np.arange(8)
    assert len(set(improve(lengths, worst, 10).tolist())) <= 4
    assert np.bincount(improve(lengths, worst, 10), weights=lengths).max() <= 10


def fewest_bins(lengths, capacity):
    """The true minimum, by trying every way to place each piece."""
    def fits(pieces, rooms):
        if not pieces:
            return True
        return any(fits(pieces[1:], [*rooms[:i], room - pieces[0], *rooms[i + 1:]])
                   for i, room in enumerate(rooms) if room >= pieces[0] and room not in rooms[:i])
    pieces, count = sorted(lengths, reverse=True), -(-sum(lengths) // capacity)
    while not fits(pieces, [capacity] * count):
        count += 1
    return count


def test_search_comes_close_to_the_fewest_bins():
    rng = np.random.default_rng(7)
    found, best = 0, 0
    for _ in range(60):
        lengths = rng.integers(1, 20, rng.integers(1, 13))
        bins = improve(lengths, best_fit(lengths, 20), 20)
        assert np.bincount(bins, weights=lengths).max() <= 20
        found, best = found + len(set(bins.tolist())), best + fewest_bins(lengths.tolist(), 20)
    assert best <= found <= best * 1.01


@pytest.mark.parametrize("low, high", [(30, 30), (20, 40), (1, 300)])
def test_search_ends_soon_on_many_short_pieces(low, high):
    lengths = np.random.default_rng(3).integers(low, high + 1, 2_048_000 // (low + high) * 2)
    begin = time.process_time()
    bins = improve(lengths, best_fit(lengths, 2048), 2048)
    assert time.process_time() - begin < 20
    assert len(set(bins.tolist())) <= -(-lengths.sum() // 2048) * 1.005 + 1


def test_sequences_do_not_depend_on_settings(spark):
    docs, found = documents(spark, invented_texts(200, 3)), []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for tasks in ("8", "200"):
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
        found.append(sorted(map(tuple, pack(docs.repartition(3), word_tokenizer()).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_empty_tables(spark, tmp_path):
    none = documents(spark, []).withColumnRenamed("lang", "length")
    assert pack(none, word_tokenizer()).collect() == []
    assert read_token_files(write_token_files(none, f"{tmp_path}/none", word_tokenizer())).collect() == []
