"""Token files and token alignment against the tokenizers' own results, on texts made up for the tests."""

import functools
import io
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import zstandard
from tokenizers import Tokenizer

from consentlake.llm import alignment, token_files
from consentlake.llm.stretches import TokenIds, json_encoder
from consentlake.llm.tables import Workspace
from consentlake.llm.text import text_slices

PARTS = [*"ab Z'.,!\n\t é 　日<|>09\x1cİΣς́×", "  ", "<|endoftext|>", "'s", "don't ", " the", " of", "▁", "本語" * 40, "w" * 900]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    return [None, "", " ", "a", *("".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(400))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3 if i % 50 else None, t, "x", 1) for i, t in enumerate(texts)] + [(3, "again", "x", 1), (3, "again", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n int").repartition(4)


@pytest.mark.parametrize("most", [10, 10_000])
@pytest.mark.parametrize("folds", [True, False])
def test_stretches_give_the_ids_of_whole_texts(texts, folds, most):
    content = token_files.default_tokenizer() if folds else alignment.default_tokenizers()[0]
    whole = Tokenizer.from_str(content)
    whole.encode_special_tokens = not folds
    ids = TokenIds(functools.partial(json_encoder, content, not folds), folds=folds, most=most)
    got = []
    for _, data, at in text_slices([pa.RecordBatch.from_pydict({"text": texts})], size=2000):
        found, to = ids(data, at)
        got += [found[a:b].tolist() for a, b in zip(to[:-1], to[1:])]
    assert got == [e.ids for e in whole.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_files_give_back_all_ids_in_order(spark, docs, monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_IDS", 50)
    work = Workspace(spark, "test-token-files")
    files = work.store(token_files.write_ids(docs, token_files.default_tokenizer(), f"{work.root}/ids"))
    tokenizer = Tokenizer.from_str(token_files.default_tokenizer())
    expected, start = [], 0
    for doc_id, text in sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((doc_id, start, ids.tobytes()))
        start += len(ids)
    found = token_files.read_ids(files)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == [(d, s, bytearray(i)) for d, s, i in expected]
    some = token_files.read_ids(files, [3, 6, 7, 900]).collect()
    assert Counter((r.doc_id, r.start, bytes(r.ids)) for r in some) == Counter(e for e in expected if e[0] in (3, 6, 7, 900))
    # any zstandard reader unpacks a whole file
    one = files.orderBy("part").first()
    with open(one.path, "rb") as packed:
        raw = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(packed.read()), read_across_frames=True).read()
    assert raw == b"".join(i for *_, i in expected)[: len(raw)] and len(raw) == 4 * one.n_ids


def test_readers_unpack_only_what_is_asked_and_notice_damage(tmp_path):
    path = str(tmp_path / "x.ids.zst")
    writer = token_files.FrameWriter(pa.OSFile(path, "wb"))
    for doc_id in range(100):
        writer.add(doc_id, np.arange(doc_id * 10))
    writer.finish()
    writer.sink.close()
    with open(path, "r+b") as file:  # damage the frame of document 50
        file.seek(sum(size for size, *_ in writer.frames[:49]) + writer.frames[49][0] - 1)
        last = file.read(1)
        file.seek(-1, os.SEEK_CUR)
        file.write(bytes([last[0] ^ 1]))
    reader = token_files.FrameReader(pa.OSFile(path))
    assert reader.ids(99) == np.arange(990).astype("<u4").tobytes() and reader.ids(0) == b""
    with pytest.raises((ValueError, zstandard.ZstdError)):
        reader.ids(50)


def test_overlaps_match_all_pairs():
    rng = np.random.default_rng(1)
    for _ in range(500):
        n = int(rng.integers(1, 60))
        a, b = (np.unique(np.append(rng.integers(1, n + 1, rng.integers(0, n + 1)), n)) for _ in "ab")
        spans = [[(int(p), int(q)) for p, q in zip([0, *x[:-1]], x)] for x in (a, b)]
        expected = [(i, j, s[1] == t[1]) for i, s in enumerate(spans[0]) for j, t in enumerate(spans[1]) if max(s[0], t[0]) < min(s[1], t[1])]
        assert expected == list(zip(*(x.tolist() for x in alignment.overlaps(a, b, int(rng.integers(1, 9))))))


def test_alignment_matches_whole_texts(docs):
    a_json, b_model = alignment.default_tokenizers()
    a, b = Tokenizer.from_str(a_json), sentencepiece.SentencePieceProcessor(model_proto=b_model)
    a.encode_special_tokens = True
    size_a, text_b = alignment.byte_lengths_of_json(a_json), alignment.piece_bytes(b_model)

    def expected(text):
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids if text else [], b.encode(text or "")
        if b"".join(text_b[i] for i in ids_b) != (" " + text).encode() if text else True:
            return 0, 0, 0, 0, "", ()
        end_a, end_b = np.cumsum(size_a[ids_a]).tolist(), np.cumsum([len(text_b[i]) for i in ids_b]).tolist()
        cuts = sorted(set(end_a) & set(end_b))
        inside = lambda ids, ends, p, q: ",".join(str(i) for i, e in zip(ids, ends) if p < e <= q)
        groups = ";".join(f"{inside(ids_a, end_a, p, q)}|{inside(ids_b, end_b, p, q)}" for p, q in zip([0, *cuts], cuts))
        at = lambda ends, byte: next(k for k, e in enumerate(ends) if byte < e)
        links = {(at(end_a, x), at(end_b, x)) for x in range(end_a[-1])}
        pairs = Counter((ids_a[i], ids_b[j]) for i, j in links)
        return len(ids_a), len(ids_b), len(cuts), len(links), groups, tuple(sorted((*p, n) for p, n in pairs.items()))

    found = alignment.align(docs, a_json, b_model)
    got = Counter((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups.decode(), tuple(map(tuple, r.links))) for r in found.collect())
    assert got == Counter((r.doc_id, *expected(r.text)) for r in docs.collect())
    counted = Counter(p[:2] for *_, links in got.elements() for p in links)
    best = {i: max(n for (j, _), n in counted.items() if i == j) for i, _ in counted}
    assert {tuple(r) for r in alignment.count_pairs(found).collect()} == {(i, j, n, n == best[i]) for (i, j), n in counted.items()}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    work = Workspace(spark, "test-no-tokens")
    files = work.store(token_files.write_ids(none, token_files.default_tokenizer(), f"{work.root}/ids"))
    assert token_files.read_ids(files).isEmpty() and alignment.align(none, *alignment.default_tokenizers()).isEmpty()
