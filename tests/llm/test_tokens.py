"""Token counts and byte-level encoding against the tokenizer libraries."""

import base64
import hashlib
import os
import random
import tracemalloc

import pytest
import sentencepiece
import tiktoken

from tillroll.llm import byte_bpe, token_counts

PARTS = ["a", "the", " ", "  ", "\n", "é", "'s", "'t", "'re", "'ll", "'", "1", "!", "\t", "日本", "😀", "🫠", "▁", "ing", "x" * 70, " " * 17, "\r\n"]


def invented_texts(n):
    draw = random.Random(1)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 12))) for _ in range(n)] + ["", "word " * 30_000]


@pytest.mark.parametrize("chunk", [3, 1 << 16])
def test_transducer_counts_what_the_library_counts(monkeypatch, chunk):
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", chunk)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    compiled = token_counts.compiled(path)
    for text in invented_texts(1500):
        assert compiled.count(text) == len(library.encode(text)), text[:80]


def test_forgotten_states_are_compiled_again(monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_STATES", 50)
    monkeypatch.setattr(token_counts, "MAX_WORDS", 20)
    compiled = token_counts.compiled(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = " ".join(f"word{i}s" for i in range(200))
    assert compiled.count(text) == compiled.count(text)


def test_memory_stays_bounded_on_spaces_and_long_words(monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_STATES", 5_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, compiled = sentencepiece.SentencePieceProcessor(model_file=path), token_counts.Transducer(token_counts.compiled(path).scores)
    draw = random.Random(3)
    for n in (*range(15, 60), 1000, 1001):
        assert compiled.count(" " * n + "word" + " " * n) == len(library.encode(" " * n + "word" + " " * n)), n
    tracemalloc.start()
    compiled.count(" " * 1_000_000)
    for _ in range(200):
        compiled.count("".join(draw.choices("abcdefghij", k=3000)))
    assert tracemalloc.get_traced_memory()[1] < 60 << 20
    assert all(len(w) <= 64 for w in compiled.words)
    tracemalloc.stop()


def library_encoding():
    with open(byte_bpe.default_ranks(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoding_equals_the_library_and_decodes_back():
    library, own = library_encoding(), byte_bpe.loaded(byte_bpe.default_ranks())
    texts = invented_texts(3000)
    for text, words in zip(texts, own.encode_words(texts), strict=True):
        ids = [i for w in words for i in w.ids]
        assert ids == library.encode_ordinary(text), text[:80]
        assert own.decode(ids).decode() == text


def test_rows_with_nulls_repeats_and_clashing_names(spark):
    rows = [(1, "it's ok", "x"), (1, "it's ok", "x"), (None, None, None), (3, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    counts = sorted(token_counts.token_counts(docs).collect(), key=str)
    assert [(r.doc_id, r.n_bytes) for r in counts] == [(1, 7), (1, 7), (3, 0), (None, 0)]
    encoded = byte_bpe.encode(docs)
    back = {(r.doc_id, bytes(r.decoded)) for r in byte_bpe.decode(encoded).collect()}
    assert back == {(1, b"it's ok"), (None, b""), (3, b"")}
    first = encoded.filter("doc_id = 1").first()
    assert first.offsets[0] == 0 and len(first.offsets) == len(first.ids)
    digests = {r.doc_id: r for r in byte_bpe.round_trip_digests(docs).collect()}
    assert digests[1].decoded_sha256 == hashlib.sha256(b"it's ok").hexdigest()
    assert digests[1].ids_sha256 == hashlib.sha256(",".join(map(str, first.ids)).encode()).hexdigest()
    assert token_counts.token_counts(docs.limit(0)).count() == 0
