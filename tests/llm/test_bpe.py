"""Token ids against the tokenizer library that the rank file belongs to, and round trips."""

from __future__ import annotations

import hashlib
import random

import tiktoken

from strata.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encoder() -> tiktoken.Encoding:
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.read_ranks(bpe.load_ranks()),
                             special_tokens={})


def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    texts = [None, "", " ", "\n\n  \t x", "<|endoftext|> I'll we've", "日本語のテキスト 🙂🙂 naïve", "a" * 5000,
             "ab" * 3001 + "c", "    indented\r\n  lines  ", "1234567 89,000.5",
             "it's 's ''s 'rest 'll\n'd x'tis'", "\u3000 a\u00a0 b\x1c c \t\t d ", "²½ Ⅷx e\u0301"]
    texts += ["".join(rng.choice("thereinanoéß") for _ in range(rng.randint(1, 4000))) for _ in range(20)]
    texts += ["".join(chr(rng.choice([rng.randint(32, 126), rng.randint(160, 0x2FFF)])) for _ in range(200))
              for _ in range(20)]
    texts += ["".join(rng.choice("a's tlvredm \n1!") for _ in range(300)) for _ in range(40)]
    return texts


def test_ids_equal_the_tokenizer_library(spark):
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in bpe.decode(bpe.encode(docs)).collect()}
    library = encoder()
    for i, text in enumerate(texts):
        assert rows[i].ids == library.encode_ordinary(text or "")
        assert bytes(rows[i].data) == (text or "").encode()


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(None, "some text", [1], b"x")], "doc_id long, text string, ids array<int>, data binary")
    row = bpe.decode(bpe.encode(docs)).collect()[0]
    assert row.doc_id is None and bytes(row.data) == b"some text"
    assert bpe.decode(bpe.encode(docs.limit(0))).collect() == []


def test_long_texts_are_encoded_in_parts(monkeypatch):
    merges, classes = bpe.Merges(bpe.read_ranks(bpe.load_ranks())), bpe.character_classes()
    text = " ".join(t for t in odd_texts() if t)
    monkeypatch.setattr(bpe, "SLICE", 500)
    ids = []
    for _, parts in bpe.slices([text]):
        ids += bpe.encode_slice(parts, merges, bpe.np.frombuffer(classes, bpe.np.uint8))[0].tolist()
    assert ids == encoder().encode_ordinary(text)


def test_digests_of_a_stored_table(spark, tmp_path):
    texts = odd_texts()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in bpe.token_digests(spark, str(tmp_path)).collect()}
    digest, library = lambda text: hashlib.sha256(text.encode()).hexdigest(), encoder()
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert got[i] == (len(ids), digest(" ".join(map(str, ids))), digest(text or ""))
