"""Tokens, packing, fingerprints and chat formats against the tokenizer libraries and brute force."""

import base64
import gc
import os
import random
import weakref
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pairprep.llm import byte_bpe, chat, packing, simhash, suffixes, word_tokens

PIECES = ["'", "s", "t", "re", "'ll", "ve", " ", "  ", "\n", " ", "1", "²", "é", "日本", "!", "\x1c", "\x00", "<|endoftext|>", "İ", "é", "Word,", "x" * 90]
TEXTS = [None, "", *("".join(random.Random(n).choices(PIECES, k=n % 40)) for n in range(600))]
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def test_token_counts_and_packing_match_the_library(spark):
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    counted = word_tokens.count_tokens(documents(spark), path("word_bpe_49k.json"), limit=20).collect()
    assert {r.doc_id: (r.n_tokens, r.n_bytes, r.over_limit) for r in counted} == {
        i: (len(x), len((t or "").encode()), len(x) > 20) for i, (x, t) in enumerate(zip(ids, TEXTS))
    }
    packed = packing.pack_documents(documents(spark), path("word_bpe_49k.json"), capacity=50, keep_ids=True).collect()
    sequences, found = {}, {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(r.ids) and r.start == len(found.setdefault(r.doc_id, []))
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert found == {i: [*x, 1] for i, x in enumerate(ids)}
    for parts in sequences.values():
        ends = [offset + length for offset, length in sorted(parts)]
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 50
    assert len(sequences) <= sum(len(x) + 1 for x in ids) / 50 * 1.02 + 1


def test_words_in_upper_and_lower_case_are_worked_out_once():
    """Words are made up for the test."""
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    words = word_tokens.WordTokenizer(open(path("word_bpe_49k.json"), encoding="utf-8").read())
    for text in ("Relynthan relynthan RELYNTHAN\nrelynthan", "Relynthan <|ENDOFTEXT|>", "<|endoftext|>relynthan<|"):
        assert words.encode(text) == word_tokens.pack(library.encode(text, add_special_tokens=False).ids)
        assert words.count(text) == len(words.encode(text)) // 4
        if "<|" not in text:
            assert len(words.known_ids) == 1


def test_remembered_words_go_with_their_tokenizer():
    words = word_tokens.WordTokenizer(open(path("word_bpe_49k.json"), encoding="utf-8").read())
    words.encode("some words")
    known = weakref.ref(words.known_ids)
    gc.disable()
    try:
        del words
        assert known() is None
    finally:
        gc.enable()


def test_exchanges_empty_bins():
    sizes = np.array([6, 4, 4, 3, 3])  # 6 + 4 and 4 + 3 + 3
    bins = packing.improve([[0, 3], [1, 2], [4]], sizes, 10)
    assert sorted(sizes[b].sum() for b in bins) == [0, 10, 10]


def test_byte_bpe_matches_the_library_and_decodes(spark):
    ranks = {base64.b64decode(t): int(r) for t, r in map(str.split, open(path("byte_bpe_multi_50k.tiktoken")))}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    shared = byte_bpe.load_ranks(spark, path("byte_bpe_multi_50k.tiktoken"))
    encoded = documents(spark).select("doc_id", byte_bpe.encode_bytes(shared, F.col("text")).alias("t"))
    decoded = encoded.select("doc_id", "t.ids", byte_bpe.decode_bytes(shared, F.col("t.ids"), F.col("t.ends")).alias("data"))
    for r in decoded.collect():
        text = TEXTS[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text) and bytes(r.data) == text.encode()


def test_fingerprints_within_a_radius(spark):
    chance = np.random.default_rng(2)
    centre = chance.integers(-(1 << 62), 1 << 62, 2)
    flips = [sum(1 << int(b) for b in chance.choice(62, n % 6, replace=False)) for n in range(80)]
    prints = [(int(centre[0]) ^ (f if n % 2 else 0), int(centre[1]) ^ (0 if n % 2 else f)) for n, f in enumerate(flips)]
    frame = spark.createDataFrame([((h, low),) for h, low in prints] + [(None,)], "print struct<high:long,low:long>")
    found = {(tuple(r.searched), tuple(r.print), r.bits) for r in simhash.within_radius(frame, frame, 3).collect()}
    bits = lambda a, b: (a[0] ^ b[0]).bit_count() + (a[1] ^ b[1]).bit_count()
    assert found == {(a, b, bits(a, b)) for a in prints for b in prints if bits(a, b) <= 3}


@pytest.mark.parametrize("few", [0, 1_000])
def test_copies_with_one_other_word_are_found(spark, monkeypatch, few):
    monkeypatch.setattr(simhash, "FEW_SEARCHED", few)
    texts = []
    for n in range(60):
        words = random.Random(n).choices([f"word{k}" for k in range(400)], k=250)
        texts += [" ".join(words), " ".join([*words[:100], "other", *words[101:]])]
    prints = [int.from_bytes(simhash.fingerprint(t)) for t in texts]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").select("id", simhash.simhash(F.col("text")).alias("print"))
    found = simhash.within_radius(rows.where("id % 2 = 0"), rows).select(simhash.as_hex(F.col("searched")), simhash.as_hex(F.col("print")), "bits")
    near = {(int(a, 16), int(b, 16)): bits for a, b, bits in found.collect()}
    assert near == {(a, b): (a ^ b).bit_count() for a in prints[::2] for b in prints if (a ^ b).bit_count() <= 10}
    assert sum(pair in near for pair in zip(prints[::2], prints[1::2])) >= 57


def test_edited_texts_are_nearer_than_others(spark):
    words = [" ".join(random.Random(n).choices("abcdefghijklmnopqrstuvwxyz", k=300)) for n in range(20)]
    near = [(words[n], words[n][:500] + words[n - 1][500:], words[n - 1]) for n in range(20)] + [("", "", "x"), (None, "", "x")]
    frame = spark.createDataFrame(near, "one string, edited string, other string")
    prints = [simhash.simhash(F.col(c)).alias(c) for c in frame.columns]
    likeness = [simhash.likeness(F.col("one"), F.col(c)) for c in ("one", "edited", "other")]
    for same, edited, other in frame.select(*prints).select(*likeness).collect():
        assert same == 1 and edited > other


def test_suffixes_are_sorted_within_groups():
    chance = np.random.default_rng(3)
    group, rows = chance.integers(0, 30, 2000), chance.integers(0, 2, (2000, 9), np.uint8)
    order, shared = suffixes.suffix_order(group, rows)
    keys = [(group[i], rows[i].tobytes()) for i in order]
    assert keys == sorted(keys) and sorted(order) == list(range(2000))
    for (g, a), (h, b), n in zip(keys, keys[1:], shared[1:]):
        assert n == (len(os.path.commonprefix([a, b])) if g == h else -1)


def test_conversations_read_back(spark):
    # Made-up turns that hold the format's own marks, escaped marks and other formats' marks.
    said = ["<|end|>", "<\\|turn|> <|", "", None, "</s>[INST] ok", "日本 é\n", "<\\\\|x"]
    rows = [(1, n, "assistant" if n % 2 else "user", t) for n, t in enumerate(said)] + [(2, 0, None, "<|text|>"), (None, None, "assistant", "a")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    found = {r.conv_id: r for r in chat.format_conversations(frame, path("byte_bpe_50k.json")).collect()}
    assert set(found) == {1, 2, None}
    for conversation, r in found.items():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conversation]
        assert chat.read_turns(r.formatted) == turns and r.n_turns == len(turns)
        assert chat.loss_text(r.formatted, np.array(r.starts), r.loss) == "".join(t for role, t in turns if role == "assistant")
    assert chat.format_conversations(frame.where("false"), path("byte_bpe_50k.json")).count() == 0


def test_packing_search_ends_only_where_nothing_improves():
    sizes = np.random.default_rng(3).integers(1000, 2001, 1500)
    bins = packing.improve(packing.best_fit(sizes, 4096), sizes, 4096)
    assert sorted(i for members in bins for i in members) == list(range(len(sizes)))
    fill = np.array([sizes[members].sum() for members in bins])
    assert fill.max() <= 4096 and np.count_nonzero(fill) < len(packing.best_fit(sizes, 4096))
    for number in np.flatnonzero((fill > 0) & (fill < 4096)):
        fuller = (fill >= fill[number]) & (np.arange(len(bins)) != number)
        for item in bins[number]:
            assert not (fuller & (fill + sizes[item] <= 4096)).any()  # no move
            for other in np.flatnonzero(fuller):
                back = sizes[bins[other]]
                assert not ((back < sizes[item]) & (fill[other] + sizes[item] - back <= 4096)).any()  # no exchange


def test_packing_tries_equal_sizes_once():
    assert packing._choices([0, 1, 2, 3], np.array([5, 5, 5, 7])) == [(3,), (0,), (3, 2), (0, 2)]


def test_byte_bpe_returns_texts_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "SCANNED_CHARS", 50)
    monkeypatch.setattr(byte_bpe, "DECODED_BYTES", 30)
    shared = byte_bpe.load_ranks(spark, path("byte_bpe_multi_50k.tiktoken"))
    encoded = documents(spark).coalesce(1).select("doc_id", byte_bpe.encode_bytes(shared, F.col("text")).alias("t"))
    decoded = encoded.select("doc_id", byte_bpe.decode_bytes(shared, F.col("t.ids"), F.col("t.ends")).alias("data")).collect()
    assert {r.doc_id: bytes(r.data).decode() for r in decoded} == {i: t or "" for i, t in enumerate(TEXTS)}
