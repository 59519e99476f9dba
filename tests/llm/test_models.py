"""The quality rules, the language model and the whole pipeline, by held-out accuracy and by hand."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pairprep.llm import class_model, quality, queries
from pairprep.sources.tables import read_table


def test_quality_of_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    scored = queries.quality_scores(spark, tables).where("held_out")
    judged = scored.join(read_table(spark, tables, "labels"), "doc_id").select("quality", "predicted").collect()
    assert len(judged) > 500
    assert np.mean([r.quality == r.predicted for r in judged]) > 0.97


@pytest.mark.parametrize("label", [None, 1])
def test_quality_without_both_labels(spark, label):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some words")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, label) for i in (1, 2, 3)], "id long, label int")
    stats = quality.with_statistics(docs)
    model = quality.fit_quality(stats, labels)
    assert all(0 <= r[0] <= 1 for r in stats.select(model.score(F.col("stats"))).collect())


def test_statistics_by_hand():
    found = quality.text_statistics([b"Go go go! NOW 12.\n", b"", b" \n "])
    assert dict(zip(quality.STATISTICS, found[0].round(4).tolist())) == {
        "log_bytes": round(math.log(19), 4), "log_words": round(math.log(6), 4), "word_length": 2.6, "upper": round(4 / 13, 4),
        "digits": round(2 / 13, 4), "marks": round(1 / 13, 4), "full_stops": round(1 / 13, 4), "non_ascii": 0.0,
        "repeated": 0.0, "capitalized": 0.4, "lines": 0.2, "short_words": 0.0,
    }
    assert not found[1].any()
    assert quality.text_statistics([b"a a b b b"])[0][quality.STATISTICS.index("repeated")] == 0.6


def test_language_model(spark, sf0001):
    docs = queries.documents(spark, sf0001)
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "Never-seen words"), (None, "no id")], "doc_id long, text string")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = class_model.fit_class_model(docs.where(~held_out))
    texts = {r.doc_id: (r.text or "").encode().lower().split() + [b""] for r in docs.unionByName(odd).collect()}
    trained = Counter(w for i, words in texts.items() if i is not None and i >= 0 and zlib.crc32(str(i).encode()) % 10 for w in words)
    total, distinct = sum(trained.values()), len(trained)
    assert (model.total, model.distinct) == (total, distinct)
    gains = []
    for r in class_model.score_texts(docs.unionByName(odd), model).collect():
        words = texts[r.doc_id]
        base = sum(math.log10((trained[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in trained for w in words))
        assert r.base_score == pytest.approx(base)
        if r.doc_id is not None and r.doc_id >= 0 and zlib.crc32(str(r.doc_id).encode()) % 10 == 0:
            gains.append(r.score - r.base_score)
    assert np.mean(gains) > 0
    assert (10**model.log_next).sum(axis=1) == pytest.approx(1)  # transitions of each class


@pytest.mark.parametrize("frequent", [1_000_000, 1_000])  # with few rare words, and with nearly all of them rare
def test_language_model_scores_by_hand(spark, sf0001, monkeypatch, frequent):
    monkeypatch.setattr(class_model, "FREQUENT", frequent)
    monkeypatch.setattr(class_model, "OWN_UNITS", 200)
    docs = queries.documents(spark, sf0001)
    model = class_model.fit_class_model(docs)
    texts = {r.doc_id: class_model.tokens(r.text or "") for r in docs.collect()}
    times = Counter(w for words in texts.values() for w in words)
    numbers = class_model.Codes(model.codes)
    start = {w: model.start_classes[numbers.of([w])[0]] for w in times}
    learned = {r["word"]: r["class"] for r in model.words.collect()}
    final = {w: learned.get(class_model.word_hash(w), start[w]) for w in times}
    assert len(learned) == len(times) - min(200, len(model.codes) - 1) - 1  # all but the units and the end
    assert sum(final[w] != start[w] for w in times) > 50

    follows, size, members = Counter(), Counter(), Counter(final.values())
    for words in texts.values():
        follows.update((start[v], final[w]) for v, w in zip([class_model.END, *words], words))
        size.update(final[w] for w in words)
    before = Counter()
    for (first, _), n in follows.items():
        before[first] += n
    kinds, total = class_model.CLASSES + 1, sum(times.values())

    def likelihood(v: bytes, w: bytes) -> float:
        overall = (size[final[w]] + 1) / (total + kinds)
        class_next = (follows[start[v], final[w]] + 5 * overall) / (before[start[v]] + 5)
        in_class = size[final[w]] + (0.1 * (members[final[w]] + 1) if final[w] else 0.1)
        return class_next * (times[w] + 0.1) / in_class

    for r in class_model.score_texts(docs, model).collect():
        words = texts[r.doc_id]
        assert r.score == pytest.approx(sum(math.log10(likelihood(v, w)) for v, w in zip([class_model.END, *words], words)))


def test_exchange_ends_where_no_single_move_gains():
    follows = np.random.default_rng(5).poisson(np.random.default_rng(6).gamma(0.3, 8, (13, 13))).astype(float)

    def likelihood(of: np.ndarray) -> float:
        table = np.zeros((4, 4))
        np.add.at(table, (of[:, None], of[None, :]), follows)
        part = lambda x: (x * np.log(np.maximum(x, 1))).sum()
        return part(table) - part(table.sum(axis=0)) - part(table.sum(axis=1))

    of = class_model.exchange(follows, 3, sweeps=100)
    assert of[-1] == 0 and of[:-1].min() > 0
    for unit in range(12):
        for other in (1, 2, 3):
            moved = of.copy()
            moved[unit] = other
            assert likelihood(moved) <= likelihood(of) + 1e-5


def test_language_model_without_texts(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    model = class_model.fit_class_model(nothing)
    found = class_model.score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (found.n_tokens, found.n_known, model.total) == (3, 0, 0)
    assert class_model.score_texts(nothing, model).count() == 0


def test_pipeline_keeps_the_columns_and_packs_what_is_left(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, sf0001)
        assert left.columns == docs.columns
    packed = corpus_pipeline.run(spark, sf0001)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0


@pytest.mark.parametrize("together", [4 << 20, 10])
def test_blocks_hold_the_tokens_of_each_text(monkeypatch, together):
    monkeypatch.setattr(class_model, "BLOCK_BYTES", together)
    texts = ["", "b A b", " \n", "É é\x85x \x1f y", "a", ""]
    found = [[block.words[k] for k in block.token[text]] for block in class_model.blocks(pa.array(texts)) for text in block.texts()]
    assert found == [class_model.tokens(text) for text in texts]
    assert not list(class_model.blocks(pa.array([], pa.string())))
