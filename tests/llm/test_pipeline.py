"""Stages of the corpus pipeline on rows without doc_ids and on repeated rows. All texts are made up."""

import os
import random
import sys
from collections import Counter

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from windvane.llm import mixing

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, texts):
    return spark.createDataFrame([(k, t, "xx", source, len(t)) for k, t, source in texts], COLUMNS)


def words(draw, n):
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(6)) for _ in range(n))


def test_one_of_equal_rows_stays_and_so_do_rows_without_doc_id(spark):
    draw = random.Random(1)
    a, b, c, d = (words(draw, 60) for _ in range(4))
    rows = [(1, a, "s"), (1, a, "s"), (2, b, "s"), (None, b, "s"), (None, c, "s"), (None, c, "s"), (None, c, "t"), (None, d, "s"), (3, a, "s")]
    found = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == sorted([(1, a), (2, b), (0, c), (0, d)])


def test_mix_takes_each_row_by_itself(spark):
    draw = random.Random(2)
    rows = [(k, words(draw, 20), draw.choice("ab")) for k in range(300)]
    rows += [(None, words(draw, 20), draw.choice("ab")) for _ in range(300)] + rows[:20]
    docs = documents(spark, rows)
    found = Counter(r.text for r in corpus_pipeline.mix_sources(spark, docs, "").collect())
    want = mixing.mix_sources(docs).toPandas()
    assert sum(found.values()) == want.times.sum() > 500
    for source, group in want.groupby("source_size"):
        assert abs(group.taken.sum() - group.target.iloc[0]) <= 0.01 * group.target.iloc[0]
    numbered = dict(zip(want.doc_id, want.times))
    assert all(found[t] == numbered[k] * (1 + (k < 20)) for k, t, _ in rows[:300])


def test_columns_named_like_those_of_the_stages(spark):
    draw = random.Random(3)
    passage = "\n".join(words(draw, 8) for _ in range(4))
    rows = [(k, f"{words(draw, 30)}\n{passage}\n{words(draw, 30)}", "xx", "s", 1, *[k] * 7) for k in range(6)]
    rows += [(0, "another text under the same number", "xx", "s", 34, *[0] * 7), (None, None, None, None, None, *[6] * 7)]
    names = ["lines_removed", "covered", "version", "document", "row_key", "count", "starts"]
    docs = spark.createDataFrame(rows, COLUMNS + "".join(f", {n} int" for n in names))
    for stage in (corpus_pipeline.drop_repeated_passages, corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        kept = kept.distinct().collect()
        taken = len(rows) - (stage is corpus_pipeline.mix_sources)  # a mix takes no empty text
        assert len(kept) == taken and all(tuple(r)[5:] == (tuple(r)[5],) * 7 for r in kept)
        assert all((r.doc_id or 0) == r.row_key or r.doc_id is None for r in kept)
    cut = {(r.doc_id, r.row_key): r.text for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect() if r.text and "\n" in r.text}
    assert [passage in text for _, text in sorted(cut.items())] == [True] + [False] * 5
