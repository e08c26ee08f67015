"""Queries without equivalent SQL, checked against brute force over the collected input."""

import datetime as dt
import json
import math
import unicodedata
from collections import Counter, defaultdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windvane.operators.ordering import with_global_index
from windvane.operators.sampling import pick_one
from windvane.plans import export, observations, words
from windvane.sources.delimited import scan_export
from windvane.sources.tables import read_table


def python_clean(name):
    name = name.strip().replace(" ", "").replace("'", "")
    return unicodedata.normalize("NFKC", name).encode("ascii", "ignore").decode("ascii")


def _same(x, y):
    if isinstance(x, float) and isinstance(y, float):
        return (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def test_pick_is_repeatable_and_drawn_from_lines(spark, sf001):
    accepted = export.delimited_scan_query(spark, sf001)
    deps = {r.dep for r in accepted.select("dep").collect()}
    first = export.random_department_pick_query(spark, sf001, seed=7).collect()
    again = export.random_department_pick_query(spark, sf001, seed=7).collect()
    assert len(first) == 1 and first == again and first[0].dep in deps


def test_pick_frequency_follows_row_share(spark):
    df = spark.createDataFrame([("hot",)] * 300 + [("cold",)] * 100, "dep STRING")
    picks = reduce(DataFrame.union, [pick_one(df, "dep", seed) for seed in range(120)]).collect()
    assert 0.6 < sum(r.dep == "hot" for r in picks) / len(picks) < 0.9


def test_pick_does_not_depend_on_files_or_order(spark):
    rows = [(f"Dep-{i % 7}",) for i in range(200)]
    stored = [spark.createDataFrame(r, "dep STRING").repartition(n) for r, n in ((rows, 1), (rows[::-1], 5))]
    assert len({pick_one(df, "dep", 11).first()[0] for df in stored}) == 1


def test_department_lines_and_feed_export(spark, sf001):
    accepted = export.delimited_scan_query(spark, sf001).collect()
    chosen = export.random_department_pick_query(spark, sf001).first()[0]
    want = sorted((r.file_name, r.line_no) for r in accepted if r.dep == chosen)
    lines = export.department_lines_query(spark, sf001)
    assert sorted((r.file_name, r.line_no) for r in lines.collect()) == want
    feed = {(r.file_name, r.line_no): r.value for r in export.feed_export_query(spark, sf001).collect()}
    text = {(r.file_name, r.line_no): r.temp_text for r in accepted}
    assert sorted(feed) == want
    for key, value in feed.items():
        reading = text[key] if text[key] is not None else "nan"
        assert value == json.dumps(f"{chosen},{reading}", ensure_ascii=False)


def test_observation_feed_export(spark, sf001):
    table = read_table(spark, sf001, "observations")
    rows = observations.observation_feed_export_query(spark, sf001, department="Verros").collect()
    assert len(rows) == table.where(F.col("department_name") == "Verros").count() > 0
    assert all(r.value.decode("utf-8").startswith('"Verros,') for r in rows)
    picked = observations.observation_feed_export_query(spark, sf001, seed=5).collect()
    names = {r.value.decode("utf-8")[1:].rsplit(",", 1)[0] for r in picked}
    assert len(names) == 1


def test_encode_readings_matches_python(spark, sf001):
    table = read_table(spark, sf001, "observations").select("department_name", "temperature").collect()
    got = Counter(r.value.decode("utf-8") for r in observations.encode_readings_query(spark, sf001).collect())
    want = Counter()
    for r in table:
        name = "nan" if r.department_name is None else r.department_name
        t = r.temperature
        reading = "nan" if t is None or math.isnan(t) else repr(t)
        want[json.dumps(f"{name},{reading}", ensure_ascii=False)] += 1
    assert got == want


def test_roundtrip_failures_have_special_names(spark, sf001):
    rows = observations.encode_decode_roundtrip_query(spark, sf001).collect()
    for r in rows:
        name = r.department_name or ""
        assert any(c in name for c in ',"\\') or any(ord(c) < 32 for c in name)


def test_cleaned_statistics_match_python(spark, sf001):
    table = read_table(spark, sf001, "observations").select("department_name", "temperature").collect()
    groups = defaultdict(list)
    for r in table:
        if r.department_name is not None and python_clean(r.department_name) != "":
            groups[python_clean(r.department_name)].append(r.temperature)
    got = {r.dep: r for r in observations.cleaned_department_stats_query(spark, sf001).collect()}
    assert sorted(got) == sorted(groups)
    for dep, values in groups.items():
        present = [v for v in values if v is not None]
        assert got[dep].n_readings == len(present)
        if any(math.isnan(v) for v in present):
            assert math.isnan(got[dep].temp_max) and math.isnan(got[dep].temp_avg)
        elif present:
            assert _same(got[dep].temp_min, min(present)) and _same(got[dep].temp_max, max(present))
            assert _same(got[dep].temp_avg, sum(present) / len(present))


def test_global_index_is_contiguous_in_order(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("v"))
    rows = with_global_index(df, ["v"]).collect()
    assert sorted(r.k for r in rows) == list(range(5000))
    assert all(r.k == r.v for r in rows)


def test_replay_statistics_match_brute_force(spark, sf001):
    feed = sorted(export.feed_export_query(spark, sf001).collect(), key=lambda r: (r.file_name, r.line_no))
    start = dt.datetime(2021, 3, 15, 6, tzinfo=dt.timezone.utc)
    windows = defaultdict(list)
    for k, r in enumerate(feed):
        text = json.loads(r.value)
        fields = text.split(",")
        if len(fields) < 2:
            continue
        number = fields[1].replace("nan", "0")
        try:
            value = float(number)
        except ValueError:
            continue
        slot = k // 2 * 2
        for first in range(slot - 8, slot + 1, 2):
            windows[(first, fields[0])].append(value)
    got = export.export_replay_sliding_stats_query(spark, sf001).collect()
    assert len(got) == len(windows)
    for r in got:
        first = int((r.window_start.replace(tzinfo=dt.timezone.utc) - start).total_seconds())
        values = windows[(first, r.dep)]
        assert _same(r.temp_min, min(values)) and _same(r.temp_max, max(values))
        assert _same(r.temp_avg, sum(values) / len(values))


def test_word_count_preview(spark, sf001):
    counts = {(r.batch_start, r.word): r.n for r in words.batch_word_counts_query(spark, sf001).collect()}
    distinct = Counter(b for b, _ in counts)
    shown = words.word_count_preview_query(spark, sf001).collect()
    per_batch = Counter(r.batch_start for r in shown)
    assert per_batch == Counter({b: min(10, n) for b, n in distinct.items()})
    assert all(counts[(r.batch_start, r.word)] == r.n for r in shown)


def test_scan_sets_aside_bad_input(spark, sf001):
    scan = scan_export(read_table(spark, sf001, "export_lines"))
    assert scan.accepted.count() > 0
    assert all(r.reason.startswith("header lacks") for r in scan.rejected_files.collect())
    assert all(r.n_cells != r.n_header_cells for r in scan.bad_lines.collect())


def test_clean_and_distinct_clean_keys_match_python(spark, sf001):
    names = [r.department_name for r in read_table(spark, sf001, "observations").select("department_name").collect()]
    raw = {n for n in names if n is not None}
    got = {r.raw_name: r.clean_name for r in observations.clean_keys_query(spark, sf001).collect()}
    assert got == {n: python_clean(n) for n in raw}
    distinct = [r.dep for r in observations.distinct_clean_keys_query(spark, sf001).collect()]
    want = {python_clean(n) for n in raw} | ({None} if None in names else set())
    assert sorted(distinct, key=repr) == sorted(want, key=repr)


def test_empty_inputs_give_empty_results(spark):
    from windvane.plans.export import replay_sliding_stats
    from windvane.sources.delimited import scan_export as scan

    empty_feed = spark.createDataFrame([], "file_name STRING, line_no BIGINT, value STRING")
    assert with_global_index(empty_feed, ["file_name", "line_no"]).count() == 0
    assert replay_sliding_stats(empty_feed).count() == 0
    empty_lines = spark.createDataFrame([], "file_name STRING, line_no BIGINT, line STRING")
    scanned = scan(empty_lines)
    assert scanned.accepted.count() == 0 and scanned.rejected_files.count() == 0
    picked = pick_one(spark.createDataFrame([], "dep STRING"), "dep", 1)
    assert [tuple(r) for r in picked.collect()] == [(None,)]
