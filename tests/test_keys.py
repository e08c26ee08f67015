"""Department-name cleaning."""

import unicodedata

from pyspark.sql import functions as F

from windvane.functions import ascii_only, clean_key, nfkc, strip_spaces_and_apostrophes, trim_white_space
from windvane.plans.observations import distinct_clean_keys, distinct_keys, name_cleaning
from windvane.sources.tables import read_table

# Made-up department spellings: tabs, decomposed accents, a fullwidth letter, separators.
NAMES = ["\tGuyane ", "Côte-d'Or", "Hérault", "Hérault", "Ａin", "\x1c Pays ", "Val-d’Or", "   "]
CLEANED = ["Guyane", "Cte-dOr", "Hrault", "Hrault", "Ain", "Pays", "Val-dOr", ""]


def python_clean(name):
    name = name.strip()
    name = name.replace(" ", "").replace("'", "")
    name = unicodedata.normalize("NFKC", name)
    return name.encode("ascii", "ignore").decode("ascii")


def test_clean_key_examples(spark):
    df = spark.createDataFrame([(n,) for n in NAMES], "name STRING")
    got = [r.c for r in df.select(clean_key(F.col("name")).alias("c")).collect()]
    assert got == CLEANED == [python_clean(n) for n in NAMES]


def test_single_steps(spark):
    df = spark.createDataFrame([(n,) for n in NAMES], "name STRING")
    got = df.select(
        trim_white_space(F.col("name")).alias("t"),
        strip_spaces_and_apostrophes(F.col("name")).alias("s"),
        nfkc(F.col("name")).alias("n"),
        ascii_only(F.col("name")).alias("a"),
    ).collect()
    for name, row in zip(NAMES, got):
        assert row.t == name.strip()
        assert row.s == name.replace(" ", "").replace("'", "")
        assert row.n == unicodedata.normalize("NFKC", name)
        assert row.a == name.encode("ascii", "ignore").decode("ascii")


def test_whole_table_cleaning_matches_python(spark, sf001):
    observations = read_table(spark, sf001, "observations")
    for step, python_step in [
        (trim_white_space, str.strip),
        (nfkc, lambda s: unicodedata.normalize("NFKC", s)),
        (clean_key, python_clean),
    ]:
        for r in name_cleaning(observations, step).collect():
            assert r.clean_name == python_step(r.raw_name)
    assert distinct_clean_keys(observations).count() <= distinct_keys(observations).count()
