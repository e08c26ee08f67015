"""The corpus pipeline: from raw documents to the tokens of a training mix.

Toxic documents go first. Then repeated passages are cut from the rest, one document of each group of
near-duplicates stays, the sources are mixed to their target weights, and the mix is encoded.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is written as Parquet and read
again as the next stage's docs. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.llm import bpe, mixing, near_duplicates, repeated_lines, toxicity
from windvane.session import scratch_path
from windvane.sources.tables import read_table

#: Rows that Spark hands to Python at once. Documents can be long, and each batch is held several times over.
BATCH_ROWS = 500
#: Keys of repeated rows that are found by a broadcast; beyond that, by a shuffle.
BROADCAST_KEYS = 1_000_000


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as no column of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def use_short_batches(spark: SparkSession) -> None:
    """Bound the memory of the Python stages; the setting holds for the session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold, unchanged."""
    use_short_batches(spark)
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score(spark, "text", model) < toxicity.THRESHOLD)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier document or line holds.

    Documents of which nothing is left go; those that had no text before stay. ``n_chars`` follows the text.
    """
    count = free_name(docs, "lines_removed")
    removed = F.col(count) > 0
    cut = repeated_lines.drop_repeated_lines(docs, count).where(~removed | (F.btrim("text", F.lit(" \t\r\n")) != ""))
    return cut.withColumn("n_chars", F.when(removed, F.char_length("text").cast("bigint")).otherwise(F.col("n_chars"))).select(docs.columns)


def with_row_key(docs: DataFrame, key: str) -> DataFrame:
    """One of each set of equal rows of ``docs``, with a number of its own in the column ``key``.

    That is the doc_id where no other row has it. The rest have a hash of the whole row, above all
    usual doc_ids.
    """
    content = F.shiftrightunsigned(F.xxhash64(*docs.columns), 2) + F.lit(1 << 62)
    keyed = docs.withColumn(key, F.coalesce(F.col("doc_id").cast("bigint"), content))
    several = keyed.groupBy(key).agg(F.count("*").alias(f"{key}_rows")).where(F.col(f"{key}_rows") > 1).select(key).checkpoint()
    n = several.count()
    if not n:
        return keyed
    several = F.broadcast(several) if n <= BROADCAST_KEYS else several
    shared = keyed.join(several, key, "left_semi").dropDuplicates()
    texts = shared.groupBy(key).agg(F.count("*").alias(f"{key}_rows"))
    shared = shared.join(texts, key).withColumn(key, F.when(F.col(f"{key}_rows") == 1, F.col(key)).otherwise(content)).drop(f"{key}_rows")
    return keyed.join(several, key, "left_anti").unionByName(shared)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates, and all others.

    Of equal rows one stays. Documents without a doc_id, or that share theirs with another text, come last
    in their group.
    """
    use_short_batches(spark)
    key = free_name(docs, "row_key")
    keyed = with_row_key(docs, key)
    classes = near_duplicates.near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"))
    repeated = classes.where("class_id != doc_id").select(F.col("doc_id").alias(key))
    return keyed.join(repeated, key, "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: a repeated document has several equal rows."""
    return mixing.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, and the text that they decode to."""
    use_short_batches(spark)
    return bpe.encode(docs, bpe.vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; their tables go to the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
