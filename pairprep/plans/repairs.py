"""Changes to tables that an earlier run filled: repaired rejects and a new dictionary.

Both jobs change existing tables only, compute all rows before they touch a
table, and change nothing when they are run again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairprep import config, schemas
from pairprep.functions.dictionary import expand_tokens
from pairprep.functions.quoting import repair_fields
from pairprep.functions.similarity import trigram_dice_similarity
from pairprep.functions.text import normalize_text
from pairprep.operators.features import preprocess
from pairprep.operators.cleaning import clean_records
from pairprep.operators.parsing import parse_records
from pairprep.operators.partitioning import spread_for_python
from pairprep.plans import common
from pairprep.plans.feature_job import RESULT_COLUMNS, run_feature_job
from pairprep.plans.loads import KEY, read_or_empty
from pairprep.sources.dictionary import dictionary_mapping
from pairprep.sources.sinks import append_to_table, create_table, overwrite_table
from pairprep.workspace import new_folder, staged, unique_table_name

ADDRESSES = list(config.ADDRESS_FIELDS)
JOURNAL = "rows string, results_before long"


def repair_rejects(
    spark: SparkSession,
    results_table: str,
    errors_table: str,
    dictionary: DataFrame | Mapping[str, str] | None,
    journal: str | None = None,
) -> DataFrame:
    """Move the rejected lines whose four fields can be told apart to the results table.

    Returns every row that the errors table held, with ``repaired`` and, for
    repaired lines, the feature columns. The others stay in the errors table
    with their reasons. A run that stopped between the two tables is finished
    by another one with the same ``journal`` folder: the number of results
    noted there shows whether the repaired rows have been added. Nothing else
    may write to the results table meanwhile.
    """
    journal = journal or new_folder(spark, "repair-journal")
    begun = read_or_empty(spark, journal, JOURNAL).first()
    if begun is None:
        rejects = spread_for_python(spark.table(errors_table)).withColumn("_fields", repair_fields("line"))
        fields = {name: F.get("_fields", i) for i, name in enumerate(config.HEADER_FIELDS)}
        rows = preprocess(rejects.withColumns(fields).withColumn("repaired", F.col("_fields").isNotNull()), dictionary)
        folder = new_folder(spark, "repaired-rejects")
        rows.drop("_fields").write.parquet(folder)
        note = spark.createDataFrame([(folder, spark.table(results_table).count())], JOURNAL)
        note.coalesce(1).write.mode("append").parquet(journal)
        begun = note.first()
    rows = spark.read.parquet(begun.rows)
    if not rows.where("repaired").isEmpty():
        if spark.table(results_table).count() == begun.results_before:
            append_to_table(rows.where("repaired"), results_table)
        overwrite_table(rows.where("not repaired"), errors_table)
    return rows


def reprocess_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that the feature job rejects, repaired where its fields can be told apart."""
    folder = new_folder(spark, "reprocess-rejects")
    results, errors = unique_table_name("results"), unique_table_name("errors")
    key = T.StructType([T.StructField(c, T.LongType()) for c in KEY])
    create_table(spark, results, schemas.RESULTS_SCHEMA, f"{folder}/results")
    create_table(spark, errors, T.StructType(key.fields + schemas.ERRORS_SCHEMA.fields), f"{folder}/errors")
    dictionary = common.dictionary_for_plan(spark, tables_dir)
    run_feature_job(spark, common.pair_lines(spark, tables_dir), dictionary, results, errors, keep=tuple(KEY))
    return repair_rejects(spark, results, errors, dictionary).select(*KEY, "repaired", *RESULT_COLUMNS)


def refresh_results(
    spark: SparkSession, table_path: str, partition: str, lines: DataFrame, old: DataFrame, new: DataFrame
) -> DataFrame:
    """Bring the results at ``table_path`` from the dictionary ``old`` to ``new``; returns the rows that changed.

    The table must exist, hold ``file_id`` and ``line_no`` with the feature
    columns, and be partitioned by the column ``partition``, which is never
    null. Expansion cannot be undone, so the addresses are read again from
    ``lines``, but only where a token's entry differs between the
    dictionaries. Only partitions with a changed row are written. A run that
    stopped is started again with the same dictionaries and finds what is left.
    """
    table = spark.read.parquet(table_path)
    latest = clean_records(_affected(parse_records(lines.select(*KEY, "line")), old, new).dropDuplicates(KEY), new)
    latest = latest.select(*KEY, *(F.col(c).alias(f"new_{c}") for c in ADDRESSES))
    differs = " or ".join(f"{c} != new_{c}" for c in ADDRESSES)
    changed = table.join(latest, KEY).where(differs).select(
        *KEY,
        *(F.col(c).alias(f"old_{c}") for c in [*ADDRESSES, "address_similarity"]),
        *(F.col(f"new_{c}").alias(c) for c in ADDRESSES),
        trigram_dice_similarity("new_source_address", "new_target_address").alias("address_similarity"),
        partition,
    )
    changed = staged(changed, "changed-results")
    if not changed.isEmpty():
        columns = [*ADDRESSES, "address_similarity"]
        # Rows of a line that was read twice are copies, and change alike.
        updates = changed.dropDuplicates(KEY).select(*KEY, *(F.col(c).alias(f"new_{c}") for c in columns))
        touched = table.join(changed.select(partition).distinct(), partition, "left_semi").join(updates, KEY, "left")
        rows = touched.withColumns({c: F.coalesce(f"new_{c}", c) for c in columns}).select(*table.columns)
        staged(rows, "refreshed-results").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            partition
        ).parquet(table_path)
    return changed.drop(partition)


def _affected(records: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """The records with an address token whose entry differs between two dictionaries.

    If more entries differ than fit a lookup by hash, all records are returned.
    """
    before, after = (d.select("abbreviation", F.col("expansion").alias(name)) for d, name in ((old, "before"), (new, "after")))
    differing = before.join(after, "abbreviation", "full").where(~F.col("before").eqNullSafe(F.col("after")))
    # Each key is replaced by something else, so that a text changes exactly if it holds one.
    marks = dictionary_mapping(differing.select("abbreviation", F.concat("abbreviation", F.lit("*")).alias("expansion")))
    if marks is None:
        return records
    source, target = (normalize_text(c) for c in ADDRESSES)
    return spread_for_python(records).where((expand_tokens(source, marks) != source) | (expand_tokens(target, marks) != target))
