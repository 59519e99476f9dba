"""Loads that are started again, and deliveries that replace others, on rows made up here."""

import pytest

from pairprep.plans import common, loads
from pairprep.streaming import jobs

GOOD, BAD = "a street;x;b street;x", "not a pair"


def lines(spark, rows):
    return spark.createDataFrame(rows, "file_id long, line_no long, line string")


def files(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "file_id long")


def test_a_committed_run_started_again_keeps_its_rows(spark, scratch):
    landed = lines(spark, [(1, 1, GOOD), (2, 1, GOOD), (2, 2, BAD)])
    assert loads.load_run(spark, scratch, "2", landed, None, files(spark, 1, 2)) == 2
    landed = landed.unionByName(lines(spark, [(3, 1, GOOD), (3, 2, BAD)]))
    assert loads.load_run(spark, scratch, "2", landed, None, files(spark, 1, 2, 3)) == 1
    assert loads.load_run(spark, scratch, "2", landed, None, files(spark, 1, 2, 3)) == 0
    assert sorted(r.file_id for r in loads.committed(spark, scratch, "results").collect()) == [1, 2, 3]
    assert loads.committed(spark, scratch, "errors").count() == 2


@pytest.mark.parametrize("newest", [[(2, 1, BAD)], []])
def test_a_delivery_without_valid_lines_replaces_the_one_before(spark, scratch, newest):
    manifest = spark.sql(
        "select * from values (1L, 'p', timestamp_ntz'2026-01-01'), (9L, 'q', timestamp_ntz'2026-01-01') as t(file_id, path, landed_at)"
    )
    first = lines(spark, [(1, 1, GOOD), (9, 1, GOOD), (70, 1, GOOD)])
    loads.upsert_deliveries(spark, scratch, first, manifest, None)
    assert sorted(r.file_id for r in loads.read_upserted(spark, scratch).collect()) == [1, 9, 70]
    later = manifest.unionByName(spark.sql("select 2L as file_id, 'p' as path, timestamp_ntz'2026-02-01' as landed_at"))
    loads.upsert_deliveries(spark, scratch, first.unionByName(lines(spark, newest)), later, None)
    found = loads.read_upserted(spark, scratch)
    assert sorted((r.file_id, r.path) for r in found.collect() if r.path) == [(9, "q")]
    before = sorted(found.inputFiles())
    loads.upsert_deliveries(spark, scratch, first.unionByName(lines(spark, newest)), later, None)
    assert sorted(loads.read_upserted(spark, scratch).inputFiles()) == before


def test_streams_read_tables_of_several_part_files(spark, sf0001, scratch):
    common.pair_lines(spark, sf0001).repartition(3).write.parquet(f"{scratch}/pair_lines.parquet")
    for table in ("landed_files", "abbreviations"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    for job in (jobs.stream_feature_job, jobs.stream_dedup_lines, jobs.stream_error_counts_hourly, jobs.stream_feed_counters):
        parts, one_file = job(spark, scratch), job(spark, sf0001)
        assert parts.count() > 0
        assert parts.exceptAll(one_file).count() == one_file.exceptAll(parts).count() == 0


def test_a_missing_table_fails(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.stream_dedup_lines(spark, scratch)


def test_pairs_are_scored_once(spark, sf0001):
    from pairprep.plans import scores

    for job in (scores.threshold_matches, scores.city_variant_pairs):
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("_jaro_winkler_udf(") == 1, plan
