"""Score reports, prepared records and the row-count check, against brute force on small made-up tables."""

import collections

import pytest

from pairprep import schemas
from pairprep.functions.similarity import jaro_winkler, number_dice, trigram_dice
from pairprep.operators.quality import row_count_check
from pairprep.plans import scores
from pairprep.sources.sinks import create_table
from pairprep.workspace import unique_table_name
from plain_model import clean, load_dictionary
from small_tables import make_tables
from test_reports import feed_of, valid_rows


@pytest.fixture(scope="module")
def small(spark):
    from pairprep.workspace import new_folder

    folder = new_folder(spark, "small-tables")
    return folder, make_tables(spark, folder, seed=3)


def test_row_count_check_fails_on_missing_rows(spark, scratch):
    results, errors = unique_table_name("results"), unique_table_name("errors")
    create_table(spark, results, schemas.RESULTS_SCHEMA, f"{scratch}/results")
    create_table(spark, errors, schemas.ERRORS_SCHEMA, f"{scratch}/errors")
    spark.createDataFrame([("reason", "line")] * 2, schemas.ERRORS_SCHEMA).write.insertInto(errors)
    for expected, passed in (((0, 2), True), ((1, 2), False), ((0, 1), False), ((2, 0), False)):
        assert tuple(row_count_check(spark, results, errors, *expected).first()) == (0, 2, *expected, passed)


def test_preprocess(spark, small):
    folder, data = small
    mapping = load_dictionary(data["abbreviations"])
    expected = {}
    for pair_id, sa, sc, ta, tc, *_ in data["candidate_pairs"]:
        sa, sc, ta, tc = clean(sa, mapping), clean(sc), clean(ta, mapping), clean(tc)
        expected[pair_id] = (sa, sc, ta, tc, trigram_dice(sa, ta), jaro_winkler(sc, tc))
    columns = ["pair_id", *scores.FIELDS, *scores.SCORES]
    assert {r[0]: tuple(r[1:]) for r in scores.preprocess(spark, folder).select(*columns).collect()} == expected


def test_number_similarity(spark, small):
    folder, data = small
    expected = collections.Counter((r[0], r[1], number_dice(r[2], r[4])) for r in valid_rows(data))
    assert len({score for *_, score in expected}) > 1
    assert collections.Counter(tuple(r) for r in scores.number_similarity(spark, folder).collect()) == expected


def test_score_histogram(spark, small):
    folder, data = small
    feeds, pairs, totals = feed_of(data), collections.Counter(), collections.Counter()
    for r in valid_rows(data):
        feed = feeds.get(r[0])
        totals[feed] += 1
        for name, score in (("address", r[6]), ("city", r[7])):
            pairs[feed, name, min(int(score * 10), 9)] += 1
    got = {(r.feed, r.score_name, r.bin): (r.pairs, r.share) for r in scores.score_histogram(spark, folder).collect()}
    assert got == {k: (n, pytest.approx(n / totals[k[0]])) for k, n in pairs.items()}


def test_monthly_score_drift(spark, small):
    folder, data = small
    landed = {r[0]: (r[2], r[4].date().replace(day=1)) for r in data["landed_files"]}
    months = collections.defaultdict(list)
    for r in valid_rows(data):
        if r[0] in landed:
            months[landed[r[0]]].append(r[6])
    expected, before = {}, {}
    for (feed, month), found in sorted(months.items()):
        mean, previous = sum(found) / len(found), before.get(feed)
        change = None if previous is None else pytest.approx(mean - previous)
        expected[feed, month] = (len(found), pytest.approx(mean), previous and pytest.approx(previous), change)
        before[feed] = mean
    got = {(r.feed, r.month): (r.pairs, r.mean_address, r.previous_mean, r.change) for r in scores.monthly_score_drift(spark, folder).collect()}
    assert got == expected
