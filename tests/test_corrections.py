"""Lessons from the pairs, the review queue and monthly runs, against brute force on small made-up tables."""

import collections
import math

import pytest
from pyspark.sql import functions as F

from pairprep.functions.similarity import jaro_winkler
from pairprep.plans import backfill, corrections
from plain_model import  parse
from small_tables import make_tables
from test_reports import valid_rows


@pytest.fixture(scope="module")
def small(spark):
    from pairprep.workspace import new_folder

    folder = new_folder(spark, "small-tables")
    return folder, make_tables(spark, folder, seed=11)


def test_city_corrections(spark, small, monkeypatch):
    monkeypatch.setattr(corrections, "ESTABLISHED_ONE_IN", 7)  # so that some of the few cities are not established
    folder, data = small
    rows = valid_rows(data)
    source, either = collections.Counter(r[3] for r in rows), collections.Counter()
    for r in rows:
        either.update({r[3], r[5]})
    established = {c for c in source if source[c] * 7 >= len(rows)}
    assert established and set(either) - established
    expected = {}
    for city, n in either.items():
        best = min(((-round(jaro_winkler(city, e), 9), -source[e], e) for e in established), default=(0,))
        if city in established:
            expected[city] = (n, city, 1.0)
        else:
            expected[city] = (n, best[2], pytest.approx(-best[0])) if -best[0] >= 0.9 else (n, None, None)
    got = {r.city: (r.lines, r.corrected_city, r.similarity) for r in corrections.city_corrections(spark, folder).collect()}
    assert got == expected


def _abbreviates(a, b):
    rest = iter(b)
    return bool(a) and 2 * len(a) <= len(b) and a[0] == b[0] and all(c in rest for c in a)


def test_suggest_abbreviations(spark, small):
    folder, data = small
    found = collections.Counter()
    for r in {r[:2]: r for r in valid_rows(data)}.values():
        s, t = r[2].split(" "), r[4].split(" ")
        differing = [(x, y) for x, y in zip(s, t) if x != y]
        if r[3] == r[5] and len(s) == len(t) and len(differing) == 1 and not any(c in "0123456789" for c in "".join(differing[0])):
            for x, y in (differing[0], differing[0][::-1]):
                found[x, y] += _abbreviates(x.replace(".", ""), y.replace(".", ""))
    totals = collections.Counter()
    for (short, _), n in found.items():
        totals[short] += n
    got = {(r.abbreviation, r.expansion): (r.lines, r.share) for r in corrections.suggest_abbreviations(spark, folder).collect()}
    assert got == {k: (n, n / totals[k[0]]) for k, n in found.items() if n}


@pytest.mark.parametrize("short, long, expected", [("av", "avenue", True), ("aue", "avenue", True), ("ave", "avene", False), ("aev", "avenue", False), ("ve", "avenue", False), ("", "a", False), ("𝒜é", "𝒜béd", True)])
def test_abbreviates(spark, short, long, expected):
    from pyspark.sql import functions as F

    row = spark.createDataFrame([(short, long)], "a string, b string").select(corrections._abbreviates(F.col("a"), F.col("b"))).first()
    assert row[0] is expected


def test_rare_token_similarity(spark, small):
    folder, data = small
    rows = valid_rows(data)
    bags = [[collections.Counter(filter(None, a.split(" "))) for a in (r[2], r[4])] for r in rows]
    holding = collections.Counter(t for pair in bags for bag in pair for t in bag)
    expected = []
    for r, (a, b) in zip(rows, bags):
        va, vb = ({t: n * math.log(2 * len(rows) / holding[t]) for t, n in bag.items()} for bag in (a, b))
        la, lb = (math.sqrt(sum(x * x for x in v.values())) for v in (va, vb))
        cosine = 1.0 if a == b else 0.0 if la * lb == 0 else sum(x * vb.get(t, 0) for t, x in va.items()) / (la * lb)
        expected.append((*r[:2], round(cosine, 9)))
    got = [(r.file_id, r.line_no, round(r.similarity, 9)) for r in corrections.rare_token_similarity(spark, folder).collect()]
    assert sorted(got) == sorted(expected)


def test_unlabeled_match_model(spark, small):
    folder, data = small
    level = lambda s, high, low: 2 if s >= high else 1 if s >= low else 0
    levels = [(level(r[6], 0.95, 0.8), 2 if r[3] == r[5] else int(r[7] >= 0.9)) for r in valid_rows(data)]
    share, m, u = 0.5, [[0.1, 0.2, 0.7]] * 2, [[0.7, 0.2, 0.1]] * 2
    probability = lambda a, c: share * m[0][a] * m[1][c] / (share * m[0][a] * m[1][c] + (1 - share) * u[0][a] * u[1][c])
    for _ in range(100):
        p = [probability(*x) for x in levels]
        total = sum(p)
        new_m = [[sum(q for q, x in zip(p, levels) if x[k] == v) / total for v in range(3)] for k in range(2)]
        u = [[sum(1 - q for q, x in zip(p, levels) if x[k] == v) / (len(p) - total) for v in range(3)] for k in range(2)]
        share, m = total / len(p), new_m
    got = {(r.address_level, r.city_level): (r.pairs, r.match_probability) for r in corrections.unlabeled_match_model(spark, folder).collect()}
    assert got == {k: (n, pytest.approx(probability(*k), abs=1e-9)) for k, n in collections.Counter(levels).items()}


def test_monthly_backfill(spark, small):
    folder, data = small
    expected = collections.defaultdict(lambda: [0, 0, 0])
    for _, _, line, read_at in data["pair_lines"]:
        counts = expected[read_at.date().replace(day=1)]
        counts[0] += 1
        status = parse(line)[0]
        counts[1] += status == "record"
        counts[2] += status == "error"
    got = {r.month: list(r[1:]) for r in backfill.monthly_backfill(spark, folder).collect()}
    assert got == {month: [*c, c[1], c[2]] for month, c in expected.items()}


def test_common_tokens_do_not_gather_in_one_task(spark):
    addresses = 8000
    tokens = spark.range(addresses).selectExpr("id as row", "explode(array('street', string(id), null)) as token")
    weights = spark.range(addresses).selectExpr("string(id) as token", "ln(8000D) as weight").unionByName(spark.sql("select 'street' as token, 0D as weight"))
    found = corrections.with_weights(tokens, weights, addresses)
    by_token = {r.token: (r.n, r.weight) for r in found.groupBy("token").agg(F.count("*").alias("n"), F.max("weight").alias("weight")).collect()}
    assert by_token == {None: (addresses, None), "street": (addresses, 0.0)} | {str(n): (1, pytest.approx(math.log(addresses))) for n in range(addresses)}
    tasks = found.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in tasks) < addresses
