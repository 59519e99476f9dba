"""Reports, labels and entities against brute-force Python on small made-up tables."""

import collections
import math

import pytest

from pairprep.functions.similarity import jaro_winkler, trigram_dice
from pairprep.plans import cleaning, lines, loads, scores
from plain_model import clean, load_dictionary, parse
from small_tables import make_tables


@pytest.fixture(scope="module")
def small(spark):
    from pairprep.workspace import new_folder

    folder = new_folder(spark, "small-tables")
    data = make_tables(spark, folder)
    return folder, data


def valid_rows(data):
    mapping = load_dictionary(data["abbreviations"])
    out = []
    for f, k, line, t in data["pair_lines"]:
        status, fields = parse(line)
        if status == "record":
            sa, sc, ta, tc = clean(fields[0], mapping), clean(fields[1]), clean(fields[2], mapping), clean(fields[3])
            out.append((f, k, sa, sc, ta, tc, trigram_dice(sa, ta), jaro_winkler(sc, tc)))
    return out


def feed_of(data):
    return {r[0]: r[2] for r in data["landed_files"]}


def test_error_reason_counts(spark, small):
    folder, data = small
    feeds = feed_of(data)
    errs, total = collections.Counter(), collections.Counter()
    for f, k, line, t in data["pair_lines"]:
        total[feeds.get(f)] += 1
        status, reason = parse(line)
        if status == "error":
            errs[(feeds.get(f), reason)] += 1
    got = {(r.feed, r.error): (r.errors, r.lines, r.share) for r in lines.error_reason_counts(spark, folder).collect()}
    assert got == {key: (n, total[key[0]], n / total[key[0]]) for key, n in errs.items()}


def test_file_quality_and_manifest(spark, small):
    folder, data = small
    distinct = {}
    for f, k, line, t in data["pair_lines"]:
        distinct[(f, k)] = parse(line)[0]
    per_file = collections.defaultdict(collections.Counter)
    for (f, k), status in distinct.items():
        per_file[f][status] += 1
    got = {r.file_id: r for r in lines.file_quality_report(spark, folder).collect()}
    manifest = {m[0]: m for m in data["landed_files"]}
    assert set(got) == set(manifest) | set(per_file)
    for f, r in got.items():
        c = per_file.get(f, collections.Counter())
        assert (r.lines, r.headers, r.records, r.errors) == (sum(c.values()), c["header"], c["record"], c["error"])
        declared = manifest[f][5] if f in manifest else None
        assert r.declared_lines == declared
        assert r.count_ok == (None if declared is None else declared == sum(c.values()))
    rows = collections.Counter(f for f, *_ in data["pair_lines"])
    latest = {}
    for m in data["landed_files"]:
        key = (m[4], m[0])
        if m[1] not in latest or key > latest[m[1]]:
            latest[m[1]] = key
    paths = collections.Counter(m[1] for m in data["landed_files"])
    expected = set()
    for m in data["landed_files"]:
        if rows[m[0]] == 0:
            expected.add(("no_lines", m[0], m[1], 0))
        if paths[m[1]] > 1 and latest[m[1]][1] != m[0]:
            expected.add(("redelivered", m[0], m[1], rows[m[0]]))
    for f in rows:
        if f not in manifest:
            expected.add(("no_manifest", f, None, rows[f]))
    got_m = {tuple(r) for r in lines.manifest_reconciliation(spark, folder).collect()}
    assert got_m == expected


def test_late_file_report(spark, small):
    folder, data = small
    m = data["landed_files"]
    rows = collections.Counter(f for f, *_ in data["pair_lines"])
    expected = {}
    for f, path, feed, e, l, *_ in m:
        if e is None or (l - e).total_seconds() / 3600 <= 48:
            continue
        overtaken = sum(1 for g in m if g[2] == feed and g[3] is not None and g[3] > e and g[4] < l)
        expected[f] = ((l - e).total_seconds() / 3600, rows[f], overtaken)
    got = {r.file_id: (r.delay_hours, r.rows, r.overtaken) for r in lines.late_file_report(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for f in got:
        assert got[f][0] == pytest.approx(expected[f][0]) and got[f][1:] == expected[f][1:]


def test_error_examples_and_repeats(spark, small):
    folder, data = small
    errs = {}
    for f, k, line, t in data["pair_lines"]:
        status, reason = parse(line)
        if status == "error":
            errs[(f, k)] = (reason, line[:-1] if line.endswith("\r") else line)
    by_reason = collections.defaultdict(list)
    for (f, k), (reason, line) in errs.items():
        by_reason[reason].append((f, k, line))
    expected = {(reason, i + 1, f, k, line) for reason, rows in by_reason.items() for i, (f, k, line) in enumerate(sorted(rows)[:3])}
    assert {tuple(r) for r in lines.error_examples(spark, folder).collect()} == expected
    counts = collections.Counter((f, k) for f, k, *_ in data["pair_lines"])
    per_file = collections.defaultdict(list)
    for (f, k), n in counts.items():
        if n > 1:
            per_file[f].append((k, n))
    expected_r = {(f, len(v), sum(n - 1 for _, n in v), min(k for k, _ in v), max(k for k, _ in v)) for f, v in per_file.items()}
    assert {tuple(r) for r in lines.repeated_line_report(spark, folder).collect()} == expected_r


def label_rows(data):
    seen = {}
    for r in data["match_labels"]:
        seen[r[0]] = r
    return list(seen.values())


def expected_label_set(data):
    valid = {(r[0], r[1]): r for r in valid_rows(data)}
    votes = collections.defaultdict(lambda: [0, 0])
    for rid, f, k, verdict, reviewer, t in label_rows(data):
        if verdict is not None:
            votes[(f, k)][0 if verdict else 1] += 1
    out = {}
    for key, (t, fl) in votes.items():
        if key in valid and t != fl:
            out[key] = (valid[key][6], valid[key][7], t, fl, t > fl)
    return out


def test_city_scores_rank_is_global_order(spark, small):
    folder, data = small
    per_city = collections.defaultdict(list)
    for r in valid_rows(data):
        per_city[r[3]].append(r)
    order = sorted(per_city, key=lambda c: (-len(per_city[c]), c.encode("utf-8")))
    got = {r.source_city: (r.rank, r.pairs) for r in scores.city_scores(spark, folder).collect()}
    assert got == {c: (i + 1, len(per_city[c])) for i, c in enumerate(order)}


def test_top_dissimilar_and_duplicates(spark, small):
    folder, data = small
    distinct = {}
    for r in valid_rows(data):
        distinct[(r[0], r[1])] = r
    per_city = collections.defaultdict(list)
    for r in distinct.values():
        if r[3] == r[5]:
            per_city[r[3]].append(r)
    expected = set()
    for city, rows in per_city.items():
        for i, r in enumerate(sorted(rows, key=lambda r: (r[6], r[0], r[1]))[:10]):
            expected.add((city, i + 1, r[0], r[1], r[2], r[4], r[6]))
    assert {tuple(r) for r in scores.top_dissimilar_same_city(spark, folder).collect()} == expected
    plan = scores.top_dissimilar_same_city(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    first = plan.rindex("Filter ")  # the step next to the scan: other cities are never cleaned or scored
    assert "lower(" in plan[first:] and "EvalPython" not in plan[first:]
    groups = collections.defaultdict(set)
    for r in distinct.values():
        groups[r[2:6]].add((r[0], r[1]))
    expected_d = {(*k, len(v), len({f for f, _ in v})) for k, v in groups.items() if len(v) > 1}
    assert {tuple(r) for r in scores.duplicate_pair_counts(spark, folder).collect()} == expected_d


def test_candidate_pair_profile(spark, small):
    folder, data = small
    pairs = data["candidate_pairs"]
    fields = ["source_address", "source_city", "target_address", "target_city"]
    values = collections.Counter(p[1:5] for p in pairs)
    expected = {}
    for sender in {p[5] for p in pairs}:
        mine = [p for p in pairs if p[5] == sender]
        for i, field in enumerate(fields):
            vals = [p[1 + i] for p in mine]
            lens = [len(v) for v in vals if v is not None]
            expected[(sender, field)] = (
                len(mine), sum(v is None for v in vals), sum(v == "" for v in vals),
                sum(1 for n in lens if 0 < n < 3), sum(1 for n in lens if n > 200),
                max(lens) if lens else None, sum(1 for p in mine if values[p[1:5]] > 1),
            )
    got = {(r.submitted_by, r.field): tuple(r)[2:] for r in cleaning.candidate_pair_profile(spark, folder).collect()}
    assert got == expected


def test_loads_equal_feature_rows(spark, small):
    folder, data = small
    expected = collections.Counter(valid_rows(data))
    got = collections.Counter(tuple(r) for r in loads.incremental_feature_load(spark, folder).collect())
    assert got == expected
    manifest = data["landed_files"]
    latest = {}
    for m in manifest:
        if m[1] not in latest or (m[4], m[0]) > latest[m[1]][0]:
            latest[m[1]] = ((m[4], m[0]), m[0])
    current = {fid for _, fid in latest.values()}
    known = {m[0]: m[1] for m in manifest}
    exp_u = collections.Counter(
        (known.get(r[0]), *r) for r in valid_rows(data) if r[0] in current or r[0] not in known
    )
    got_u = collections.Counter(tuple(r) for r in loads.redelivery_upsert(spark, folder).collect())
    assert got_u == exp_u
