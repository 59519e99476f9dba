"""Small made-up tables with odd rows, written as a folder of Parquet tables.

Everything here is invented for the tests: feeds, paths, addresses,
reviewers and verdicts.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import SparkSession

HEADER = "source_address;source_city;target_address;target_city"
STREETS = ["main st", "Main Street", "elm rd", "ELM  Rd", "oak av", "oak avenue", "1 pine st", "1 Pine St.", "x"]
CITIES = ["Marrowdale", "marrowdale ", "Dix", "dix", "Ulm", "Ulmen", "Σκεθρ", ""]


def make_tables(spark: SparkSession, folder: str, seed: int = 7, n_files: int = 12, lines_per_file: int = 40) -> dict:
    rnd = random.Random(seed)
    base = dt.datetime(2026, 1, 1)
    manifest = []
    for f in range(1, n_files + 1):
        exported = base + dt.timedelta(days=rnd.randint(0, 200), hours=rnd.randint(0, 23))
        landed = exported + dt.timedelta(hours=rnd.choice([1, 5, 30, 60, 200, 900]))
        if f == 5:
            landed = exported - dt.timedelta(hours=3)  # clock off: landed before export
        path = f"landing/feed{f % 3}/{exported.date()}/file{f % 9}.csv" + (".gz" if f % 4 == 0 else "")
        manifest.append((f, path, f"feed{f % 3}", None if f == 7 else exported, landed,
                         None if f == 3 else lines_per_file + rnd.choice([0, 0, 1]), None))
    manifest.append((99, "landing/feed0/empty.csv", "feed0", base, base + dt.timedelta(hours=100), 1, 10))
    lines = []
    for f in list(range(1, n_files + 1)) + [500]:  # file 500 is missing from the manifest
        t0 = base + dt.timedelta(days=rnd.randint(0, 300))
        for k in range(1, lines_per_file + 1):
            kind = rnd.random()
            if k == 1 or kind < 0.04:
                line = rnd.choice([HEADER, HEADER, HEADER.upper(), " " + HEADER, "﻿" + HEADER, HEADER + "\r"])
            elif kind < 0.12:
                line = rnd.choice(["", "a;b", "a;b;c", "a;b;c;d;", ";" * 9, '"x;y";z;w;v'])
            else:
                line = ";".join([rnd.choice(STREETS), rnd.choice(CITIES), rnd.choice(STREETS), rnd.choice(CITIES)])
                if rnd.random() < 0.1:
                    line += "\r"
            row = (f, k, line, t0 + dt.timedelta(minutes=7 * k))
            lines.append(row)
            if rnd.random() < 0.05:
                lines.append(row)  # replayed row
    labels = []
    rid = 1
    for f, k, line, t in lines[::3]:
        for _ in range(rnd.choice([1, 1, 2, 3])):
            verdict = rnd.choice([True, False, None])
            labels.append((rid, f, k, verdict, f"rev{rnd.randint(1, 4)}", t + dt.timedelta(days=3)))
            if rnd.random() < 0.05:
                labels.append(labels[-1])  # exported twice
            rid += 1
    dictionary = [(1, "st=street"), (2, " rd = road "), (3, "av=avenue"), (4, "st.=street"), (5, "ST=saint"),
                  (6, "rd=Road"), (7, "=blank"), (8, "a b=c")]
    pairs = [(i, rnd.choice(STREETS + [None, "", "ab"]), rnd.choice(CITIES + [None]), rnd.choice(STREETS + [None]),
              rnd.choice(CITIES + ["q" * 250]), rnd.choice(["crm", "web", None]), base + dt.timedelta(minutes=i))
             for i in range(1, 80)]
    pairs += [(200 + i, *pairs[i][1:5], "web", base) for i in range(5)]  # same values again
    schemas = {
        "landed_files": "file_id bigint, path string, feed string, exported_at timestamp_ntz, landed_at timestamp_ntz, declared_lines bigint, byte_size bigint",
        "pair_lines": "file_id bigint, line_no bigint, line string, read_at timestamp_ntz",
        "match_labels": "review_id bigint, file_id bigint, line_no bigint, is_match boolean, reviewer string, reviewed_at timestamp_ntz",
        "abbreviations": "entry_no int, entry string",
        "candidate_pairs": "pair_id bigint, source_address string, source_city string, target_address string, target_city string, submitted_by string, submitted_at timestamp_ntz",
    }
    data = {"landed_files": manifest, "pair_lines": lines, "match_labels": labels, "abbreviations": dictionary,
            "candidate_pairs": pairs}
    for name, rows in data.items():
        spark.createDataFrame(rows, schemas[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return data
