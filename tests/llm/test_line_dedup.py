"""Line removal against a plain dictionary of runs."""

import re

from ratelab.llm.line_dedup import RUN, remove_repeated_lines
from tests.llm.documents import SCHEMA, sample

BLANK = " \t\r\x0b\x0c"


def expected(rows, run=RUN):
    runs, first = [], {}
    for doc_id, text, *_ in rows:
        lines = [(k, x.strip(BLANK)) for k, x in enumerate((text or "").split("\n")) if x.strip(BLANK)]
        for k in range(len(lines) - run + 1):
            key = tuple(x for _, x in lines[k:k + run])
            runs.append((doc_id, k, key, [n for n, _ in lines[k:k + run]]))
            first[key] = min(first.get(key, (doc_id, k)), (doc_id, k))
        for k, (n, line) in enumerate(lines):
            if len(re.findall(f"[^{BLANK}]+", line)) >= 8:
                runs.append((doc_id, k, (line,), [n]))
                first[line,] = min(first.get((line,), (doc_id, k)), (doc_id, k))
    gone = {(d, n) for d, k, key, covers in runs if (d, k) > first[key] for n in covers}
    return {d: (t if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (d, k) not in gone),
                sum(g[0] == d for g in gone)) for d, t, *_ in rows}


def test_equals_brute_force(spark):
    rows = sample(5)
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'clash' as lines")
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in remove_repeated_lines(docs).collect()}
    want = expected(rows)
    assert got == want
    assert sum(n for _, n in want.values()) > 50


def test_long_line_between_different_neighbours(spark):
    long, short = "one two three four five six seven eight", "one two three four five six seven"
    rows = [(k, f"a{k}\n {long}\t\nb{k}\n{short}\nc{k}", "en", "s", 1) for k in range(3)]
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {0: rows[0][1], **{k: f"a{k}\nb{k}\n{short}\nc{k}" for k in (1, 2)}}


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "a\nb\nc", "en", "s", 5), (1, "a\nb\nc", "en", "s", 5), (2, "x\na\nb", "en", "s", 5)]
    got = sorted((r.doc_id, r.text) for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(1, "a\nb\nc"), (1, "a\nb\nc"), (2, "x")]
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
