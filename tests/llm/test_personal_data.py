"""Pattern spans against plain regular expressions; the field on made-up mentions."""

import random
import re

from ratelab.llm.personal_data import find_personal_data, pattern_spans
from tests.llm.documents import SCHEMA, sample


def luhn(digits):
    return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
            if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return out


def test_patterns_equal_plain_expressions():
    rng = random.Random(7)
    pieces = ["a.b@c.d", "@", "x", ".", "-", " ", "1", "12.3.4.5", "+1 (9", "4111 1111 1111 1111", "é", "_", "@a.b.", "555-0199", "+", "256.", "00001.2.3.4"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 12)))
        assert pattern_spans(text) == plain(text), text


def test_long_texts_take_linear_time():
    for text in ("1" * 200_000, "a" * 200_000, "a@" * 100_000, "1.1" * 70_000, "a@b" + "c" * 200_000):
        pattern_spans(text)


def test_field_labels_repeated_mentions(spark):
    """Made-up texts: a number given in full is repeated without its prefix."""
    rng = random.Random(1)
    rows = []
    for k in range(300):
        number = f"{rng.randrange(200, 999)}-{rng.randrange(1000, 9999)}"
        rows.append((k, f"call +1 (212) {number} today or {k}.5 later. yes {'+1 (212) ' + number if k % 30 else number} ok", "en", "s", 1))
    got = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    for k, text, *_ in rows:
        want = plain(text)
        assert got[k].n_phone == len(want)
        assert set(f"{a}:{b}:{c}" for a, b, c in want) <= set(got[k].spans.split(","))
    found = sum(got[k].n_added for k in range(0, 300, 30))
    assert found >= 8
    assert sum(r.n_added for r in got.values()) == found


def test_odd_rows(spark):
    docs = spark.createDataFrame(sample(6), SCHEMA).selectExpr("*", "1 as spans")
    got = find_personal_data(docs).collect()
    assert len(got) == docs.count() and all(r.spans == "" for r in got)
    assert find_personal_data(docs.limit(0)).count() == 0


def test_very_long_digit_runs(spark):
    """Made-up addresses with thousands of digits in a part; zeros in front do not count."""
    texts = ["0" * 5000 + "1.2.3.4", "1.2.3." + "0" * 6000, "1.2.3." + "9" * 6000, "7" * 9000, "1" * 5000 + "." * 5000]
    rows = [(k, text, "en", "s", 1) for k, text in enumerate(texts * 2)]
    got = find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.n_ip) for r in got) == [(k, int(k % 5 < 2)) for k in range(10)]
