"""CSV line and JSON message validation, file readers and round trips."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from ratelab.functions.json_fields import parse_rating_message
from ratelab.sources import edge_list, feeds, files, parquet_io
from tests.conftest import rows

LINE_CASES = [
    ("1,2,3", "valid", (1, 2, 3)),
    ("1,2,3\r", "valid", (1, 2, 3)),
    ("1,2,3\r\r", "invalid", None),          # only one carriage return is removed
    ("1,2,3,web", "valid", (1, 2, 3)),
    ("1,2,3," + ",".join(["0"] * 300), "valid", (1, 2, 3)),
    ("007,2,10", "valid", (7, 2, 10)),
    ("9999999999999,2,3", "valid", (9999999999999, 2, 3)),
    ("99999999999999999999,2,3", "invalid", None),
    ("1,2,3000000000", "invalid", None),
    ("", "empty", None),
    ("\r", "empty", None),
    ("FromUserID,ToUserID,Rating", "invalid", None),
    (" 1, 2 ,3", "invalid", None),
    ("1,,3", "invalid", None),
    ("1,2", "invalid", None),
    ("1;2;3", "invalid", None),
    ("1,2,7.5", "invalid", None),
    ("1,2,-3", "invalid", None),
    ("+1,2,3", "invalid", None),
    ("1,2,N/A", "invalid", None),
    ('"1",2,3', "invalid", None),
    ("1,2,3\n", "invalid", None),
]


def test_line_validation(spark):
    data = [("f", i + 1, line) for i, (line, _, _) in enumerate(LINE_CASES)]
    df = spark.createDataFrame(data, "file_name string, line_no long, line string")
    got = {r.line_no: r for r in feeds.classify_lines(df).collect()}
    for i, (line, status, typed) in enumerate(LINE_CASES):
        r = got[i + 1]
        assert r.status == status, line
        if typed:
            assert (r.from_user_id, r.to_user_id, r.rating) == typed
    assert feeds.scan_rating_lines(df).count() == sum(s == "valid" for _, s, _ in LINE_CASES)
    assert feeds.quarantine_rating_lines(df).count() == sum(s == "invalid" for _, s, _ in LINE_CASES)


def test_file_summary(spark):
    data = [("a", 1, "fromuserid,touserid,rating\r"), ("a", 2, "1,2,3"), ("a", 3, ""), ("a", 4, "x"),
            ("b", 1, "1,2,3"), ("b", 2, "FromUserID,ToUserID,Rating")]
    df = spark.createDataFrame(data, "file_name string, line_no long, line string")
    out = rows(feeds.lines_file_summary(feeds.classify_lines(df)))
    assert out == [("a", 4, 1, 2, 1, True), ("b", 2, 1, 1, 0, False)]


# Made-up partner messages, including malformed ones, for the test.
MESSAGES = [
    ('{"from":1,"to":2,"rating":3}', (1, 2, 3)),
    ('{"fromUserId":1,"toUserId":2,"rating":3}', (1, 2, 3)),
    ('{ "rating": 4 ,"to":2, "from":1, "client":"ios"}', (1, 2, 4)),
    ('{"from":-1,"to":2,"rating":-3}', (-1, 2, -3)),
    ('{"from":1,"to":2,"rating":7.5}', None),
    ('{"from":1,"to":2,"rating":7.0}', None),
    ('{"from":1,"to":2,"rating":1e1}', None),
    ('{"from":"1","to":"2","rating":"3"}', None),
    ('{"from":1,"to":2}', None),
    ('{"from":1,"to":2,"rating":null}', None),
    ('{"from":1,"to":2,"rating":2147483648}', None),
    ('{"from":12345678901234567890,"to":2,"rating":3}', None),
    ('{"from":1,"to":2,"fromUserId":1,"toUserId":2,"rating":3}', None),
    ('{"From":1,"To":2,"rating":3}', None),
    ('{"from":1,"to":2,"rat', None),
    ('[1,2,3]', None),
    ('', None),
    (None, None),
]


def test_json_message_validation(spark):
    data = [(i, b) for i, (b, _) in enumerate(MESSAGES)]
    df = spark.createDataFrame(data, "msg_id long, body string").withColumn("received_at", F.current_timestamp())
    got = {r.msg_id: r for r in feeds.classify_messages(df).collect()}
    for i, (body, typed) in enumerate(MESSAGES):
        r = got[i]
        assert r.valid == (typed is not None), body
        if typed:
            assert (r.from_user_id, r.to_user_id, r.rating) == typed
    assert feeds.quarantine_rating_json(df).count() == sum(t is None for _, t in MESSAGES)


def test_json_schema_report(spark):
    bodies = ['{"a":1,"b":1.5,"c":true,"d":"x","e":null,"f":{"g":1}}',
              '{"a":2,"b":2,"c":false,"d":3,"h":12345678901234567890}',
              'not json', '[1]', None]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r.col_name: (r.data_type, r.n_present) for r in feeds.json_schema_report(df).collect()}
    assert got == {"a": ("bigint", 2), "b": ("double", 2), "c": ("boolean", 2), "d": ("string", 2),
                   "e": ("string", 1), "f": ("string", 1), "h": ("string", 1)}


def test_ratings_to_json_text(spark):
    df = spark.createDataFrame([(1, 2, 3), (-4, 5, None)], "from_user_id long, to_user_id long, rating int")
    assert sorted(r.value for r in feeds.ratings_to_json(df).collect()) == [
        '{"fromUserId":-4,"toUserId":5,"rating":null}', '{"fromUserId":1,"toUserId":2,"rating":3}']


def test_delimited_files(spark, workdir):
    # Made-up export files in the three line-ending styles, one of them gzip.
    with open(os.path.join(workdir, "a.csv"), "w", newline="") as f:
        f.write("1,2,3\r\n4,5,6\r\n\r\n7,8,9,extra")
    with gzip.open(os.path.join(workdir, "b.csv.gz"), "wt", newline="") as f:
        f.write("10,11,1\n12,13,2\n")
    got = rows(files.scan_ratings(spark, workdir))
    assert got == [(1, 2, 3), (4, 5, 6), (7, 8, 9), (10, 11, 1), (12, 13, 2)]
    teams = os.path.join(workdir, "teams")
    os.makedirs(teams)
    with open(os.path.join(teams, "nba.csv"), "w", newline="") as f:
        f.write("10000,Alpha Owls\r10001,Beta Kites")
    with open(os.path.join(workdir, "users.csv"), "w") as f:
        f.write("1,O'Neil\n2,Ann\n")
    assert rows(files.scan_teams(spark, {"nba": teams})) == [("nba", 10000, "Alpha Owls"), ("nba", 10001, "Beta Kites")]
    assert rows(files.scan_users(spark, os.path.join(workdir, "users.csv"))) == [(1, "O'Neil"), (2, "Ann")]


def test_malformed_delimited_file_fails_or_drops(spark, workdir):
    path = os.path.join(workdir, "bad.csv")
    with open(path, "w") as f:
        f.write("1,2,3\n1,,3\nx,2,3\n")
    assert rows(files.scan_ratings(spark, path, on_error="drop")) == [(1, 2, 3)]
    with pytest.raises(Exception, match="malformed record"):
        files.scan_ratings(spark, path).count()


def test_json_files(spark, workdir):
    path = os.path.join(workdir, "r.json")
    with open(path, "w") as f:
        f.write('{"from":1,"to":2,"rating":3}\n{"from":4,"to":5,"rating":6,"late":true}\n')
    assert rows(files.scan_ratings_json(spark, path)) == [(1, 2, 3), (4, 5, 6)]
    schema = dict(tuple(r) for r in files.json_schema(spark, path).collect())
    assert schema == {"from": "bigint", "late": "boolean", "rating": "bigint", "to": "bigint"}
    out = files.sql_query(spark, "SELECT count(*) AS n FROM r WHERE rating > 4",
                          {"r": files.scan_ratings_json(spark, path)})
    assert out.collect()[0].n == 1


def test_parquet_and_edge_list_round_trips(spark, workdir):
    df = spark.createDataFrame([(1, 2), (2, 1), (3, 3), (1, 2)], "src long, dst long")
    edge_list.write_edge_list(df, f"{workdir}/edges")
    with open(f"{workdir}/edges/extra.txt", "w") as f:
        f.write("# comment\n\n5\t6 7\n")
    assert rows(edge_list.read_edge_list(spark, f"{workdir}/edges")) == [(1, 2), (1, 2), (2, 1), (3, 3), (5, 6)]
    with pytest.raises(Exception):
        edge_list.write_edge_list(df, f"{workdir}/edges")
    parquet_io.write_new(df, f"{workdir}/p")
    assert rows(parquet_io.read_back(spark, f"{workdir}/p")) == rows(df)
    with pytest.raises(Exception):
        parquet_io.write_new(df, f"{workdir}/p")


def test_malformed_edge_line_fails(spark, workdir):
    with open(f"{workdir}/bad.txt", "w") as f:
        f.write("1 2\n3\n")
    with pytest.raises(Exception, match="malformed edge line"):
        edge_list.read_edge_list(spark, f"{workdir}/bad.txt").collect()


def test_scan_json_and_preview(spark, workdir):
    path = os.path.join(workdir, "m.json")
    with open(path, "w") as f:
        f.write('{"fromUserId":3,"toUserId":1,"rating":9}\n{"fromUserId":1,"toUserId":2,"rating":4.5}\n')
    df = files.scan_json(spark, path)
    assert sorted(df.columns) == ["fromUserId", "rating", "toUserId"]
    assert dict(df.dtypes)["rating"] == "double"
    top = files.preview(df, 1, order_by=["fromUserId"]).collect()
    assert [(r.fromUserId, r.toUserId) for r in top] == [(1, 2)]
    assert files.preview(df, 5).count() == 2


def test_only_a_single_json_object_is_valid(spark):
    good = '{"from":1,"to":2,"rating":3}'
    bodies = [good, f" {good} ", good + " junk", good + good, good + "]", good + "}", good + "," + good, f"[{good}]", "", None,
              good + ',"x":1', "null"]
    df = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    got = [r.i for r in df.select("i", parse_rating_message(F.col("body")).alias("m")).where("m.valid").collect()]
    assert got == [0, 1]


def test_readers_reject_bad_records(spark, workdir):
    for name, text, scan in (("users", "1,Ann\n2,\n", files.scan_users), ("genders", "1,F\n2,\n", files.scan_genders),
                             ("links", "1,2\nx,3\n", files.scan_connections)):
        path = os.path.join(workdir, f"{name}.csv")
        with open(path, "w") as out:
            out.write(text)
        assert scan(spark, path, on_error="drop").count() == 1
        with pytest.raises(Exception, match="malformed record"):
            scan(spark, path).collect()
    path = os.path.join(workdir, "bars.txt")
    with open(path, "w") as out:
        out.write("1|2|3\n")
    assert rows(files.read_delimited(spark, path, files.RATINGS_FIELDS, sep="|")) == [(1, 2, 3)]
    path = os.path.join(workdir, "bad.json")
    with open(path, "w") as out:
        out.write('{"from":1,"to":2,"rating":3}\n{"from":1,\n')
    with pytest.raises(Exception, match="malformed record"):
        files.scan_ratings_json(spark, path).collect()
    for bad in ('{"from":1,"to":2,"rating":3} junk', '{"from":1,"to":2,"rating":"3"}', '{"from":1,"to":2}'):
        with open(path, "w") as out:
            out.write(bad)
        with pytest.raises(Exception, match="malformed record"):
            files.scan_ratings_json(spark, path).collect()


def test_typed_messages(spark):
    """Made-up bodies: types follow the values, odd names and bad bodies pass through."""
    bodies = ['{"id":1,"n":1,"f":1,"t":"7","m":"x","o":{"a":[1,2.5],"b":null},"e":null,"OBJECT<":true,"big":99999999999999999999}',
              '{"id":2,"n":"22","f":"2.5","t":8.5,"m":3,"o":{"a":[3],"c":"z"},"N":5,"k":9,"q`t":[{"x":1}]}',
              '{"id":3,"n":null}', '{}', 'not json', '[1]', '{"id":4} junk', '', None]
    rows_ = [(k, b) for k, b in enumerate(bodies)]
    got = feeds.typed_messages(spark.createDataFrame(rows_, "k long, body string"))
    assert dict(got.dtypes) == {
        "k": "bigint", "id": "bigint", "N": "bigint", "n_2": "bigint", "f": "double", "t": "double", "m": "string",
        "o": "struct<a:array<double>,b:string,c:string>", "e": "string", "OBJECT<": "boolean", "big": "decimal(20,0)",
        "k_2": "bigint", "q`t": "array<struct<x:bigint>>"}
    table = {r.k: r.asDict(True) for r in got.collect()}
    assert sorted(table) == [0, 1, 2, 3]
    first, second = table[0], table[1]
    assert (first["id"], first["f"], first["t"], first["m"], first["OBJECT<"]) == (1, 1.0, 7.0, "x", True)
    assert first["o"] == {"a": [1.0, 2.5], "b": None, "c": None} and int(first["big"]) == 99999999999999999999
    assert (second["f"], second["t"], second["m"], second["k_2"], second["q`t"]) == (2.5, 8.5, "3", 9, [{"x": 1}])
    assert [(r["N"], r["n_2"]) for r in (first, second)] == [(None, 1), (5, 22)]
    nothing = spark.createDataFrame([(1, "x"), (2, None)], "k long, body string")
    assert feeds.typed_messages(nothing).columns == ["k"]


@pytest.mark.parametrize("line_end", ["\n", "\r"])
def test_delimited_files_round_trip(spark, workdir, line_end):
    """Made-up names: commas, line ends, nulls and empty ones are set aside, the rest comes back as it was."""
    good = [(1, " padded "), (1, " padded "), (-2, "O'Neil \"x\""), (3, "Žofie 𝄞"), (2**40, " ")]
    bad = [(4, None), (5, ""), (6, "a,b"), (7, "a\nb"), (8, "a\rb"), (9, "\r\n"), (None, "x")]
    path = os.path.join(workdir, "users")
    files.write_delimited(spark.createDataFrame(good + bad, "user_id long, name string"), path, line_end=line_end)
    got = files.split_delimited(spark, path, files.USERS_FIELDS, line_end=line_end).collect()
    assert sorted((r.user_id, r.name) for r in got if not r.rejected) == sorted(good)
    assert sum(r.rejected for r in got) == len(bad)
    with open(os.path.join(workdir, "hand.csv"), "w", newline="") as out:
        out.write(line_end.join(["1,Ann", "x,Bob", "2,Eve,extra", "3", "99999999999999999999,Max", "4,Zoe"]))
    hand = files.split_delimited(spark, os.path.join(workdir, "hand.csv"), files.USERS_FIELDS, line_end=line_end)
    assert rows(hand.where("not rejected").select("user_id", "name")) == [(1, "Ann"), (4, "Zoe")]
