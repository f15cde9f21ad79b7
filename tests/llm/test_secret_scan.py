"""Secret patterns against plain expressions; structure on keys made up here."""

import base64
import json
import random
import re

from ratelab.llm.secret_scan import confirmed_spans, find_secrets, pattern_spans
from tests.llm.documents import SCHEMA, sample


def plain(text):
    out = [("assign", *m.span()) for m in re.finditer(
        r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        text) if len(m[2]) >= 6]
    out += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(out, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


def test_patterns_equal_plain_expressions():
    rng = random.Random(8)
    pieces = ["password", "Token", "api_key", "apiKEY", "=", ": ", '"', "'", " ", "abcdef0123", "AKIA", "ABCDEFGH12345678", "x", "=abc", "toKen=abcdefg"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 10)))
        assert pattern_spans(text) == plain(text), text


def der(tag, body):
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def made_up_key():
    """The shape of a private key with meaningless numbers in it."""
    rng = random.Random(3)
    return der(0x30, der(2, b"\0") + b"".join(der(2, rng.randbytes(64)) for _ in range(8)))


def test_structure_decides():
    key = made_up_key()
    good = base64.b64encode(key).decode()
    bad = base64.b64encode(key[:-3]).decode()
    assert confirmed_spans(f"see {good} here") == [("private_key", 4, 4 + len(good))]
    assert confirmed_spans(f"see {bad} here") == []
    assert confirmed_spans(key.hex()) == [("private_key", 0, 2 * len(key))]
    block = "-----BEGIN RSA PRIVATE KEY-----\n" + "\n".join(re.findall(".{1,64}", good)) + "\n-----END RSA PRIVATE KEY-----"
    assert confirmed_spans(block) == [("private_key", 0, len(block))]
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'made up'})}.c2ln"
    assert confirmed_spans("a " + token) == [("signed_token", 2, 2 + len(token))]
    assert confirmed_spans("eyJhbGciOi.eyJzdWIi.c2ln") == []


def made_up_block():
    lines = re.findall(".{1,64}", base64.b64encode(made_up_key()).decode())
    return "\n".join(["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----", ""])


def test_block_with_written_line_ends():
    """The made-up key as JSON holds it, also with both line ends and within another JSON text."""
    for block in (made_up_block(), made_up_block().replace("\n", "\r\n")):
        text = json.dumps({"private_key": block})
        span = ("private_key", text.index("-----BEGIN"), text.index("KEY-----\\", text.index("-----END")) + 8)
        assert confirmed_spans(text) == [span]
        assert [s[0] for s in confirmed_spans(json.dumps(text))] == ["private_key"]
        assert confirmed_spans(text.replace("MII", "MIJ")) == []


def test_block_in_base64():
    """The made-up key as a block that is encoded once more."""
    coded = base64.b64encode(made_up_block().encode()).decode()
    assert confirmed_spans(f"tls.key: {coded}\n") == [("private_key", 9, 9 + len(coded))]
    other = base64.b64encode(made_up_block().replace("PRIVATE", "PUBLIC").encode()).decode()
    assert confirmed_spans(f"tls.key: {other}\n") == []


def test_hex_key_in_either_case():
    """The made-up key in hex; only lower case is a pattern match, too."""
    text = made_up_key().hex()
    for coded in (text, text.upper()):
        assert confirmed_spans(f"key {coded}.") == [("private_key", 4, 4 + len(coded))]
    assert pattern_spans(f"key {text.upper()}.") == plain(f"key {text.upper()}.") == []


def test_odd_rows(spark):
    docs = spark.createDataFrame(sample(6), SCHEMA).selectExpr("*", "1 as spans")
    got = find_secrets(docs).collect()
    assert len(got) == docs.count() and all(r.spans == "" for r in got)
    assert find_secrets(docs.limit(0)).count() == 0


def test_broken_blocks_pass_through(spark):
    """Made-up key blocks with "=" and other characters at random places."""
    rng = random.Random(6)
    good = base64.b64encode(made_up_key()).decode()
    wrap = lambda body: f"-----BEGIN RSA PRIVATE KEY-----\n{body}\n-----END RSA PRIVATE KEY-----"
    texts = []
    for _ in range(300):
        body = list(good)
        for _ in range(rng.randrange(1, 4)):
            body.insert(rng.randrange(len(body)), rng.choice(["=", "==", "\n", "\\n", "A"]))
        texts.append(wrap("".join(body)) + " password=abcdef0123")
    padded = base64.b64encode(der(0x30, made_up_key()[4:] + b"\2\1\0")).decode()
    texts.append(wrap(good.rstrip("=") + "=" + padded))
    rows = [(k, text, "en", "s", 1) for k, text in enumerate(texts + texts[:2])]
    got = {r.doc_id: r for r in find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows) and all(r.n_assign == 1 for k, r in got.items() if k % 301 < 300)
    assert "private_key" in got[300].spans
