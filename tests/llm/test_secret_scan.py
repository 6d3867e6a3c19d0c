"""Known forms are found as patterns say; random strings near sensitive words are found, too.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import base64
import random
import re
from string import ascii_letters, digits

import pytest
from pyspark.sql import functions as F

from tessera.llm.secret_scan import find_secrets, redact, secret_spans
from tests.llm.rows import ODD_TEXTS, documents

TEXTS = [*ODD_TEXTS, 'é token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" x', "PASSWORD=token=abcdef", "secret: short", "api-key=1 apikey:'abcdef'",
         "AKIA" + "A1" * 8 + "x", "AKIAAKIA1234", "0" * 23 + " " + "f" * 24 + "0", "passſword=abcdefg toKen=abcdefg",
         "auth header q7Zp2LmX9vRt4KbN8wYc3HsD then", "key " + "plainwords" * 3, "token=" + "deadbeef" * 4 + ",password:xx"]


def known(text):
    found = []
    for kind, pattern, least in ((0, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
                                 (1, r"()(AKIA[A-Z0-9]+)", 20), (2, r"()([0-9a-f]+)", 24)):
        found += [(m.start(), ("assign", "access", "hex")[kind], m.end()) for m in re.finditer(pattern, text, re.ASCII) if len(m[2]) >= least]
    return sorted(found, key=lambda s: (s[0], ("assign", "access", "hex").index(s[1])))


def test_spans_and_redaction(spark):
    rows = find_secrets(documents(spark, TEXTS)).withColumn("clean", redact(F.col("text"), F.col("secrets"))).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        spans = [tuple(s) for s in r.secrets]
        assert [s for s in spans if s[1] != "novel"] == known(text), text
        clean, at = "", 0
        for start, _, end in spans:
            if start >= at:
                clean += text[at:start] + "<SECRET>"
            at = max(at, end)
        assert (r.clean or "") == clean + text[at:]
    novel = [r.doc_id for r in rows if any(s.kind == "novel" for s in r.secrets)]
    assert novel == [TEXTS.index("auth header q7Zp2LmX9vRt4KbN8wYc3HsD then")]
    assert find_secrets(documents(spark, ["x"]).limit(0)).count() == 0


@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\\n", "\n    ", '\\n" +\n  "'])
@pytest.mark.parametrize("head", ["", "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00112233445566778899AABBCCDDEEFF\n\n"])
@pytest.mark.parametrize("size", [1190, 1155])
def test_all_lines_of_a_private_key(line_break, head, size):
    # A made-up key: random bytes in the armour of a real one; the last line is long or short.
    key = base64.b64encode(random.Random(3).randbytes(size)).decode()
    lines = [key[i:i + 64] for i in range(0, len(key), 64)]
    text = line_break.join(["-----BEGIN RSA PRIVATE KEY-----", head + lines[0], *lines[1:], "-----END RSA PRIVATE KEY-----"]) + "\nplain words"
    start, kind, end = secret_spans(text)[-1]
    assert kind == 3 and start <= text.index(lines[0]) and end == text.rindex(lines[-1]) + len(lines[-1])


def test_all_parts_of_a_web_token():
    # A made-up token with a random signature.
    parts = [b'{"alg":"HS256","typ":"JWT"}', b'{"sub":"1"}', random.Random(4).randbytes(32)]
    token = ".".join(base64.urlsafe_b64encode(p).decode().rstrip("=") for p in parts)
    text = f"Authorization: Bearer {token} and more. Words"
    assert [text[a:b] for a, _, b in secret_spans(text)] == [token]


@pytest.mark.parametrize("alphabet", ["0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", ascii_letters + digits + "+/"])
def test_random_strings_of_any_length(alphabet):
    # Made-up keys.
    for n in (20, 40, 63, 64, 65, 100, 128, 256, 342, 684, 1600, 2000):
        for seed in range(10):
            key = "A7" + "".join(random.Random(seed).choices(alphabet, k=n - 2))
            assert secret_spans(f"the key {key} opens it") == [(8, 3, 8 + n)], (n, seed)


def test_long_names_are_no_secrets():
    for name in ("/usr/local/lib/python3/site-packages/company/internal/services/payments/handlers/request_validation_v2/", "z1" * 100):
        assert secret_spans(f"the key {name} is here") == []
