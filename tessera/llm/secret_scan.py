"""Find secrets in texts by known forms and by how little a compressor can make of them.

Known forms are assignments to names like ``password``, access key ids and long hexadecimal
runs. Beyond them, long unbroken strings near words like ``key`` or ``auth`` are candidates.
Each is compressed with zstandard primed with the surrounding text and a list of common
identifiers. What the surroundings explain costs few bytes; what costs nearly as much as a
random string of the same length and alphabet is reported as novel. A string may go on after
dots, as web tokens do, or on further lines, as private keys do: what stands before its first
piece counts for all of it.
"""

from __future__ import annotations

import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_arrays import byte_table, utf8, with_text_columns, words

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A letter after a backslash may belong to a written-out line break.
LONG = r"(?!(?<=\\)[nrt])[A-Za-z0-9+/_=-]{20,}"
PIECE = re.compile(LONG)
CANDIDATE = re.compile(rf"{LONG}(?:(?:\.[A-Za-z0-9+/_=-]*+)*\.[A-Za-z0-9+/_=-]{{20,}})?")
#: Line breaks within a string, with indentation or the quotes of source code around them.
BREAK = r"""(?>["'+\x20\t]*(?:(?:\\[nrt]|[\r\n])["'+\x20\t]*)+)"""
NEXT_LINE = re.compile(BREAK)
#: Last lines too short for a candidate: padded ones and those before an end mark.
LAST_LINES = re.compile(rf"(?:{BREAK}[A-Za-z0-9+/=]+){{1,2}}(?={BREAK}-----END)|{BREAK}[A-Za-z0-9+/]+={{1,2}}(?![A-Za-z0-9+/_=-])")
SENSITIVE = re.compile(r"key|secret|token|passw|pwd|auth|bearer|credential|private|signature|session|cookie", re.ASCII | re.IGNORECASE)
#: Header lines may stand between this and the key.
PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z\x20]*PRIVATE KEY")
#: Names that stand near secrets without being any.
IDENTIFIERS = ("authorization authentication access_token refresh_token client_secret client_id private_key public_key "
               "session_id password_hash secret_key_base api_key_header AccessKeyId SecretAccessKey SessionToken "
               "Bearer Basic Digest signature certificate configuration environment application development production "
               "https://www.example.com/index.html ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz 0123456789 ")
#: Hexadecimal, base 32 or 36, base 64.
ALPHABETS = (digits + "abcdef", digits + "ABCDEF", digits + ascii_lowercase, digits + ascii_uppercase, digits + ascii_letters + "+/")
AROUND, BEFORE, HEADER = 1000, 40, 200
TOKEN_BYTES = byte_table(lambda b: chr(b) in "+/_=-" or b < 128 and chr(b).isalnum())


def random_like(text: str) -> bytes:
    """A random string of the same length and alphabet, the same one each time.

    A small alphabet counts only if one run without punctuation makes up most of the text:
    paths and names in lower case aren't random strings of few letters.
    """
    run = max(re.findall("[A-Za-z0-9]+", text), key=len, default="")
    alphabet = next((a for a in ALPHABETS if 2 * len(run) > len(text) and set(run) <= set(a)), ALPHABETS[-1])
    return np.frombuffer(alphabet.encode(), np.uint8)[np.random.default_rng(0).integers(len(alphabet), size=len(text))].tobytes()


def novelty(text: str, start: int, end: int) -> float:
    """Compressed bytes of text[start:end] given what surrounds it, as a share of what a random string costs.

    From some 60 characters on, the compressor spends fewer bits on a character of a small alphabet.
    """
    around = IDENTIFIERS + text[end:end + AROUND] + text[max(0, start - AROUND):start]
    primed = zstandard.ZstdCompressor(level=3, write_content_size=False, write_dict_id=False,
                                      dict_data=zstandard.ZstdCompressionDict(around.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
    empty = len(primed.compress(b""))
    return (len(primed.compress(text[start:end].encode())) - empty) / (len(primed.compress(random_like(text[start:end]))) - empty)


def secret_spans(text: str, long_runs: bool = True, least_novelty: float = 0.9) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets in code points, in order; kind is a place in KINDS.

    ``long_runs`` says whether the text has any unbroken run of 20 characters or more.
    """
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if long_runs:
        if "AKIA" in text:
            found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        found += [(a, 3, b) for a, b in novel_spans(text, found, least_novelty)]
    return sorted(found)


def novel_spans(text: str, known: list[tuple[int, int, int]], least_novelty: float) -> list[tuple[int, int]]:
    """(start, end) of random strings near sensitive words; lines of one string make one span."""
    found, near, last = [], False, 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        goes_on = near and NEXT_LINE.fullmatch(text, last, start)
        near = bool(goes_on or SENSITIVE.search(text, max(0, start - BEFORE), start) or PRIVATE_KEY.search(text, max(0, start - HEADER), start))
        if near and any(re.search("[0-9]", p[0]) and re.search("[A-Za-z]", p[0]) and not any(a < p.end() and p.start() < b for a, _, b in known)
                        and novelty(text, *p.span()) >= least_novelty for p in PIECE.finditer(text, start, end)):
            rest = LAST_LINES.match(text, end)
            first = found.pop()[0] if goes_on and found and found[-1][1] >= last else start
            found.append((first, rest.end() if rest else end))
        last = end
    return found


def find_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``secrets``: array of (start, kind, end), by start, in code points, end exclusive.

    Null and empty texts have none.
    """
    def compute(texts):
        data, offsets = utf8(texts)
        starts, ends, before = words(data, offsets, TOKEN_BYTES)
        long = np.flatnonzero(ends - starts >= 20)
        n = np.diff(np.searchsorted(long, before))
        return [[[{"start": a, "kind": KINDS[k], "end": b} for a, k, b in secret_spans(t or "", bool(m))]
                 for t, m in zip(texts.to_pylist(), n.tolist())]]

    return with_text_columns(docs, "secrets array<struct<start:int,kind:string,end:int>>", compute, text, keep)


def listed(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, secrets: Column, mark: str = "<SECRET>") -> Column:
    """The text with each secret, or run of overlapping ones, replaced by ``mark``."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(done, s):
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.when(s["start"] >= done["at"], F.struct(F.concat(done["text"], gap, F.lit(mark)).alias("text"), s["end"].alias("at"))) \
            .otherwise(F.struct(done["text"].alias("text"), F.greatest(done["at"], s["end"]).alias("at")))

    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, lambda done: F.concat(
        done["text"], F.substring(text, done["at"] + 1, F.length(text))))).otherwise(text)
