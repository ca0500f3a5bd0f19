"""Tests for pattern- and novelty-based secret detection. All keys and passwords here are fake."""

import base64
import random
import string
import textwrap

import pytest

from dealprism.llm.secret_scan import (
    NoveltyConfig,
    find_secrets,
    redact_secrets,
    find_secret_spans,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_doc_id,
    documents,
    generate_text,
)

HEX = "0123456789abcdef"
RANDOM_KEY = "q7Zk2LmX9vBt4RwYc8NdJ3Hs"
ALPHANUMERIC = string.ascii_letters + string.digits


def found(text):
    return [
        (kind, text[start:end])
        for kind, start, end in find_secret_spans(text, NoveltyConfig())
    ]


def generate_random_keys(count, length, alphabet=ALPHANUMERIC):
    """Return randomly generated fake keys."""
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def generate_key_lines(num_bytes):
    """Return a fake key body as lines of base64-encoded random bytes."""
    return textwrap.wrap(
        base64.b64encode(random.Random(num_bytes).randbytes(num_bytes)).decode(), 64
    )


def make_pem_block(lines, line_break="\n"):
    return line_break.join(
        ["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"]
    )


def make_jwt_parts(payload=b'{"sub":"made-up","name":"Nobody","iat":1700000000}'):
    """Return the encoded header, payload and signature of a fake JWT."""
    parts = b'{"alg":"HS256","typ":"JWT"}', payload, random.Random(1).randbytes(32)
    return [base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts]


@pytest.mark.parametrize(
    "text, expected",
    [
        (f'🙂 "Api_Key" :  "{HEX}"', [("assign", HEX), ("hex", HEX)]),
        ("passwd=abcdefghijkl secret=abcdefghijk", [("assign", "abcdefghijkl")]),
        ("token=secret = abcdefghijkl", []),
        ("to\u212aen=abcdefghijkl", []),
        (f"AKIA{'X' * 14} AKIA{'X' * 13}", [("access", f"AKIA{'X' * 14}")]),
        (f"x{HEX}x {HEX[1:]} {HEX.upper()}", [("hex", HEX)]),
        (f"Authorization: Bearer {RANDOM_KEY}", [("novel", RANDOM_KEY)]),
        (f"db://admin:{RANDOM_KEY}@host", [("novel", RANDOM_KEY)]),
        (
            f"the key {RANDOM_KEY}; again the key {RANDOM_KEY}",
            [("novel", RANDOM_KEY)] * 2,
        ),
        (f"the build {RANDOM_KEY} is green", []),
        ("the key is YOUR_PRIVATE_KEY_GOES_HERE or internationalization", []),
        ("auth(getUserAccessTokenFromDefaultCache)", []),
        (f"the key {'aB3' * 12}", []),
    ],
)
def test_finds_expected_secret_spans(text, expected):
    assert found(text) == expected


def test_identifiers_similar_to_surrounding_code_are_not_flagged():
    line = "key(quuxZorbleFrobWibble)"
    assert found(line) == [("novel", "quuxZorbleFrobWibble")]
    assert found(f"quuxZorbleFrob = ZorbleFrobWibble()\n{line}") == []


@pytest.mark.parametrize(
    "alphabet", [string.ascii_letters + string.digits, HEX.upper()]
)
def test_detects_random_keys_with_high_recall(alphabet):
    rng = random.Random(1)
    keys = ["".join(rng.choices(alphabet, k=rng.randrange(20, 90))) for _ in range(200)]
    texts = [
        f"{generate_text(n, n)} the private key is {key} ."
        for n, key in enumerate(keys)
    ]
    assert sum(("novel", key) in found(text) for key, text in zip(keys, texts)) >= 196


@pytest.mark.parametrize("count", [5, 50])
@pytest.mark.parametrize("alphabet", [ALPHANUMERIC, HEX.upper()])
@pytest.mark.parametrize(
    "line", ["Authorization: Bearer {0}", "GET /items/{1} Bearer {0}"]
)
def test_detects_every_key_in_list(count, alphabet, line):
    keys = generate_random_keys(count, 32, alphabet)
    item_ids = generate_random_keys(count, 8, alphabet)
    assert found("\n".join(map(line.format, keys, item_ids))) == [
        ("novel", key) for key in keys
    ]


def test_detects_keys_with_shared_prefix():
    keys = [RANDOM_KEY + suffix for suffix in generate_random_keys(50, 6)]
    assert found("\n".join(f"Bearer {key}" for key in keys)) == [
        ("novel", key) for key in keys
    ]


def test_redacts_every_key_in_list(spark):
    log = "".join(
        f"Authorization: Bearer {key}\n" for key in generate_random_keys(50, 32)
    )
    redacted = "Authorization: Bearer <SECRET>\n" * 50
    assert_rows_equal(redact_secrets(documents(spark, [log])), [(0, redacted)])


@pytest.mark.parametrize(
    "line_break", ["\n", "\r\n", "\n    ", " ", '\\n" +\n  "', "\n# "]
)
def test_detects_every_pem_line_regardless_of_last_line_length(line_break):
    for num_bytes in range(1200, 1248):
        lines = generate_key_lines(num_bytes)
        assert found(make_pem_block(lines, line_break)) == [
            ("novel", line) for line in lines
        ]


@pytest.mark.parametrize("line_break", ["\n", "\\n", "\\r\\n"])
def test_headers_and_low_entropy_lines_do_not_end_pem_block(line_break):
    headers = ["Proc-Type: 4,ENCRYPTED", f"Comment: {'made up ' * 10}", ""]
    lines = [*generate_key_lines(96), "A" * 64, *generate_key_lines(100)]
    findings = found(make_pem_block([*headers, *lines], line_break))
    assert all(
        secret.endswith(line) for (_, secret), line in zip(findings, lines, strict=True)
    )


@pytest.mark.parametrize("parts", [make_jwt_parts(), make_jwt_parts(b"{}")])
def test_detects_every_jwt_part(parts):
    assert found(f"Bearer {'.'.join(parts)}") == [("novel", part) for part in parts]


@pytest.mark.parametrize("separator", ["\n", "\n  - ", '", "'])
def test_sensitive_keyword_applies_to_list_until_next_word(separator):
    keys = generate_random_keys(50, 32)
    text = f"keys: {separator.join(keys)}.\nDone\nthe build {RANDOM_KEY} is green"
    assert found(text) == [("novel", key) for key in keys]


def test_long_secrets_are_fully_redacted(spark):
    texts = [
        f"{make_pem_block(generate_key_lines(1218))}\nBye",
        f"Bearer {'.'.join(make_jwt_parts())}\nBye",
    ]
    assert [
        row.text
        for row in collect_sorted_by_doc_id(redact_secrets(documents(spark, texts)))
    ] == [
        f"{make_pem_block(['<SECRET>'] * 26)}\nBye",
        "Bearer <SECRET>.<SECRET>.<SECRET>\nBye",
    ]


def test_scans_and_redacts_full_document_text(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    text_with_secrets = f"{long_text} token=x{HEX}x, key {RANDOM_KEY}!"
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, text_with_secrets, text_with_secrets], "secrets"
    )
    offsets = [
        [span.start - len(long_text) for span in row.secrets]
        for row in collect_sorted_by_doc_id(find_secrets(docs_df))
    ]
    assert offsets == [[]] * len(EDGE_CASE_TEXTS) + [[7, 8, 31]] * 2
    redacted = [*EDGE_CASE_TEXTS, *[f"{long_text} token=<SECRET>, key <SECRET>!"] * 2]
    assert [
        row.text for row in collect_sorted_by_doc_id(redact_secrets(docs_df))
    ] == redacted


def test_handles_invalid_utf8_and_empty_input(spark):
    invalid_utf8_df = spark.sql(
        f"SELECT concat(CAST(X'FF' AS STRING), '{HEX}') AS text"
    )
    assert_rows_equal(redact_secrets(invalid_utf8_df), [("\ufffd<SECRET>",)])
    assert_rows_equal(find_secrets(documents(spark, [])), [])
