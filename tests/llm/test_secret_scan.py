"""Secret scanner tests. All keys, tokens and passwords are fake: random bytes in the expected format."""

import base64
import json
import random
import textwrap

import pytest

from cyclewatch.llm.secret_scan import (
    SECRET_PATTERNS,
    redact_secrets,
    scan_secrets,
    find_secrets,
)
from tests.llm.corpora import collect_by_id, make_documents, with_conflicting_columns

random_bytes = random.Random(1).randbytes


def encode_der(tag, *parts):
    body = b"".join(parts)
    return (
        bytes([tag])
        + (
            bytes([len(body)])
            if len(body) < 128
            else b"\x82" + len(body).to_bytes(2, "big")
        )
        + body
    )


def random_der_integers(*sizes):
    return b"".join(encode_der(2, random_bytes(size)) for size in sizes)


def encode_ssh_strings(*values):
    return b"".join(len(value).to_bytes(4, "big") + value for value in values)


def b64(data):
    return base64.b64encode(data).decode()


def encode_pem(label, data, headers=""):
    return f"-----BEGIN {label}-----\n{headers}{textwrap.fill(b64(data), 64)}\n-----END {label}-----"


def make_jwt(header, *sizes):
    parts = [json.dumps(header).encode(), *map(random_bytes, sizes)]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


ED25519_ALGORITHM_ID = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
PBES2_ALGORITHM_ID = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d")), encode_der(0x30)
)
KEYS = {
    "rsa_key": encode_der(
        0x30, encode_der(2, b"\0"), random_der_integers(129, 3, 128, 65, 65, 64, 64, 64)
    ),
    "dsa_key": encode_der(
        0x30, encode_der(2, b"\0"), random_der_integers(129, 21, 128, 128, 20)
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ED25519_ALGORITHM_ID,
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "encrypted_key": encode_der(
        0x30, PBES2_ALGORITHM_ID, encode_der(4, random_bytes(160))
    ),
    "pkcs12_store": encode_der(
        0x30,
        encode_der(2, b"\3"),
        encode_der(
            0x30,
            encode_der(6, random_bytes(9)),
            encode_der(0xA0, encode_der(4, random_bytes(300))),
        ),
    ),
    "pgp_key": b"\x95\x01\x00\x04"
    + random_bytes(255)
    + b"\xcd\x04name"
    + b"\xc2\xc0\x08"
    + random_bytes(200),
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(random_bytes(51), random_bytes(144)),
}
RSA_KEY = KEYS["rsa_key"]
CIPHER_HEADERS = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC," + "0A" * 16 + "\n\n"
VALID_SECRETS = [
    *((kind, encode(key)) for kind, key in KEYS.items() for encode in (b64, bytes.hex)),
    *((kind, encode_pem("PRIVATE KEY", key)) for kind, key in KEYS.items()),
    (
        "pgp_key",
        encode_pem("PGP PRIVATE KEY BLOCK", KEYS["pgp_key"], "Version: 1\n\n").replace(
            "\n-", "\n=AbCd\n-"
        ),
    ),
    ("rsa_key", "0x" + RSA_KEY.hex().upper()),
    ("rsa_key", textwrap.fill(b64(RSA_KEY), 76)),
    ("rsa_key", json.dumps(textwrap.fill(b64(RSA_KEY), 76))[1:-1]),
    ("rsa_key", json.dumps(encode_pem("RSA PRIVATE KEY", RSA_KEY))[1:-1]),
    ("rsa_key", b64(encode_pem("RSA PRIVATE KEY", RSA_KEY).encode())),
    ("encrypted_key", encode_pem("RSA PRIVATE KEY", random_bytes(608), CIPHER_HEADERS)),
    ("jwt", make_jwt({"alg": "HS256", "typ": "JWT"}, 20, 32)),
    ("jwt", make_jwt({"alg": "RS256"}, 20, 256)),
    ("jwe", make_jwt({"alg": "dir", "enc": "A128GCM"}, 0, 12, 20, 16)),
]
NON_SECRETS = [
    b64(random_bytes(600)),
    b64(RSA_KEY[:-3]),
    b64(RSA_KEY + b"\0"),
    b64(RSA_KEY[:10] + bytes([RSA_KEY[10] + 1]) + RSA_KEY[11:]),
    b64(KEYS["openssh_key"][:-1]),
    encode_pem("PGP PUBLIC KEY BLOCK", b"\x99" + KEYS["pgp_key"][1:]),
    encode_pem(
        "PUBLIC KEY",
        encode_der(0x30, ED25519_ALGORITHM_ID, encode_der(3, random_bytes(33))),
    ),
    encode_pem("RSA PUBLIC KEY", encode_der(0x30, random_der_integers(129, 3))),
    encode_pem("PRIVATE KEY", b"paste your key here" * 5),
    make_jwt({"alg": "none"}, 20, 0),
    make_jwt({"alg": "HS256"}, 20, 31),
    make_jwt({"typ": "JWT"}, 20, 32),
    make_jwt({"alg": ["HS256"]}, 20, 32),
]


def filter_parsed_secrets(secrets):
    return [tuple(secret) for secret in secrets if secret.kind not in SECRET_PATTERNS]


def test_reports_only_structurally_valid_secrets(spark):
    texts = [
        f"🙂 see {text}\nfor more."
        for text in [*(text for _, text in VALID_SECRETS), *NON_SECRETS]
    ]
    expected = [[(kind, 6, 6 + len(text))] for kind, text in VALID_SECRETS] + [
        []
    ] * len(NON_SECRETS)
    results = (
        scan_secrets(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [filter_parsed_secrets(row.secrets) for row in results] == expected


@pytest.mark.parametrize(
    "before", ["Bearer%20", "next=a%3Fid%3d", r"header:\r\n", r"a\\t"]
)
@pytest.mark.parametrize(
    "kind, secret",
    [("jwt", make_jwt({"alg": "HS256"}, 20, 32)), ("rsa_key", b64(RSA_KEY))],
)
def test_detects_secret_after_escape_sequence(before, kind, secret):
    assert filter_parsed_secrets(find_secrets(f"{before}{secret}%22")) == [
        (kind, len(before), len(before + secret))
    ]


def test_detects_keys_on_consecutive_lines_separately():
    line = b64(KEYS["pkcs8_key"])
    assert filter_parsed_secrets(find_secrets(f"{line}\n{line}")) == [
        ("pkcs8_key", 0, 64),
        ("pkcs8_key", 65, 129),
    ]


@pytest.mark.parametrize(
    "text, due",
    [
        ("PassWord=12345678", [("assign", 9, 17)]),
        ("password=1234567", []),
        ("'apikey'  : \"abc.def-g\"", [("assign", 13, 22)]),
        ("secret=\t12345678", []),
        ("toKen=12345678", []),
        ("token=token = 12345678", []),
        ("xAKIA12345678901", []),
        ("xAKIA123456789012y", [("access", 1, 17)]),
        ("a" * 31 + "A", []),
        ("token: " + "0" * 32, [("assign", 7, 39), ("hex", 7, 39)]),
    ],
)
def test_detects_secrets_by_regex_pattern(text, due):
    assert find_secrets(text) == due


def test_whole_match_includes_keyword_but_min_length_applies_to_value():
    assert find_secrets("🙂 token: " + "0" * 32, whole_matches=True) == [
        ("assign", 2, 41),
        ("hex", 9, 41),
    ]
    assert find_secrets("password=1234567", whole_matches=True) == []


def test_corrupted_keys_do_not_raise():
    rng = random.Random(2)
    for _ in range(2000):
        data = bytearray(rng.choice(list(KEYS.values())))
        data[rng.randrange(40)] = rng.randrange(256)
        find_secrets(b64(data[: rng.choice([None, rng.randrange(len(data))])]))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "é " * 10**6 + "passwd:made-up-1"),
        (None, "A" * 10**6),
        (None, "A" * 10**6),
    ]
    input_df = with_conflicting_columns(make_documents(spark, rows))
    result_df = scan_secrets(input_df)
    assert sorted(result_df.columns) == sorted(input_df.columns)
    trailing_secrets = [("assign", 2_000_007, 2_000_016)]
    assert [row.secrets for row in result_df.orderBy("doc_id").collect()] == [
        [],
        [],
        [],
        [],
        trailing_secrets,
    ]
    assert scan_secrets(make_documents(spark, [])).collect() == []


def test_redaction_removes_all_secrets_and_preserves_other_text(spark):
    texts = [
        f"é token={'f' * 40}, {encode_pem('PRIVATE KEY', RSA_KEY)} end",
        "token=short",
        None,
        "",
    ]
    redacted_df = redact_secrets(make_documents(spark, enumerate(texts)))
    expected = ["é token=[SECRET], [SECRET] end", *texts[1:]]
    assert collect_by_id(
        scan_secrets(redacted_df).select("doc_id", "text", "secrets")
    ) == {n: (t, []) for n, t in enumerate(expected)}
