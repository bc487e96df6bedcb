import base64
import hashlib
import random
import string

import pytest

from tallyhouse.llm.queries import secret_findings
from tallyhouse.llm.secret_scan import (
    find_secrets,
    compute_novelty,
    redact_secrets,
    scan,
)
from tallyhouse.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

# All credentials in this file are synthetic test data.
HEX_TOKEN = "0f3a9c71d2e84b56a1c09e7f"
AWS_ACCESS_KEY = "AKIA" + "TEST0EXAMPLE0ONE"
RANDOM_TOKEN = "q7Xv2LmZ9pRt4KwY8bNc3HdJ"
LOWERCASE_TOKEN = "xkqzvwmrtplhgdnbjfqzwxvkpgmh"
JWT_TOKEN = f"eyJ{'z' * 50}.e30.{RANDOM_TOKEN}"
PUNCTUATED_SECRET = "r7@Kq&x2?Zv.9Lw@pT4"
BASE_62 = string.ascii_letters + string.digits
# Templates for synthetic keys. Each ? is replaced with a random character from the alphabet.
KEY_SHAPES = [
    ("sk_live_" + "?" * 24, BASE_62),
    ("ghp_" + "?" * 36, BASE_62),
    ("AIza" + "?" * 35, BASE_62 + "-_"),
    ("?" * 32, BASE_62),
    ("?" * 32, string.ascii_lowercase + string.digits),
    ("?" * 64, "0123456789ABCDEF"),
    ("????????-????-4???-a???-????????????", "0123456789abcdef"),
]


def found(text: str) -> list[tuple[str, str]]:
    return [(span.kind, text[span.start : span.end]) for span in scan(text)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Password = 'hunter2'", [("assign", "hunter2")]),
        ('{"API_KEY":"ab.c=d"} apikey: abcde', [("assign", "ab.c=d")]),
        ("token:token:abcdefg", []),
        ("password\t= abcdefg, paſſword=abcdefg", []),
        (f"x{AWS_ACCESS_KEY} {AWS_ACCESS_KEY[:-1]}", [("access", AWS_ACCESS_KEY)]),
        (f"{HEX_TOKEN}, {HEX_TOKEN[1:]} {HEX_TOKEN.upper()}", [("hex", HEX_TOKEN)]),
        (f'token = "{HEX_TOKEN}"', [("assign", HEX_TOKEN), ("hex", HEX_TOKEN)]),
        (
            f"{HEX_TOKEN} secret={AWS_ACCESS_KEY}",
            [
                ("hex", HEX_TOKEN),
                ("assign", AWS_ACCESS_KEY),
                ("access", AWS_ACCESS_KEY),
            ],
        ),
        (f"Authorization: Bearer {RANDOM_TOKEN}", [("novel", RANDOM_TOKEN)]),
        (
            f"signing_key({RANDOM_TOKEN}); backup_key({RANDOM_TOKEN})",
            [("novel", RANDOM_TOKEN)] * 2,
        ),
        (f"postgres://admin:{RANDOM_TOKEN}@db.example.com", [("novel", RANDOM_TOKEN)]),
        (
            f"-----BEGIN PRIVATE KEY-----\n{RANDOM_TOKEN}\n-----END",
            [("novel", RANDOM_TOKEN)],
        ),
        (
            f"-----BEGIN PRIVATE KEY-----\n{RANDOM_TOKEN}\nand so on",
            [("novel", RANDOM_TOKEN)],
        ),
        (f"-----BEGIN PRIVATE KEY-----\n{'x1' * 32}\nPasteYourKeyHere\n-----END", []),
        (
            f"use ghp_{RANDOM_TOKEN} or hf_hub_download",
            [("novel", f"ghp_{RANDOM_TOKEN}")],
        ),
        (
            f"key = '{LOWERCASE_TOKEN}'; key = 'database_connection'",
            [("novel", LOWERCASE_TOKEN)],
        ),
        (f"send {JWT_TOKEN}. Then wait", [("novel", JWT_TOKEN)]),
        (f"Bearer v1.{RANDOM_TOKEN}.Xk3", [("novel", f"v1.{RANDOM_TOKEN}.Xk3")]),
        (f"pwd = '{PUNCTUATED_SECRET}'", [("novel", PUNCTUATED_SECRET)]),
        (
            f'secret="Hm5w{PUNCTUATED_SECRET}"',
            [("assign", "Hm5wr7"), ("novel", f"Hm5w{PUNCTUATED_SECRET}")],
        ),
        ("session('jq7x.wuz42@mail9.example'), key = 'org.example.KeyFactory'", []),
        (f"the video {RANDOM_TOKEN} has no key\n{RANDOM_TOKEN}", []),
        ("auth = getOAuth2ClientConfiguration(); key = sha256_utf8_encoded_value", []),
        (
            "key: YOUR_ACCESS_KEY_HERE, key: x1x1x1x1x1x1x1x1x1, key Donaudampfschifffahrt",
            [],
        ),
    ],
)
def test_scan_returns_expected_spans(text, expected):
    assert found(text) == expected


@pytest.mark.parametrize(
    "layout",
    [
        'api_keys = ["{}", "{}", "{}"]',
        'api_keys = [\n"{}",  # first\n\n  "{}", "{}"\n]',
        "credentials:\n  first: {}\n\n  others:\n    - {}\n    - {}",
        "api_keys:\n- {}\n- {}  # old\n- {}",
        "signing_key: |\r\n  {}\r\n  {}\r\n  {}\r",
        'signing_key = \\\n"{}" +\n"{}" +\n"{}";',
        "The keys are:\n\n```\n{}\n{}\n{}\n```\nThat is all.",
    ],
)
def test_keyword_scope_covers_entire_value_and_excludes_later_lines(layout):
    rng = random.Random(1)
    keys = ["".join(rng.choices(BASE_62, k=32)) for _ in range(3)]
    assert found(f"{layout.format(*keys)}\nvideo: {RANDOM_TOKEN}") == [
        ("novel", key) for key in keys
    ]


def test_context_and_dictionary_both_reduce_novelty():
    name = "zq7Blorf_wug9Kvetch"
    baseline = compute_novelty(name, 0, len(name))
    assert baseline > 0.9
    assert (
        compute_novelty(f"{name} = zq7Blorf_wug9(Kvetch)", 0, len(name))
        < 0.7 * baseline
    )
    assert (
        compute_novelty(name, 0, len(name), ["zq7Blorf", "wug9Kvetch"]) < 0.7 * baseline
    )


def test_detects_random_keys_in_prose():
    rng = random.Random(1)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=rng.randint(16, 120))) for _ in range(200)]
    hits = [
        found(f"{generate_text(1, 200)} key {key} {generate_text(2, 200)}")
        == [("novel", key)]
        for key in keys
    ]
    assert sum(hits) >= 196


@pytest.mark.parametrize(("shape", "alphabet"), KEY_SHAPES)
@pytest.mark.parametrize("words", [0, 200])
def test_adjacent_keys_do_not_cause_false_negatives(shape, alphabet, words):
    rng = random.Random(1)
    keys = [
        "".join(rng.choice(alphabet) if char == "?" else char for char in shape)
        for _ in range(20)
    ]
    lines = [f"Authorization: Bearer {key}" for key in keys]
    log = "\n".join([generate_text(1, words), *lines, generate_text(2, words)])
    assert found(log) == [("novel", key) for key in keys]
    log_with_request_ids = log.replace("Authorization: Bearer", "request", 19)
    assert found(log_with_request_ids)[-1:] == [("novel", keys[-1])]


def test_detects_full_span_of_generated_passwords():
    rng, alphabet = (
        random.Random(1),
        string.ascii_letters + string.digits + "!@#$%^&*?.",
    )
    passwords = [
        "".join(rng.choices(alphabet, k=rng.randint(16, 32))) for _ in range(200)
    ]
    assert (
        sum(
            found(f"{generate_text(1, 200)} pwd='{password}'") == [("novel", password)]
            for password in passwords
        )
        >= 190
    )


@pytest.mark.parametrize("title", ["RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK"])
@pytest.mark.parametrize("line_end", ["\n", "\\n", '\\n" +\n    "'])
def test_detects_full_private_key_including_short_last_line(title, line_end):
    for seed in range(50):
        key = base64.b64encode(random.Random(seed).randbytes(1200 + seed)).decode()
        body = line_end.join(
            key[start : start + 64] for start in range(0, len(key), 64)
        )
        text = line_end.join(
            [f"-----BEGIN {title}-----", body, f"-----END {title}-----"]
        )
        assert found(text) == [("novel", body)]


def test_find_secrets_handles_edge_cases_and_returns_code_point_offsets(spark):
    long_text = generate_text(1, 80_000, "east")
    texts = [
        *EDGE_CASE_TEXTS,
        f"😀é {HEX_TOKEN}",
        f"😀é {HEX_TOKEN}",
        f"{long_text} bearer {RANDOM_TOKEN}",
    ]
    rows = collect_sorted_by_id(
        find_secrets(
            with_conflicting_columns(documents(spark, texts), "secrets", "note")
        )
    )
    trailing_span = ("novel", len(texts[-1]) - len(RANDOM_TOKEN), len(texts[-1]))
    expected = [[]] * len(EDGE_CASE_TEXTS) + [[("hex", 3, 27)]] * 2 + [[trailing_span]]
    assert [(row.secrets, row.note) for row in rows] == [
        (spans, "mine") for spans in expected
    ]
    assert find_secrets(documents(spark, [])).isEmpty()


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a key idea",
        f'é token="x{HEX_TOKEN}y" and {AWS_ACCESS_KEY}',
        HEX_TOKEN,
    ]
    redacted = [
        row.text
        for row in collect_sorted_by_id(redact_secrets(documents(spark, texts)))
    ]
    assert redacted == [*texts[:-2], 'é token="[SECRET]" and [SECRET]', "[SECRET]"]


def test_report_uses_full_match_offsets_for_assignments(spark, tmp_path):
    expected = {
        "é Password = 'hunter2'": "assign:2:21",
        f'token = "{HEX_TOKEN}"': "assign:0:33,hex:9:33",
        f"{HEX_TOKEN} my_secret={AWS_ACCESS_KEY}": "hex:0:24,assign:28:55,access:35:55",
        "apikey: abcde": "",
    }
    documents(spark, list(expected)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_sorted_by_id(secret_findings(spark, str(tmp_path)))
    assert [(row.spans, row.base_sha256) for row in rows] == [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in expected.values()
    ]


def test_sample_corpus_matches_per_document_scan(spark, sample_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = scan(text, with_names=True)
        counts = (
            sum(span.kind == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans if kind != "novel"
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    expected = [
        build_expected_row(row.doc_id, row.text)
        for row in collect_sorted_by_id(DOCUMENTS.read(spark, sample_dir))
    ]
    assert any(row[-1] for row in expected)
    assert collect_sorted_by_id(secret_findings(spark, sample_dir)) == expected
