"""Test secret scanning against a regex reference implementation. All credentials are fake."""

import random
import re
from hashlib import sha256

from shopstrata.llm.credentials import RULES, SECRET, redact_secrets, scan_secrets
from shopstrata.llm.queries import document_secrets, read_table
from shopstrata.sources.tables import create_local_dataframe
from tests.llm.corpus import DOCUMENT_COLUMNS, odd_documents, write_table

ACCESS = "AKIA" + "TEST" * 4
HEX = "0123456789abcdef" * 2
OPAQUE_TOKEN = "MadeUp/For+The9Test0000xyzXYZ"
FRAGMENTS = [
    *(
        ACCESS,
        ACCESS[:-1],
        HEX,
        HEX[:23],
        OPAQUE_TOKEN,
        "token",
        "API_KEY",
        "Secret",
        "ſecret",
        "passwd",
    ),
    *(
        "=",
        " = ",
        '": "',
        "abc",
        "abcdef",
        " ",
        " ",
        "\n",
        "\n \n",
        "😀é",
        "words " * 4,
    ),
    *(
        " user=tester ",
        " pwd: ab!d ",
        " host=db.example.test ",
        " redis://u:pw@example.test ",
    ),
]
BASE_PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def random_texts(count):
    rng = random.Random(4)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(count)]


def reference_digest(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, min_length)) in enumerate(
            BASE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[1]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = (sum(span[2] == kind for span in spans) for kind in BASE_PATTERNS)
    return doc_id, *counts, sha256(serialized.encode()).hexdigest()


def reference_spans(text, max_distance):
    """Compute the expected spans by brute-force comparison of all candidate pairs."""
    paragraph_breaks = [match.start() for match in re.finditer(r"\n[ \t\r]*\n", text)]
    spans = sorted(
        (
            match.start(1),
            rule_index,
            match.end(1),
            sum(i <= match.start(1) for i in paragraph_breaks),
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[1]) >= rule.min_length
    )

    def are_linked(left, right):
        complementary = (RULES[left[1]].role == SECRET) != (
            RULES[right[1]].role == SECRET
        )
        distance = max(left[0] - right[2], right[0] - left[2])
        return complementary and left[3] == right[3] and distance <= max_distance

    reported = [
        a for a in spans if RULES[a[1]].strong or any(are_linked(a, b) for b in spans)
    ]
    return [
        (RULES[rule_index].kind, start, end) for start, rule_index, end, _ in reported
    ]


def scan_spans(spark, texts, **options):
    docs = create_local_dataframe(spark, enumerate(texts), "doc_id long, text string")
    return [
        list(map(tuple, row.spans))
        for row in sorted(scan_secrets(docs, **options).collect())
    ]


def test_strong_findings_match_regex_reference(spark, tmp_path):
    texts = [*random_texts(300), "token=token = abcdefg", f"😀 {HEX} user=abc\n" * 3000]
    rows = [
        *odd_documents(),
        *((n % 250, text, None, None, None) for n, text in enumerate(texts)),
    ]
    actual = document_secrets(
        spark, write_table(tmp_path, rows, DOCUMENT_COLUMNS)
    ).collect()
    expected = [reference_digest(*row[:2]) for row in rows]
    assert sorted((row[:5] for row in actual), key=str) == sorted(expected, key=str)


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    rows = [(1, f'😀 Token = "{HEX}" passwd=short user=tester', None, None, None)]
    (actual,) = document_secrets(
        spark, write_table(tmp_path, rows, DOCUMENT_COLUMNS)
    ).collect()
    assert actual.spans == "assign:2:43,hex:11:43,account:63:69"
    assert actual[1:5] == (1, 0, 1, sha256(b"assign:2:43,hex:11:43").hexdigest())


def test_rejected_assignment_consumes_text_without_shifting_later_spans(
    spark, tmp_path
):
    rows = [(1, f"token=token: abcdefg\r\n😀 APIKEY:'{ACCESS}'", None, None, None)]
    (actual,) = document_secrets(
        spark, write_table(tmp_path, rows, DOCUMENT_COLUMNS)
    ).collect()
    assert actual[1:5] == (1, 1, 0, sha256(b"assign:24:52,access:32:52").hexdigest())


def test_interval_join_matches_all_pairs_comparison(spark):
    texts = random_texts(500)
    actual = scan_spans(spark, texts, reach=20)
    assert actual == [reference_spans(text, 20) for text in texts]
    assert {span[0] for spans in actual for span in spans} == {
        rule.kind for rule in RULES
    }


def test_weak_matches_require_nearby_complementary_match(spark):
    texts = [
        OPAQUE_TOKEN,
        "user=tester host=db.example.test",
        f"{ACCESS} {OPAQUE_TOKEN}",
        f"{ACCESS}\n\n{OPAQUE_TOKEN}",
        f"{ACCESS}{' ' * 256}{OPAQUE_TOKEN}",
        f"{ACCESS}{' ' * 257}{OPAQUE_TOKEN}",
        "login: tester, pwd: ab!d, server=db.example.test",
    ]
    assert [[span[0] for span in spans] for spans in scan_spans(spark, texts)] == [
        [],
        [],
        ["access", "opaque"],
        ["access"],
        ["access", "opaque"],
        ["access"],
        ["account", "passcode", "host"],
    ]


def test_redaction_masks_only_detected_spans(spark, tmp_path):
    rows = [
        *odd_documents(),
        *((None, text, None, None, len(text)) for text in random_texts(200)),
    ]
    docs = read_table(spark, write_table(tmp_path, rows, DOCUMENT_COLUMNS), "documents")

    def mask_secrets(text):
        offsets = {
            i for _, start, end in reference_spans(text, 256) for i in range(start, end)
        }
        return re.sub(
            "█+", "█", "".join("█" if i in offsets else c for i, c in enumerate(text))
        )

    redacted = redact_secrets(docs, "█", length="n_chars")
    actual = redacted.collect()
    assert redacted.dtypes == docs.dtypes
    expected = [(doc_id, text and mask_secrets(text)) for doc_id, text, *_ in rows]
    assert sorted((row[:2] for row in actual), key=str) == sorted(expected, key=str)
    assert all(row.n_chars == len(row.text) for row in actual if row.text is not None)
    assert {row.spans for row in actual} == {"extra"}


def test_empty_input_returns_no_secrets(spark, empty_dir):
    assert document_secrets(spark, empty_dir).collect() == []
