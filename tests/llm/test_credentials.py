"""Tests for credential detection. All credentials here are fake."""

import random
import re
from hashlib import sha256

from starwright.llm.credentials import ROLES, RULES, SECRET, find_credentials
from starwright.llm.queries import secret_scan
from tests.llm.made_up import read_corpus_rows, write_corpus
from tests.support import assert_same_rows

FAKE_ACCESS_KEY = "AKIA" + "TEST1234" * 2
FAKE_OPAQUE_TOKEN = "madeUp0/" * 5


def reference_strong_findings(doc_id, text):
    patterns = {
        "assign": (
            r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized = ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    )
    return (
        doc_id,
        *(sum(span[0] == kind for span in spans) for kind in patterns),
        sha256(serialized.encode()).hexdigest(),
    )


def assert_strong_findings(spark, corpus_dir):
    expected = [
        reference_strong_findings(doc_id, text)
        for doc_id, text, _ in read_corpus_rows(corpus_dir, "documents")
    ]
    assert_same_rows(secret_scan(spark, corpus_dir).drop("spans", "n_linked"), expected)


def test_strong_findings_match_regex_reference(spark, corpus):
    assert_strong_findings(spark, corpus)


def test_strong_findings_match_reference_on_pattern_edge_cases(spark, tmp_path):
    texts = [
        "token: token: abcdefgh",
        "😀😀 PassWord' = '123456' secret=12345 API_KEY:apikey=zzzzzz",
        "toKen=abcdefgh",
        f"{FAKE_ACCESS_KEY[:-1]} {FAKE_ACCESS_KEY} AKIA{FAKE_ACCESS_KEY}",
        f"{'a' * 23} {'b' * 24}G{'c' * 5000}",
        " ".join(["token=abcdef"] * 3000),
    ]
    assert_strong_findings(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )


def test_weak_findings_require_complementary_finding_in_scope(docs_of):
    expected = {
        "user=ann": [],
        "user=ann host=db.example.org": [],
        f"pin=1234 {FAKE_OPAQUE_TOKEN}": [],
        "user=ann pin=1234": ["ann", "1234"],
        "login: ann\npassword: abc": ["ann", "abc"],
        f"{FAKE_ACCESS_KEY}\n{FAKE_OPAQUE_TOKEN}": [FAKE_ACCESS_KEY, FAKE_OPAQUE_TOKEN],
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_OPAQUE_TOKEN}": [FAKE_ACCESS_KEY],
        "[a]\nuser=ann\n[b]\npwd=x\nhost=example.org:22": ["x", "example.org:22"],
        "é postgres://ann:hunter2@example.org/db": ["ann", "hunter2", "example.org"],
        "see https://example.org/page": [],
        f"user={FAKE_OPAQUE_TOKEN.replace('/', 'x')}": [],
        f"user=ann{' ' * 296}pin=1": ["ann", "1"],
        f"user=ann{' ' * 297}pin=1": ["ann", "1"],
    }
    texts = list(expected)
    actual = {text: [] for text in texts}
    for finding in find_credentials(docs_of(texts)).orderBy("start").collect():
        actual[texts[finding.doc.doc_id]].append(
            texts[finding.doc.doc_id][finding.value_start : finding.end]
        )
    assert actual == expected


def test_secret_links_to_nearest_identifier_and_endpoint(docs_of):
    text = "user=far, and then user=ann token=abcdefgh host=near server=far"
    secret = find_credentials(docs_of([text])).filter("kind = 'assign'").first()
    assert (secret.identifier_at, secret.secret_at, secret.endpoint_at) == (
        text.index("ann"),
        None,
        text.index("near"),
    )


def test_findings_link_within_long_scope_but_not_across_scopes(docs_of):
    block = "user=ann\n" + "retries=3\n" * 1000
    findings_df = find_credentials(docs_of([f"{block}pin=1234", f"{block}\npin=1234"]))
    expected = [(0, "login", None, len(block) + 4), (0, "pass", 5, None)]
    assert_same_rows(
        findings_df.select("doc.doc_id", "kind", "identifier_at", "secret_at"), expected
    )


def test_links_match_brute_force_reference(docs_of):
    rng = random.Random(0)
    fragments = [
        "user=ann",
        "user=",
        "pin=1",
        "token=",
        "host=h",
        "x://u:p@h",
        FAKE_ACCESS_KEY,
        FAKE_OPAQUE_TOKEN,
        " ",
        " " * 400,
        "\n\n",
    ]
    texts = [
        rng.choice(["", " "]).join(rng.choices(fragments, k=15)) for _ in range(60)
    ]
    findings = find_credentials(
        docs_of(texts), [rule._replace(weak=False) for rule in RULES]
    ).collect()
    for finding in findings:
        in_scope = [
            other
            for other in findings
            if (other.doc, other.scope) == (finding.doc, finding.scope)
        ]
        for role in ROLES:
            candidates = [
                other
                for other in in_scope
                if other.role == role != finding.role and SECRET in (role, finding.role)
            ]
            gaps = [
                (
                    max(
                        other.value_start - finding.end, finding.value_start - other.end
                    ),
                    other.start,
                )
                for other in candidates
            ]
            assert (
                finding[f"{role}_at"]
                == min((gap for gap in gaps if gap[0] >= 0), default=(0, None))[1]
            )


def test_secret_scan_reports_linked_and_strong_findings(spark, tmp_path):
    row = secret_scan(
        spark, write_corpus(tmp_path, documents=[(1, "user=ann token=abcdefgh")])
    ).first()
    assert (row.spans, row.n_linked) == ("login:5:8,assign:9:23", 1)
    assert row.base_sha256 == sha256(b"assign:9:23").hexdigest()
