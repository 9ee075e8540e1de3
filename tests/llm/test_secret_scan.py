"""Tests for secret detection and redaction. All credentials are synthetic."""

import hashlib
import math
import random
import re
import string
import uuid

import pytest
from pyspark.sql.functions import col, lit, size

from tests.llm.corpus import documents, generate_words, with_conflicting_columns
from tests.support import rows
from vulnscope.llm import queries
from vulnscope.llm.randomness import fit_randomness_model, build_labelled_samples
from vulnscope.llm.secret_scan import find_secrets, redact

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
HEX_SECRET = "0f1e2d3c4b5a69788796a5b4c3d2e1f0"


def find_rule_spans(text, whole=False):
    matches = [
        (match.start(0 if whole else group), priority, kind, match.end(group))
        for priority, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    corpus = documents(spark, {n: " ".join(generate_words(n, 200)) for n in range(20)})
    return fit_randomness_model(
        build_labelled_samples(with_conflicting_columns(corpus))
    )


def scan_texts(spark, model, texts):
    scanned_df = find_secrets(documents(spark, enumerate(texts)), model)
    return [[tuple(secret) for secret in row.secrets] for row in scanned_df.collect()]


def redact_texts(spark, model, texts):
    scanned_df = find_secrets(documents(spark, enumerate(texts)), model)
    return [
        text
        for (text,) in scanned_df.select(redact(col("text"), col("secrets"))).collect()
    ]


def test_rule_spans_match_reference_regexes(spark, model):
    rng = random.Random(2)
    fragments = [
        "Token",
        "secret",
        "API_KEY",
        "passwd",
        "=",
        " : ",
        '"',
        "AKIA",
        "ZQ7" * 4,
        HEX_SECRET[:16],
    ]
    fragments += ["abc", " ", "\n", "\U0001f433", "ſecret=", "-"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(600)]
    texts += [
        None,
        "",
        "token=secret = abcdefghij",
        f"token={HEX_SECRET}",
        "password=1234567",
    ]
    rule_spans = [
        [s for s in spans if s[0] != "random"]
        for spans in scan_texts(spark, model, texts)
    ]
    assert rule_spans == [find_rule_spans(text) for text in texts]
    assert {kind for spans in rule_spans for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        string.ascii_lowercase + string.digits,
        "0123456789abcdef",
    ],
)
def test_model_detects_keys_not_covered_by_rules(spark, model, alphabet):
    rng = random.Random(3)
    texts = [f"é use {''.join(rng.choices(alphabet, k=28))}." for _ in range(200)]
    assert scan_texts(spark, model, texts).count([("random", 6, 34)]) >= 190


@pytest.mark.parametrize("extra", ["", "-_"])
def test_detects_keys_inside_paths_and_prefixed_names(spark, model, extra):
    rng = random.Random(5)
    alphabet = string.ascii_letters + string.digits + extra
    keys = ["".join(rng.choices(alphabet, k=24)) for _ in range(200)]
    templates = [
        "https://hooks.example.com/services/incoming/webhook/notifications/{0}",
        "https://example.com/download/{0}/reports/quarterly-summary/attachments/{0}/view",
        "production_payment_service_live_{0}",
        "defaultConnectionPoolAccessString{0}",
    ]
    texts = [template.format(key) for template in templates for key in keys]
    is_redacted = [
        all(key[start : start + 8] not in text for start in range(17))
        for key, text in zip(keys * len(templates), redact_texts(spark, model, texts))
    ]
    assert all(sum(is_redacted[n : n + 200]) >= 190 for n in range(0, len(texts), 200))


def test_redacts_only_key_segment_of_long_path(spark, model):
    path = "https://example.com/services/incoming/notifications/%s/delivery/status"
    assert redact_texts(spark, model, [path % "Zq7Xk2Lp9Vw4Hj8Rt3Nb6Ym1"]) == [
        path % "[SECRET]"
    ]


def test_uuid_is_redacted_only_in_secret_assignment(spark, model):
    rng = random.Random(6)
    ids = [str(uuid.UUID(bytes=rng.randbytes(16))) for _ in range(100)]
    texts = [
        text
        for uid in ids
        for text in (uid, uid.upper(), f"https://example.com/orders/{uid}/items")
    ]
    assert redact_texts(spark, model, [*texts, f"token={ids[0]}"]) == [
        *texts,
        "token=[SECRET]",
    ]


def test_ordinary_identifiers_are_not_flagged(spark, model):
    names = """
        getElementsByTagName MAX_RETRY_ATTEMPTS internationalization src/main/resources/static
        AbstractSingletonProxyFactoryBean read_committed_snapshot content-security-policy
        4000123412341234 2024-01-15-release-notes test_parse_float64_column aaaaaaaaaaaaaaaaaaag
        /usr/lib/x86_64-linux-gnu/libssl sha256WithRSAEncryption api/v2/users/1234567/settings
        com/questions/11227809/why-is-processing-a-sorted-array-faster ----------------____
    """.split() + ["".join(generate_words(seed, 6)) for seed in range(100, 200)]
    assert [
        name for name, spans in zip(names, scan_texts(spark, model, names)) if spans
    ] == []


def test_log_likelihood_ratio_is_learned_from_labelled_samples(spark):
    samples = [("abab", True), ("aaaa", False)] * 500 + [
        (None, True),
        ("bb", None),
        ("", False),
    ]
    labelled_df = spark.createDataFrame(samples, "sample string, is_random boolean")
    fitted_model = fit_randomness_model(labelled_df)
    ab, abab, aa = (
        spark.range(1)
        .select(
            *[
                fitted_model.log_likelihood_ratio(lit(token))
                for token in ("ab", "abab", "aa")
            ]
        )
        .first()
    )
    assert aa < 0 < ab < abab and math.isfinite(abab)


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark, model):
    texts = [
        f'\U0001f433 token = "x.{HEX_SECRET}.y" and {HEX_SECRET}',
        f"{HEX_SECRET} é",
        "clean",
        "",
        None,
    ]
    scanned_df = find_secrets(documents(spark, enumerate(texts)), model)
    redacted_df = scanned_df.withColumn("text", redact(col("text"), col("secrets")))
    assert [row.text for row in redacted_df.collect()] == [
        '\U0001f433 token = "[SECRET]" and [SECRET]',
        "[SECRET] é",
        *texts[2:],
    ]
    assert find_secrets(redacted_df, model).where("size(secrets) > 0").isEmpty()


def test_scans_very_long_text_without_truncation(spark, model):
    text = f"é password=hunter2hunter2 {HEX_SECRET}\n" * 10_000 + "f" * 200_000
    assert scan_texts(spark, model, [text]) == [find_rule_spans(text)]


def test_handles_duplicates_extra_columns_and_empty_input(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [(None, HEX_SECRET), (None, HEX_SECRET)])
    )
    scanned_df = find_secrets(docs.withColumn("secrets", lit(0)), model)
    assert rows(scanned_df.drop("secrets")) == rows(docs)
    assert rows(scanned_df.select(size("secrets"))) == [(1,), (1,)]
    assert queries.with_secrets(documents(spark, [])).isEmpty()


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    expected = {
        f'\U0001f433 Token = "{HEX_SECRET}"': (1, 0, 1, "assign:2:43,hex:11:43"),
        "my_api_key:AKIAZQ7ZQ7ZQ7ZQ7": (1, 1, 0, "assign:3:27,access:11:27"),
        "password=1234567 passwd=12345678": (1, 0, 0, "assign:17:32"),
        None: (0, 0, 0, ""),
    }
    documents(spark, enumerate(expected)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert rows(queries.secret_scan(spark, str(tmp_path))) == [
        (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
        for doc_id, (*counts, serialized_spans) in enumerate(expected.values())
    ]


def test_sample_corpus_matches_rule_spans_without_false_positives(spark, sample_dir):
    def build_expected_row(doc_id, text):
        spans = find_rule_spans(text, whole=True)
        counts = [
            sum(span_kind == kind for span_kind, *_ in spans) for kind, *_ in RULES
        ]
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    docs = rows(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    result = queries.secret_scan(spark, sample_dir)
    assert result.columns == [
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    ]
    assert rows(result) == [build_expected_row(*doc) for doc in docs]
