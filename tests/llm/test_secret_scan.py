"""Tests for secret candidate extraction and the random forest classifier. All keys and passwords are fake."""

import random
from string import ascii_letters, digits

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    random_text,
    runs_python,
)
from tests.support import create_df, rows
from wardlog.llm.secret_scan import DICTIONARY, find_candidates, fit_secret_model, scan

FINDINGS_SCHEMA = (
    "candidate STRING, path STRING, before STRING, after STRING, is_secret BOOLEAN"
)


def random_key(rng):
    return "".join(rng.choices(ascii_letters + digits, k=rng.randint(20, 40)))


def create_findings_df(spark, seed, count):
    """Generate labeled secrets and false positives that differ only by context, path or dictionary words."""
    rng = random.Random(seed)
    factories = [
        lambda: (random_key(rng), "app.py", "token = '", True),
        lambda: (random_key(rng), None, "password: ", True),
        lambda: (random_key(rng), "app.py", "checksum = '", False),
        lambda: (random_key(rng), "tests/app.py", "token = '", False),
        lambda: (
            "".join(map(str.title, rng.sample(DICTIONARY, 5))),
            "app.py",
            "token = '",
            False,
        ),
    ]
    samples = (rng.choice(factories)() for _ in range(count))
    records = [
        (value, path, f"{random_text(rng, 3)} {prefix}", random_text(rng, 2), label)
        for value, path, prefix, label in samples
    ]
    return create_df(
        spark,
        FINDINGS_SCHEMA,
        [*records, (None, None, None, None, False), ("unjudged", "", "", "", None)],
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(create_findings_df(spark, 1, 900), max_rows=800)


def test_finds_candidates_with_offsets_and_context(spark):
    key_block = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    values = [
        "p@ss/w0rd!",
        "Zk3" * 6,
        "hunter2hunter",
        "AKIA" + "MADEUP" * 3,
        "eyJ0" * 5 + ".b1" + "c" * 10,
        key_block,
    ]
    text = '😀é pwd = "{}" S3_KEY={}\ndb://me:{}@host/ {}, {}. {} internationalisation x=short'.format(
        *values
    )

    candidates = (
        find_candidates(
            create_documents_df(spark, [(1, text), (1, text), *make_edge_case_rows(2)])
        )
        .orderBy("start")
        .collect()
    )

    assert (
        [row.candidate for row in candidates]
        == values
        == [text[row.start : row.end] for row in candidates]
    )
    assert [row.before for row in candidates] == [
        text[: row.start][-48:] for row in candidates
    ]
    assert candidates[2].after == "@host/ "


def test_accuracy_on_held_out_findings(spark, model):
    held_out_df = (
        create_findings_df(spark, 2, 400)
        .withColumnRenamed("is_secret", "truth")
        .where("truth IS NOT NULL")
    )
    accuracy = (
        model.score(held_out_df)
        .agg(avg((col("is_secret") == col("truth")).cast("int")))
        .first()[0]
    )
    assert accuracy >= 0.98


def test_scan_flags_secret_but_not_false_positives(spark, model):
    key = random_key(random.Random(3))
    text = (
        f"token = '{key}' and then some more words that say nothing, checksum = '{key}'"
    )
    docs_df = create_documents_df(
        spark,
        [(1, text, "app.py"), (2, text, "tests/app.py")],
        "doc_id BIGINT, text STRING, file STRING",
    )

    findings_df = scan(docs_df, model, "file")

    assert rows(
        findings_df.where("is_secret"), "doc_id", "start", "end", "preview"
    ) == [(1, 9, 9 + len(key), key[:4])]
    assert findings_df.count() == 4
    assert not runs_python(findings_df) and not runs_python(find_candidates(docs_df))


def test_scans_megabyte_without_whitespace_in_full(spark, model):
    texts = [
        "a-" * 500_000,
        "x=" + "Ab3" * 300_000,
        "-----BEGIN PRIVATE KEY----- " * 2000,
    ]
    summary_df = (
        scan(create_documents_df(spark, texts), model)
        .groupBy("doc_id")
        .agg(F.count("*"), F.max("end"))
    )
    assert rows(summary_df) == [(1, 1, 900_002), (2, 2000, len(texts[2]) - 1)]


def test_handles_empty_tables(spark, model, caplog):
    assert rows(scan(create_documents_df(spark, []), model)) == []

    untrained_model = fit_secret_model(create_df(spark, FINDINGS_SCHEMA, []))
    assert rows(
        scan(create_documents_df(spark, ["id=12345678"]), untrained_model), "is_secret"
    ) == [(True,)]
    assert "no labelled findings" in caplog.text
