import random
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lower_ascii,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, write_table
from tillworks.llm import jobs, licenses

LICENSE_NAME_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def brute_force_license_scan(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    matches = [
        (offset, label)
        for name, label in LICENSE_NAME_LABELS.items()
        for offset in range(len(words))
        if words[offset : offset + len(name.split())] == name.split()
    ]
    offsets = [offset for offset, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(offsets, default=None),
        max(offsets, default=None),
        labels,
    )


def detect_license_labels(spark, texts):
    rows = licenses.detect_licenses(
        with_conflicting_columns(create_documents_df(spark, dict(enumerate(texts))))
    ).collect()
    return [
        {match.label for match in row.licenses}
        for row in sorted(rows, key=lambda r: r.doc_id)
    ]


def test_license_name_scan_matches_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *LICENSE_NAME_LABELS,
        *"GNU general Public LICENSE Apache cc BY mit é licenseé 2".split(),
    ]
    random_texts = (
        "".join(
            rng.choice(fragments) + rng.choice(" \n-_,")
            for _ in range(rng.randrange(12))
        )
        for _ in range(500)
    )
    texts = [
        "cc",
        "by",
        "mit",
        None,
        "license",
        *random_texts,
        *EDGE_CASE_TEXTS,
        "word " * 500_000 + "CC-BY",
    ]
    rows = [*enumerate(texts), (1, "by"), (None, "MIT License")]
    write_table(tmp_path / "documents.parquet", "doc_id bigint, text string", rows)

    result = jobs.license_scan(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:6] for row in result],
        [(doc_id, *brute_force_license_scan(text)) for doc_id, text in rows],
    )
    for row in result:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == bool(row.labels)


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    notice = (
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met"
    )
    texts = [
        notice,
        " * "
        + notice.replace("with or without", "by Quill Ltd,\n * with or without any"),
        notice.replace("are permitted", "are not permitted"),
        notice.replace("modification", "change " * 20),
        "Both source and binary forms of the game, sold here, are permitted",
        "Licensed under CC BY-NC 4.0. All rights reserved.",
        "GNU Lesser General Public License",
    ]
    name_labels = [{"cc-by", "cc-by-nc", "all-rights-reserved"}, {"lgpl"}]
    assert detect_license_labels(spark, texts) == [
        {"bsd"},
        {"bsd"},
        set(),
        set(),
        set(),
        *name_labels,
    ]


def test_empty_input_returns_no_rows(spark):
    assert detect_license_labels(spark, []) == []


def test_rejects_template_without_key_phrases(spark):
    with pytest.raises(ValueError, match="key phrases"):
        licenses.detect_licenses(
            create_documents_df(spark, {}), [("vague", "some words")]
        )
